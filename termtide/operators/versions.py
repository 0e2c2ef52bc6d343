"""Build and query the SCD Type 2 history of shares and ranks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtide.functions.shares import rank_in_row
from termtide.model import (
    DEFAULT_TERMS,
    FINAL_SCHEMA,
    HISTORY_SCHEMA,
    RANK_GROUP,
    Term,
    Terms,
)
from termtide.operators.pulls import get_daily_pulls
from termtide.operators.reshape import (
    Fields,
    rename_geoname_to_country,
    explode_per_term,
    record,
)


def rank_versions(raw: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Return every version of each share and rank, valid from its batch date until the next change.

    ``valid_to`` is exclusive, and null for the current version. Pulls are deduplicated to one row
    per key and day before the window functions run.
    """
    daily_ranks = rename_geoname_to_country(get_daily_pulls(raw, terms)).withColumns(
        {
            t.column: record({"share": t.column, "rank": rank_in_row(t, terms)})
            for t in terms
        }
    )
    by_date = Window.partitionBy(*RANK_GROUP).orderBy("batch_date")

    def get_change_date(term: Term) -> Column:
        is_unchanged = F.equal_null(term.column, F.lag(term.column).over(by_date))
        return F.when(~is_unchanged, F.col("batch_date"))

    def build_version(term: Term) -> Fields:
        change_date_col = f"_since_{term.column}"
        later_rows = by_date.orderBy(F.desc("batch_date")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return {
            "search_term_interest": f"{term.column}.share",
            "rank": f"{term.column}.rank",
            "valid_from": change_date_col,
            "valid_to": F.min(change_date_col).over(later_rows),
        }

    changes = daily_ranks.withColumns(
        {f"_since_{term.column}": get_change_date(term) for term in terms}
    )
    versions = explode_per_term(changes, RANK_GROUP, terms, build_version).filter(
        "valid_from IS NOT NULL"
    )
    return versions.select(*HISTORY_SCHEMA.names)


def ranking_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the ranking from pulls up to and including ``as_of_date``, in the final schema."""
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > as_of_date)
    return history.filter((F.col("valid_from") <= as_of_date) & not_expired).select(
        *FINAL_SCHEMA.names
    )
