"""Join wide pulls to their long-format rows in staging.

Staging is first aggregated to one wide row per region and window. The join is therefore one-to-one,
reuses the partitioning from pull deduplication, and never shuffles long-format rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtide.model import DEFAULT_TERMS, RANK_GROUP, STAGING_SCHEMA, Term, Terms
from termtide.operators.pulls import get_latest_pulls
from termtide.operators.reshape import (
    Fields,
    rename_geoname_to_country,
    explode_per_term,
)


def match_staging(
    pulls: DataFrame, staging: DataFrame, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Left-join pulls, unique per ``country`` and window, to a summary of their staged rows.

    Use :func:`stored_rows` and :func:`stored_share_differs` to read a term's summary.
    ``unlisted_rows`` counts the window's staged rows for terms outside ``terms``. ``lacks_terms``
    is true if any listed term has no staged row.
    """
    position = F.array_position(
        F.array(*map(F.lit, terms.labels)), F.col("search_term")
    )
    summary_cols = [
        col
        for n, term in enumerate(terms, start=1)
        for col in _term_summary_columns(term, n)
    ]
    # Compute one flag for all terms from separate aggregates. A predicate referencing a column per
    # term would take exponential time to plan, as the optimizer tries every combination of aliases.
    presence_sql = ", ".join(
        f"bool_or(_position <=> {n})" for n in range(1, len(terms) + 1)
    )
    is_complete = F.expr(f"array_min(array({presence_sql})) AS _complete")
    staging_summary = (
        staging.withColumn("_position", position)
        .groupBy(*RANK_GROUP)
        .agg(
            F.expr("count_if(_position = 0) AS unlisted_rows"),
            *summary_cols,
            is_complete,
        )
    )
    joined = rename_geoname_to_country(pulls).join(
        staging_summary, list(RANK_GROUP), "left"
    )
    comparison_cols = [col for term in terms for col in _term_comparison_columns(term)]
    unlisted_count = F.zeroifnull("unlisted_rows").alias("unlisted_rows")
    lacks_terms = F.expr("_complete IS NOT TRUE AS lacks_terms")
    return joined.select(
        *RANK_GROUP, *terms.columns, unlisted_count, lacks_terms, *comparison_cols
    )


def stored_rows(term: Term) -> Column:
    """Return the term's staged row count from the output of :func:`match_staging`."""
    return F.col(f"_rows_{term.column}")


def stored_share_differs(term: Term) -> Column:
    """Return whether any staged share for the term differs from the matched pull's (null-safe)."""
    return F.col(f"_differs_{term.column}")


def find_unstaged_rows(
    raw: DataFrame,
    staging: DataFrame,
    terms: Terms = DEFAULT_TERMS,
    repartition: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the long-format rows of the latest pulls whose keys are missing from staging.

    ``repartition`` can shuffle the affected pulls for writing before they are unpivoted.
    """
    incomplete_pulls = match_staging(
        get_latest_pulls(raw, terms), staging, terms
    ).filter("lacks_terms")

    def build_candidate_fields(term: Term) -> Fields:
        return {"search_term_interest": term.column, "_absent": stored_rows(term) == 0}

    candidates = explode_per_term(
        repartition(incomplete_pulls), RANK_GROUP, terms, build_candidate_fields
    )
    return candidates.filter("_absent").select(*STAGING_SCHEMA.names)


def _term_summary_columns(term: Term, position: int) -> list[Column]:
    share_sql = f"IF(_position = {position}, search_term_interest, NULL)"
    return [
        F.expr(f"count_if(_position = {position}) AS _all_{term.column}"),
        F.expr(f"count({share_sql}) AS _known_{term.column}"),
        F.expr(f"min({share_sql}) AS _low_{term.column}"),
        F.expr(f"max({share_sql}) AS _high_{term.column}"),
    ]


def _term_comparison_columns(term: Term) -> list[Column]:
    name = term.column
    row_count = f"coalesce(_all_{name}, 0)"
    min_max_match = f"_low_{name} <=> `{name}` AND _high_{name} <=> `{name}`"
    shares_match = f"{min_max_match} AND _known_{name} IN (0, {row_count})"
    return [
        F.expr(f"{row_count} AS _rows_{name}"),
        F.expr(f"{row_count} > 0 AND NOT ({shares_match}) AS _differs_{name}"),
    ]
