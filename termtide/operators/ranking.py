"""Rank terms by descending share, with nulls last. Ties are broken by placing the demoted term last
and sorting the others by code point, so ranks are always unique."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtide.functions.shares import rank_in_row
from termtide.model import DEFAULT_TERMS, FINAL_SCHEMA, RANK_GROUP, Terms
from termtide.operators.numbering import ROWS_PER_TASK, number_rows
from termtide.operators.reshape import rename_geoname_to_country, explode_per_term


def rank_order(terms: Terms, share_col: str = "search_term_interest") -> list[Column]:
    """Return the sort keys for ranking long-format rows."""
    return [
        F.desc_nulls_last(share_col),
        F.asc(F.col("search_term") == terms.demoted.label),
        F.asc("search_term"),
    ]


def rank_pulls(
    pulls: DataFrame, terms: Terms = DEFAULT_TERMS, keep: Sequence[str] = ()
) -> DataFrame:
    """Rank and unpivot wide rows to the final schema plus ``keep`` columns, without a shuffle."""
    ranked = explode_per_term(
        rename_geoname_to_country(pulls),
        [*RANK_GROUP, *keep],
        terms,
        lambda term: {
            "search_term_interest": term.column,
            "rank": rank_in_row(term, terms),
        },
    )
    return ranked.select(*FINAL_SCHEMA.names, *keep)


def rank_terms(
    long_df: DataFrame,
    terms: Terms = DEFAULT_TERMS,
    *,
    absent_from: DataFrame | None = None,
    by_date: bool = False,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add ``rank`` to long rows per country and window, including duplicates and unlisted terms.

    With ``absent_from``, all rows are ranked but only those whose key is missing from it are
    returned. With ``by_date``, the ranking shuffle also clusters rows for a date-partitioned table.
    """
    group_cols = ("start_date", "country", "end_date") if by_date else RANK_GROUP
    return number_rows(
        long_df,
        group_cols,
        {"rank": rank_order(terms)},
        known_keys=(
            None
            if absent_from is None
            else absent_from.select(*group_cols, "search_term")
        ),
        clustered=by_date,
        rows_per_task=rows_per_task,
    )
