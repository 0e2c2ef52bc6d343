"""Unpivot from wide format (one column per term) to long format (one row per term).

Jobs keep rows wide through every shuffle and window and unpivot last, so each region and week is
shuffled once instead of once per term.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtide.model import DEFAULT_TERMS, RANK_GROUP, STAGING_SCHEMA, Term, Terms

Fields = Mapping[str, Column | str]


def record(fields: Fields) -> Column:
    """Build a named struct from ``fields``."""
    pairs = ((F.lit(name), value) for name, value in fields.items())
    return F.named_struct(*[arg for pair in pairs for arg in pair])


def explode_variants(
    df: DataFrame, keep: Sequence[str], variants: Iterable[Fields]
) -> DataFrame:
    """Return one row per input row and variant, with the ``keep`` columns and the variant's fields.

    Fields may contain window functions, which are evaluated before the explode.
    """
    return df.select(*keep, _pack_variants(variants)).select(*keep, _unpack_variants())


def aggregate_variants(
    df: DataFrame, group_cols: Sequence[str], variants: Iterable[Fields]
) -> DataFrame:
    """Return one row per group and variant. Fields are aggregates, all computed in one pass."""
    return (
        df.groupBy(*group_cols)
        .agg(_pack_variants(variants))
        .select(*group_cols, _unpack_variants())
    )


def explode_per_term(
    wide_df: DataFrame,
    keep: Sequence[str],
    terms: Terms,
    build_fields: Callable[[Term], Fields],
) -> DataFrame:
    """Explode each row per term into ``keep``, ``search_term`` and ``build_fields(term)``."""
    return explode_variants(wide_df, keep, _build_term_variants(terms, build_fields))


def aggregate_per_term(
    wide_df: DataFrame,
    group_cols: Sequence[str],
    terms: Terms,
    build_fields: Callable[[Term], Fields],
) -> DataFrame:
    """Return one row per group and ``search_term``, with the ``build_fields(term)`` aggregates."""
    return aggregate_variants(
        wide_df, group_cols, _build_term_variants(terms, build_fields)
    )


def rename_geoname_to_country(pulls: DataFrame) -> DataFrame:
    """Rename the region column to match the long-format tables. Values are unchanged."""
    return pulls.withColumnRenamed("geoname", "country")


def unpivot_terms(pulls: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Unpivot raw rows to the staging schema, keeping zero and null shares."""
    long_df = explode_per_term(
        rename_geoname_to_country(pulls),
        RANK_GROUP,
        terms,
        lambda term: {"search_term_interest": term.column},
    )
    return long_df.select(*STAGING_SCHEMA.names)


def reported_shares(
    raw: DataFrame, staging: DataFrame, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return the deduplicated union of all shares in raw and staging, in the staging schema."""
    return unpivot_terms(raw, terms).unionByName(staging).distinct()


def _build_term_variants(
    terms: Terms, build_fields: Callable[[Term], Fields]
) -> list[Fields]:
    return [{"search_term": F.lit(term.label), **build_fields(term)} for term in terms]


def _pack_variants(variants: Iterable[Fields]) -> Column:
    return F.array(*[record(fields) for fields in variants]).alias("_variants")


def _unpack_variants() -> Column:
    # The array is never empty. With plain `inline`, Spark would build it twice to check that.
    return F.inline_outer("_variants")
