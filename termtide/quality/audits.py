"""Audits of faults that the duplicate checks miss, and of what insert-only loading costs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtide.functions.shares import rank_in_row
from termtide.functions.text import canonical_region, legacy_sort_label
from termtide.model import DEFAULT_TERMS, RANK_GROUP, STAGING_KEY, WINDOW, Term, Terms
from termtide.operators.keys import key_counts
from termtide.operators.matching import match_staging, stored_rows, stored_share_differs
from termtide.operators.numbering import ROWS_PER_TASK, number_rows
from termtide.operators.pulls import first_pull_agg, latest_pull_agg, get_latest_pulls
from termtide.operators.ranking import rank_order
from termtide.operators.reshape import (
    Fields,
    aggregate_per_term,
    rename_geoname_to_country,
)
from termtide.workspace import materialize


def audit_ranks(final: DataFrame, ranks_per_task: int = 100_000) -> DataFrame:
    """The countries and windows of final with repeated ranks, repeated terms or misplaced rows.

    A row is misplaced if one with a greater rank number has a greater share, null being lowest.
    That is a running maximum from the last rank up. It is taken within blocks of ranks and then
    across the blocks' maxima, so a ranking of any length is spread over many tasks.
    """
    share = F.col("search_term_interest")
    block = [*RANK_GROUP, "_block"]
    cells = key_counts(final, [*RANK_GROUP, "rank", "search_term_interest"])
    cells = cells.withColumn("_block", F.floor(F.col("rank") / ranks_per_task))

    later_blocks = Window.partitionBy(*RANK_GROUP).orderBy(F.desc("_block"))
    later_blocks = later_blocks.rowsBetween(Window.unboundedPreceding, -1)
    beyond = cells.groupBy(*block).agg(F.max(share).alias("_best"))
    beyond = beyond.select(
        *block, F.max("_best").over(later_blocks).alias("_beyond")
    ).dropna()

    upwards = Window.partitionBy(*block).orderBy(F.desc("rank"))
    later_ranks = upwards.rangeBetween(Window.unboundedPreceding, -1)
    judged = cells.join(beyond, block, "left").withColumns(
        {
            "_later": F.greatest(F.max(share).over(later_ranks), "_beyond"),
            "_new_rank": ~F.lag("rank").over(upwards).eqNullSafe(F.col("rank")),
        }
    )
    misplaced = F.coalesce(F.col("_later") > share, F.isnotnull("_later"))
    by_rank = judged.groupBy(*RANK_GROUP).agg(
        F.sum("row_count").alias("row_count"),
        F.count_if("_new_rank").alias("_ranks"),
        F.sum(F.when(misplaced, F.col("row_count")).otherwise(0)).alias(
            "misplaced_rows"
        ),
    )
    by_term = final.groupBy(*RANK_GROUP).agg(
        F.count_distinct("search_term").alias("_terms")
    )
    audited = by_rank.join(by_term, list(RANK_GROUP)).selectExpr(
        *RANK_GROUP,
        "row_count",
        "row_count - _ranks AS repeated_ranks",
        "row_count - _terms AS repeated_terms",
        "misplaced_rows",
    )
    return audited.filter(
        "greatest(repeated_ranks, repeated_terms, misplaced_rows) > 0"
    )


def tie_break_differences(
    staging: DataFrame, terms: Terms = DEFAULT_TERMS, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """The distinct staged rows that the old tie-break by label ranks differently from the rule.

    Prefixing the demoted term also demotes terms that merely contain it, and fails against terms
    that start beyond ASCII. Only the windows that hold such a term can differ, so only these are
    ranked.
    """
    demoted = terms.demoted.label
    term = F.col("search_term")
    label = legacy_sort_label(term, demoted)
    sorts_late = term >= legacy_sort_label(F.lit(demoted), demoted)
    exposed = staging.filter((term != demoted) & ((label != term) | sorts_late))
    window = F.struct(*RANK_GROUP)
    # Once saved, the windows have a known size, and if that is small staging needs no shuffle.
    windows = materialize(exposed.select(window.alias("_window")).distinct())
    rows = staging.join(windows, window == F.col("_window"), "left_semi")
    labelled = materialize(rows.distinct()).withColumn("sort_label", label)
    orders = {
        "label_rank": [F.desc_nulls_last("search_term_interest"), F.asc("sort_label")],
        "rule_rank": rank_order(terms),
    }
    numbered = number_rows(labelled, RANK_GROUP, orders, rows_per_task=rows_per_task)
    return numbered.filter("label_rank != rule_rank")


def reconcile_layers(
    raw: DataFrame, staging: DataFrame, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Per window, the staged keys that match or differ from the newest pulls, or lack a partner."""

    def keys_where(holds: Callable[[Term], Column]) -> Column:
        return sum(holds(term).cast("long") for term in terms)

    on_both_sides = keys_where(lambda term: stored_rows(term) > 0)
    differing = keys_where(stored_share_differs)
    # Every staged key counts as lacking a partner, and each pull takes back those that it has.
    counts = {
        "matching_keys": on_both_sides - differing,
        "differing_keys": differing,
        "raw_only_keys": len(terms) - on_both_sides,
        "staging_only_keys": -on_both_sides,
    }
    pulled = match_staging(get_latest_pulls(raw, terms), staging, terms).withColumns(
        counts
    )
    staged = (
        staging.select(*STAGING_KEY)
        .distinct()
        .withColumn("staging_only_keys", F.lit(1))
    )
    windows = pulled.unionByName(staged, allowMissingColumns=True).groupBy(*WINDOW)
    return windows.agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in counts])


def revision_drift(raw: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Per country and term, how far the newest pull of a window moved away from its first."""
    windows = rename_geoname_to_country(raw).groupBy(*RANK_GROUP)
    ends = windows.agg(
        first_pull_agg(terms).alias("_first"), latest_pull_agg(terms).alias("_newest")
    )

    def drift(term: Term) -> Fields:
        first = f"_first.`{term.column}`"
        newest = f"_newest.`{term.column}`"
        change = F.expr(f"abs({newest} - {first})")
        moved = rank_in_row(term, terms, "_first") != rank_in_row(
            term, terms, "_newest"
        )
        return {
            "repulled_windows": F.count("*"),
            "share_changes": F.count_if(F.expr(f"{first} IS DISTINCT FROM {newest}")),
            "rank_changes": F.count_if(moved),
            "mean_abs_change": F.avg(change),
            "max_abs_change": F.max(change),
        }

    repulled = ends.filter("_first.batch_date < _newest.batch_date")
    return aggregate_per_term(repulled, ["country"], terms, drift)


def name_variants(raw: DataFrame) -> DataFrame:
    """The region names that differ from another only in case or spacing, with the usual one."""
    names = key_counts(raw, ["geoname"]).withColumn(
        "_canonical", canonical_region("geoname")
    )
    most_rows_first = F.struct(F.negative("row_count"), "geoname")
    families = names.groupBy("_canonical").agg(
        F.min(most_rows_first)["geoname"].alias("preferred_name"),
        F.count("*").alias("_spellings"),
    )
    variants = names.join(families.filter("_spellings > 1"), "_canonical")
    return variants.select("geoname", "row_count", "preferred_name")
