"""Find all edges between components using prefix and positional filtering (Xiao et al., 2008).

Shingles are ordered by ascending frequency. The overlap of two sets is bounded by their suffixes
starting at the first shared shingle, so that shingle must appear in both prefixes. Boilerplate
shared by many texts sorts late, and only generates candidates for texts that contain little else.

A large cluster of near-duplicates shares even its prefix shingles. However, one edge is enough to
join a component, so candidates are checked in batches of increasing size, starting with the most
central set. Once a set joins a shingle's largest component, it stops probing that shingle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtide.llm.columns import deterministic_uniform
from termtide.llm.components import connected_components, with_roots
from termtide.llm.joins import join_key_summary, salted_join
from termtide.workspace import materialize

# Prevents floating-point error from excluding a count that is exactly on a bound.
ROUNDING_TOLERANCE = 1e-6

_INITIAL_BATCH_SIZE = 4
_BATCH_GROWTH_FACTOR = 16


def merge_similar_components(
    sets: DataFrame,
    roots: DataFrame,
    threshold: float,
    verify: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge the components in ``roots`` that contain sets meeting the similarity threshold.

    ``sets`` has one row per ``node`` with its distinct ``shingles``. ``verify`` takes candidate
    node pairs and returns the confirmed edges. The final batch covers all remaining candidates.
    """
    entries = materialize(_build_prefix_index(sets, threshold))
    # Check all remaining candidates in one batch once they average only a few per set.
    pair_budget = _BATCH_GROWTH_FACTOR * sets.count()
    batch_size = _INITIAL_BATCH_SIZE
    while True:
        entries = _filter_cross_component_entries(
            with_roots(entries.select("shingle", "node", "size", "reach"), roots)
        )
        probes = _build_probes(entries)
        estimated_pairs, max_list_length = probes.agg(
            F.sum("length"), F.max("length")
        ).first()
        if not estimated_pairs:
            return roots
        batch_size = max_list_length if estimated_pairs <= pair_budget else batch_size
        edges = verify(_pairs(probes, entries, batch_size))
        roots = connected_components(roots.union(edges))
        if batch_size >= max_list_length:
            return roots
        batch_size *= _BATCH_GROWTH_FACTOR


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Index the shingles that could be the first one a set shares with a similar set.

    ``reach`` is the maximum size of a set that can still match from that position. Shingles unique
    to one set sort first and are omitted from the index.
    """
    entries = sets.select(
        "node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    shared_shingles = materialize(
        entries.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    suffix_length = F.row_number().over(frequency_window)
    reach = F.floor(
        suffix_length * (1 + 1 / threshold) - F.col("size") + ROUNDING_TOLERANCE
    )
    with_counts = join_key_summary(
        entries, shared_shingles, "shingle", spread_by="node"
    )
    with_reach = with_counts.select("shingle", "node", "size", reach.alias("reach"))
    return with_reach.filter(
        F.col("reach") + ROUNDING_TOLERANCE >= threshold * F.col("size")
    )


def _posting_list_id() -> Column:
    """Assign an entry to one of its shingle's two posting lists: 0 if the set can still match one
    of its own size, as the smaller set in a pair must, or 1 if it can only match smaller sets.
    """
    return (F.col("reach") < F.col("size")).cast("int")


def _filter_cross_component_entries(entries: DataFrame) -> DataFrame:
    """Keep entries whose shingle spans multiple components, adding ``largest`` and ``lists``."""
    component_stats = entries.groupBy(
        "shingle", "root", _posting_list_id().alias("list")
    ).agg(
        F.count("*").alias("count"),
        F.min("size").alias("size"),
        F.max(F.struct("reach", "node")).alias("central"),
    )

    def summarize_posting_list(list_id: int) -> Column:
        count, size, central = (
            F.when(F.col("list") == list_id, F.col(name))
            for name in ("count", "size", "central")
        )
        return F.struct(
            F.sum(count).alias("length"),
            F.min(size).alias("least"),
            F.max(central).alias("central"),
        )

    shingle_stats = component_stats.groupBy("shingle").agg(
        (F.min("root") != F.max("root")).alias("contested"),
        F.max_by("root", "count").alias("largest"),
        F.array(summarize_posting_list(0), summarize_posting_list(1)).alias("lists"),
        F.sum("count").alias("count"),
    )
    shingle_stats = materialize(shingle_stats.filter("contested"))
    return materialize(
        join_key_summary(entries, shingle_stats, "shingle", spread_by="node")
    )


def _build_probes(entries: DataFrame) -> DataFrame:
    """Return the posting lists each set should probe for candidates.

    Sets in a shingle's largest component are skipped, as every cross-component pair has at least
    one set outside it.
    """
    outside_largest = entries.filter("root != largest")
    posting_lists = outside_largest.select(
        "*", F.posexplode("lists").alias("list", "about")
    )
    size_compatible = posting_lists.filter(
        "about.least <= reach AND size <= about.central.reach"
    )
    return size_compatible.filter(F.col("list") + _posting_list_id() < 2).select(
        F.xxhash64("shingle", "list").alias("list"),
        "node",
        "root",
        "size",
        "reach",
        "about.length",
    )


def _pairs(probes: DataFrame, entries: DataFrame, batch_size: int) -> DataFrame:
    """Pair each probe with its list's central set and about ``batch_size`` hash-sampled sets."""
    list_stats = F.col("lists")[_posting_list_id()]
    is_sampled = (
        deterministic_uniform(F.col("node")) * list_stats["length"] < batch_size
    )
    postings = entries.filter(
        is_sampled | (F.col("node") == list_stats["central"]["node"])
    ).select(
        F.xxhash64("shingle", _posting_list_id()).alias("list"),
        F.struct("node", "root", "size", "reach").alias("partner"),
    )
    joined = salted_join(probes, postings, "list", spread_by="node")
    pairs = joined.filter(
        "root != partner.root AND partner.size <= reach AND size <= partner.reach"
    )
    nodes = ("node", "partner.node")
    return pairs.select(
        F.greatest(*nodes).alias("one"), F.least(*nodes).alias("other")
    ).distinct()
