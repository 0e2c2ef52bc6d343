"""Skew-aware ``row_number`` per group, for tables where a group may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from termtide.operators.keys import find_new_rows
from termtide.session import repartition_for_parallelism
from termtide.workspace import materialize

ROWS_PER_TASK = 500_000

# Expected number of sampled rows for a group that is exactly at the skew threshold.
_SAMPLED_ROWS_PER_TASK = 1_000

# Excluding known keys takes three sorts per task: one for the window and one per side of the join.
_SORTS_WITH_KNOWN_KEYS = 3


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    orderings: Mapping[str, Sequence[Column]],
    *,
    known_keys: DataFrame | None = None,
    clustered: bool = False,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add a 1-based row number per group for each entry of ``orderings`` (column name: sort keys).

    Each ordering must break all ties between distinct rows in a group; exact duplicates get
    consecutive numbers. Regular groups use a single window. Groups above ``rows_per_task`` rows,
    detected by a sampling job that runs eagerly, are range-partitioned and numbered in parallel.
    Both paths produce the same numbers.

    Rows matching ``known_keys``, which must include the group columns, are numbered and then
    dropped. With ``clustered``, groups with the same value in their first column are co-located in
    one task, or split across as many as the sample indicates, and the task count scales with the
    row count.
    """
    hashes = {"group": F.xxhash64(*group_cols)}
    if clustered:
        hashes["cluster"] = F.xxhash64(group_cols[0])
    skewed_keys, num_tasks = _find_skewed_keys(df, hashes, rows_per_task)
    if known_keys is not None and num_tasks > 1:
        num_tasks *= _SORTS_WITH_KNOWN_KEYS
    # AQE sizes partitions by compressed bytes and would give a task millions of rows to sort.
    partition_args = (
        [num_tasks]
        if num_tasks > df.sparkSession.sparkContext.defaultParallelism
        else []
    )

    def join_skewed_keys(input_df: DataFrame, hash_name: str, how: str) -> DataFrame:
        return input_df.join(
            skewed_keys[hash_name], hashes[hash_name] == F.col("_hash"), how
        )

    salt_cols = ["_piece"] if "cluster" in skewed_keys else []

    def repartition_by_cluster(input_df: DataFrame) -> DataFrame:
        if salt_cols:
            salt = F.pmod(hashes["group"], F.coalesce("_tasks", F.lit(1))).alias(
                *salt_cols
            )
            input_df = join_skewed_keys(input_df, "cluster", "left").select(
                *input_df.columns, salt
            )
        return (
            input_df.repartition(*partition_args, group_cols[0], *salt_cols)
            if clustered
            else input_df
        )

    def build_sort_key(columns: Sequence[str]) -> list[str]:
        # Sorts are faster with a selective leading column; the cluster column barely varies in a task.
        return [
            *sorted(columns, key=lambda column: clustered and column == group_cols[0]),
            *salt_cols,
        ]

    non_skewed = (
        join_skewed_keys(df, "group", "left_anti") if "group" in skewed_keys else df
    )
    numbered = _number_by_window(
        repartition_by_cluster(non_skewed), build_sort_key(group_cols), orderings
    )
    if known_keys is not None:
        join_keys = build_sort_key(known_keys.columns)
        numbered = numbered.join(
            repartition_by_cluster(known_keys.distinct()), join_keys, "left_anti"
        )
    numbered = numbered.select(*dict.fromkeys([*df.columns, *orderings]))
    if "group" not in skewed_keys:
        return numbered

    # Collapse duplicates into runs (a row and its count), so the known-keys join has no hot key.
    runs = join_skewed_keys(df, "group", "left_semi").groupBy(*df.columns)
    runs = runs.agg(F.count("*").alias("_copies"))
    for name, sort_keys in orderings.items():
        runs = _number_runs(runs, group_cols, sort_keys, name)
    if known_keys is not None:
        runs = find_new_rows(runs, known_keys, known_keys.columns)
    return numbered.unionByName(
        _expand_runs(runs, group_cols, list(orderings), rows_per_task)
    )


def _find_skewed_keys(
    df: DataFrame, hashes: Mapping[str, Column], rows_per_task: int
) -> tuple[dict[str, DataFrame], int]:
    """Sample ``df`` to find the ``_hash`` values that need more than one task (``_tasks``).

    Return the skewed values for each entry of ``hashes`` that has any, and the estimated task count
    for the whole input. A hash collision only routes a small key through the skew path. The values
    are materialized so that Spark can tell whether they are small enough to broadcast.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    # The trailing constant puts all rows under one hash, which gives the total size.
    exploded_hashes = F.posexplode(F.array(*hashes.values(), F.lit(0))).alias(
        "_way", "_hash"
    )
    sizes = df.sample(fraction, seed=0).select(exploded_hashes).groupBy("_way", "_hash")
    sizes = sizes.agg(F.ceil(F.count("*") / (rows_per_task * fraction)).alias("_tasks"))
    skewed = materialize(sizes.filter("_tasks > 1"))
    max_tasks_by_index = dict(skewed.groupBy("_way").agg(F.max("_tasks")).collect())
    num_tasks = max_tasks_by_index.pop(len(hashes), 1)
    return {
        list(hashes)[i]: skewed.filter(F.col("_way") == i) for i in max_tasks_by_index
    }, num_tasks


def _number_by_window(
    df: DataFrame, group_cols: Sequence[str], orderings: Mapping[str, Sequence[Column]]
) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    return df.withColumns(
        {
            name: F.row_number().over(group_window.orderBy(*sort_keys)).cast("long")
            for name, sort_keys in orderings.items()
        }
    )


def _number_runs(
    runs: DataFrame,
    group_cols: Sequence[str],
    sort_keys: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Assign each run of duplicates the row number of its first row."""
    # Range boundaries are sampled. Materializing the slices keeps them consistent for both reads
    # below, even if Spark recomputes one of them after losing an executor.
    sliced = runs.repartitionByRange(*group_cols, *sort_keys).withColumn(
        "_slice", F.spark_partition_id()
    )
    sliced = materialize(sliced).withColumn("_part", F.struct(*group_cols, "_slice"))

    sizes = sliced.groupBy("_part").agg(F.sum("_copies").alias("_copies"))
    slice_window = Window.partitionBy(
        *[f"_part.{column}" for column in group_cols]
    ).orderBy("_part._slice")
    offsets = sizes.select(
        "_part", _count_preceding_rows(slice_window).alias("_offset")
    )

    run_start = (
        F.col("_offset")
        + _count_preceding_rows(Window.partitionBy("_part").orderBy(*sort_keys))
        + 1
    )
    return sliced.join(offsets, "_part").select(
        *runs.columns, run_start.alias(output_col)
    )


def _count_preceding_rows(window_spec: WindowSpec) -> Column:
    cumulative_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum("_copies").over(cumulative_window) - F.col("_copies")


def _expand_runs(
    runs: DataFrame,
    group_cols: Sequence[str],
    number_cols: Sequence[str],
    rows_per_task: int,
) -> DataFrame:
    """Explode runs back into rows, distributing long runs across tasks in chunks."""
    chunk_size = max(1, rows_per_task // 16)
    last_index = F.col("_copies") - 1
    chunks = runs.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), last_index, F.lit(chunk_size)))
    )
    bucket = F.floor((F.col(number_cols[0]) + F.col("_chunk")) / chunk_size)
    copy_index = F.explode(
        F.sequence("_chunk", F.least(F.col("_chunk") + chunk_size - 1, last_index))
    )
    expanded = repartition_for_parallelism(chunks, *group_cols, bucket).withColumn(
        "_copy", copy_index
    )
    numbered = expanded.withColumns(
        {name: F.col(name) + F.col("_copy") for name in number_cols}
    )
    return numbered.drop("_copies", "_chunk", "_copy")
