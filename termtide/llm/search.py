"""Exact top-k inner-product search using tiled matrix multiplication.

Queries are hash-partitioned into blocks and candidates into shards. Each block-shard pair is a
tile, scored by one task. Each tile keeps its top k per query, and the partial results are merged
by tree aggregation. Nothing is broadcast or collected, so both inputs can be arbitrarily large.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtide.llm.batches import lengths_to_offsets, concat_ranges

_TOP_K_SCHEMA = (
    "query_id bigint, shard bigint, top array<struct<cost bigint, vec_id bigint>>"
)

# Maximum number of scores per matrix multiplication (16 MB), regardless of tile size.
_SCORE_BATCH_SIZE = 2**21

# Below this bound, integer sums are exact in double precision regardless of summation order.
_MAX_EXACT_DOUBLE_INT = 2.0**53


def quantize(
    vectors: DataFrame, scale: int = 256, vector_col: str = "embedding"
) -> DataFrame:
    """Quantize each component x to ``floor(scale * x)``, stored as a double.

    Rows whose vector is null or has a null or non-finite component are dropped.
    """

    def quantize_value(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < _MAX_EXACT_DOUBLE_INT, F.floor(scaled)).otherwise(
            scaled
        )

    is_finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return vectors.filter(is_finite).withColumn(
        vector_col, F.transform(vector_col, quantize_value)
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_own: bool = True,
    tile_components: int = 2**22,
    fan_in: int = 64,
) -> DataFrame:
    """Return the top k inner products per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components must be integer-valued, as produced by :func:`quantize`. Scores are exact, and
    returned scores must fit in a long. Ties go to the smaller id, and a query with fewer than k
    candidates returns them all. ``exclude_own`` skips candidates with the same id as the query.
    Rows with a null id or vector are dropped, missing and null components are treated as zero, and
    rows are deduplicated. Different queries with the same id share one result list. Other columns
    are ignored.

    Each side of a tile holds about ``tile_components`` values. Shuffle volume is inversely
    proportional to this setting, so set it as high as task memory allows.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    left, right = (
        df.select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>"))
        .toDF("id", "vector")
        .dropna()
        for df in (queries, candidates)
    )
    blocks = _count_partitions(left, tile_components)
    cores = queries.sparkSession.sparkContext.defaultParallelism
    shards = max(
        _count_partitions(right, tile_components), math.ceil(2 * cores / blocks)
    )

    def group_by_tile(
        df: DataFrame, part_col: str, n_parts: int, replica_col: str, n_replicas: int
    ):
        keyed = df.distinct().withColumn(
            part_col, F.pmod(F.xxhash64("id", "vector"), F.lit(n_parts))
        )
        replicated = keyed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        tile = (F.col("block").cast("long") * shards + F.col("shard")).alias("tile")
        # Set the partition count explicitly: a tile needs far more compute than its size suggests.
        partitioned = replicated.select(tile, "id", "vector").repartition(
            blocks * shards, "tile"
        )
        return partitioned.groupBy("tile")

    score_tile = partial(_score_tile, k=k, shards=shards, exclude_own=exclude_own)
    tile_results = (
        group_by_tile(left, "block", blocks, "shard", shards)
        .cogroup(group_by_tile(right, "shard", shards, "block", blocks))
        .applyInArrow(lambda block, shard: score_tile(block, shard), _TOP_K_SCHEMA)
    )
    ranked = _merge_top_k(tile_results, k, shards, fan_in).select(
        "query_id", F.posexplode("top")
    )
    return ranked.select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        F.col("col.vec_id").alias("vec_id"),
        (-F.col("col.cost")).alias("score"),
    )


def _count_partitions(df: DataFrame, tile_components: int) -> int:
    n_rows, max_dim = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, math.ceil(n_rows * max(max_dim or 0, 1) / tile_components))


def _merge_top_k(results: DataFrame, k: int, shards: int, fan_in: int) -> DataFrame:
    """Merge each query's top-k lists into one, ``fan_in`` at a time. Cost is the negated score."""
    merged = F.slice(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("top")))), 1, k
    )
    parent_shard = F.floor(F.col("shard") / fan_in).alias("shard")
    while True:
        results = results.groupBy("query_id", parent_shard).agg(merged.alias("top"))
        shards = math.ceil(shards / fan_in)
        if shards == 1:
            return results


def _score_tile(
    block: pa.Table, shard: pa.Table, k: int, shards: int, exclude_own: bool
) -> pa.Table:
    (query_ids, queries), (vec_ids, candidates) = _to_padded_matrix(
        block
    ), _to_padded_matrix(shard)
    dim = min(queries.shape[1], candidates.shape[1])
    queries, candidates = _ensure_exact_dtype(queries[:, :dim], candidates[:, :dim])

    results = [np.empty((3, 0), np.int64)]
    batch_size = max(1, _SCORE_BATCH_SIZE // max(len(vec_ids), 1))
    for start in range(0, len(query_ids) if len(vec_ids) else 0, batch_size):
        scores = queries[start : start + batch_size] @ candidates.T
        if exclude_own:
            scores[query_ids[start : start + batch_size, None] == vec_ids] = -math.inf
        rows, cols = _best(scores, k)
        results.append(
            np.stack([start + rows, vec_ids[cols], scores[rows, cols].astype(np.int64)])
        )
    rows, top_ids, top_scores = np.concatenate(results, axis=1)

    entries = pa.StructArray.from_arrays([-top_scores, top_ids], ["cost", "vec_id"])
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(query_ids)))
    return pa.table(
        {
            "query_id": query_ids,
            "shard": block["tile"].to_numpy() % shards,
            "top": pa.ListArray.from_arrays(offsets, entries),
        }
    )


def _to_padded_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors as a zero-padded matrix."""
    table = table.sort_by("id")
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    flat_indices = concat_ranges(np.arange(len(lengths)) * matrix.shape[1], lengths)
    matrix.ravel()[flat_indices] = (
        pc.list_flatten(table["vector"]).fill_null(0).to_numpy()
    )
    if not (np.isfinite(matrix) & (matrix == np.floor(matrix))).all():
        raise ValueError("components must be whole numbers; quantize the vectors first")
    return table["id"].to_numpy(), matrix


def _ensure_exact_dtype(
    queries: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert the matrices to arbitrary-precision integers if their product could be rounded."""
    bound = np.abs(queries).sum(axis=1).max(initial=0) * np.abs(candidates).max(
        initial=0
    )
    if bound < _MAX_EXACT_DOUBLE_INT:
        return queries, candidates
    as_integers = np.frompyfunc(int, 1, 1)
    return as_integers(queries), as_integers(candidates)


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top k scores without a full sort. Lower indices win ties."""
    cutoff_index = max(scores.shape[1] - k, 0)
    cutoff = np.partition(scores, cutoff_index, axis=1)[:, cutoff_index, None]
    above = scores > cutoff
    tied = (scores == cutoff) & (cutoff > -math.inf)
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(
        above | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots))
    )
