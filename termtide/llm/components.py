"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtide.llm.joins import salted_join
from termtide.workspace import materialize


def connected_components(
    edges_df: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node id in its component.

    ``edges_df`` has two columns of node ids. The number of passes is logarithmic in component size.
    Each pass is materialized, so losing an executor only recomputes part of one. Adjacency lists
    are never collected: a pass aggregates minimums and joins them back, salting high-degree nodes.
    Before each pass, every task contracts its partition of about ``edges_per_task`` edges into
    stars, which eliminates most passes.
    """
    edges_df = materialize(edges_df.toDF("node", "root"))
    while True:
        num_partitions = max(1, math.ceil(edges_df.count() / edges_per_task))
        stars_df = edges_df.repartition(num_partitions).mapInArrow(
            _build_local_stars, "node bigint, root bigint"
        )
        edges_df = materialize(stars_df)
        if num_partitions == 1 or _is_star_forest(edges_df):
            return edges_df
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))


def with_roots(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add each row's component ``root``, defaulting to its ``node`` if not in ``roots_df``."""
    return df.join(roots_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _build_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition, linking each non-root node to its component's minimum node."""
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    nodes, indices = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *endpoints]), return_inverse=True
    )
    parent = np.arange(len(nodes))
    pairs = indices.reshape(2, -1)
    while (pairs := parent[pairs][:, parent[pairs[0]] != parent[pairs[1]]]).size:
        np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    non_root_mask = parent != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[non_root_mask], "root": nodes[parent[non_root_mask]]}
    )


def _find_min_neighbours(edges_df: DataFrame, key: str) -> DataFrame:
    return (
        edges_df.groupBy(F.col("node").alias("of"))
        .agg(F.min("root"))
        .toDF(key, "least")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if it is smaller."""
    joined_df = salted_join(
        edges_df,
        _find_min_neighbours(edges_df, "root"),
        "root",
        "left",
        spread_by="node",
    )
    return joined_df.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = salted_join(
        edges_df, _find_min_neighbours(edges_df, "node"), "node", spread_by="root"
    )
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "root")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.count("*").alias("edges"), F.min("side").alias("side")
    )
    return degrees_df.filter("side = 0 AND edges > 1").count() == 0
