"""Distributed k-nearest-neighbor search over region profiles, without a cross join.

Profile space is partitioned into cells of about equal size, which are the keys of two shuffles:

1. Each region finds candidate neighbors in its own cell. The distance to the farthest one gives a
   search radius that must contain its true nearest neighbors.
2. Each region is replicated to every cell within that radius, and the closest candidates are kept.

Executors split the cells level by level, each from its own sample, until they are small enough.

No candidate is skipped. Profiles are jittered by about 1e-9, using a hash of the region name, so
that even many identical profiles are partitioned evenly. Neighbors are exact up to that jitter,
and the reported distances are computed from the original profiles.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtide.model import DEFAULT_TERMS, Terms
from termtide.models.kernels import (
    SpacePartitionTree,
    to_matrix,
    find_nearest_neighbors,
)
from termtide.models.profiles import profile_columns
from termtide.workspace import materialize

_SAMPLES_PER_CELL = 64
_POINTS_PER_GROUP = 100_000


def nearest_regions(
    profiles: DataFrame,
    terms: Terms = DEFAULT_TERMS,
    num_peers: int = 5,
    cell_size: int = 1_024,
    level_depth: int = 10,
) -> DataFrame:
    """Return the nearest neighbors per ``country``: ``place``, ``peer`` and Euclidean ``distance``.

    Each level splits a cell into at most 2^``level_depth`` cells, bounding the sample size per task.
    """
    columns = profile_columns(terms)
    points = materialize(
        profiles.select(
            "country",
            F.array(*columns).alias("profile"),
            F.array(*map(_add_jitter, columns)).alias("position"),
            F.lit(0).cast("long").alias("cell"),
            F.lit(0.0).alias("radius"),
        )
    )
    num_regions, levels = points.count(), []
    depth = (num_regions // cell_size).bit_length()
    for current_depth in range(0, depth, level_depth):
        levels.append(
            _TreeLevel.cut(
                points,
                min(level_depth, depth - current_depth),
                num_regions >> current_depth,
            )
        )
        points = materialize(levels[-1].descend(points))

    def compute_radius(cell_points: pa.Table) -> pa.Table:
        positions = to_matrix(cell_points["position"])
        radius = find_nearest_neighbors(positions, positions, num_peers + 1)[0][:, -1]
        return cell_points.drop_columns("radius").append_column("radius", [radius])

    def search_cell(queries: pa.Table) -> pa.Table:
        local_idx = np.flatnonzero(
            queries["home"].to_numpy() == queries["cell"].to_numpy()
        )
        positions = to_matrix(queries["position"])
        vectors = to_matrix(queries["profile"])
        neighbors = find_nearest_neighbors(
            positions[local_idx], positions, num_peers + 1
        )[1]
        query_idx = np.nonzero(neighbors >= 0)[0]
        peer_idx = local_idx[neighbors[neighbors >= 0]]
        names = queries["country"]
        distance = np.linalg.norm(vectors[query_idx] - vectors[peer_idx], axis=1)
        return pa.table(
            {
                "country": names.take(query_idx),
                "peer": names.take(peer_idx),
                "distance": distance,
            }
        )

    queries = points.groupBy("cell").applyInArrow(compute_radius, points.schema)
    queries = queries.withColumns(
        {"home": F.col("cell"), "cell": F.lit(0).cast("long")}
    )
    for level in levels:
        queries = level.descend(queries)
    candidates = queries.groupBy("cell").applyInArrow(
        search_cell, "country string, peer string, distance double"
    )
    rank = F.row_number().over(
        Window.partitionBy("country").orderBy("distance", "peer")
    )
    nearest = (
        candidates.filter("country != peer")
        .withColumn("place", rank)
        .filter(F.col("place") <= num_peers)
    )
    return nearest.select("country", F.col("place").cast("long"), "peer", "distance")


@dataclass(frozen=True)
class _TreeLevel:
    """A tree level that splits each cell into 2^``depth`` children, with a ``cuts`` row per cell."""

    cuts: DataFrame
    depth: int
    points_per_cell: int

    @classmethod
    def cut(cls, points: DataFrame, depth: int, points_per_cell: int) -> _TreeLevel:
        def split_cell(sample: pa.Table) -> pa.Table:
            axis, threshold = SpacePartitionTree.cut(
                to_matrix(sample["position"]), depth
            )
            return pa.table(
                {"cell": sample["cell"][:1], "axis": [axis], "threshold": [threshold]}
            )

        fraction = min(1.0, (_SAMPLES_PER_CELL << depth) / points_per_cell)
        samples_by_cell = (
            points.select("cell", "position").sample(fraction, seed=0).groupBy("cell")
        )
        splits = samples_by_cell.applyInArrow(
            split_cell, "cell long, axis array<long>, threshold array<double>"
        )
        return cls(materialize(splits), depth, points_per_cell)

    def descend(self, points: DataFrame) -> DataFrame:
        """Replicate each point to every child cell that contains it or is within its radius."""
        depth = self.depth
        num_salts = 1 + self.points_per_cell // _POINTS_PER_GROUP

        def assign_child_cells(group: pa.Table, splits: pa.Table) -> pa.Table:
            if not len(group):
                return group.drop_columns("part")
            index, child_cell = np.arange(len(group)), 0
            if len(splits):
                tree = SpacePartitionTree(
                    to_matrix(splits["axis"])[0], to_matrix(splits["threshold"])[0]
                )
                index, child_cell = tree.reach(
                    to_matrix(group["position"]), group["radius"].to_numpy()
                )
            cell = (group["cell"].to_numpy()[index] << depth) + child_cell
            return (
                group.drop_columns(["cell", "part"])
                .take(index)
                .append_column("cell", [cell])
            )

        salted_points = points.withColumn(
            "part", F.pmod(F.hash("country"), F.lit(num_salts))
        )
        replicated_splits = self.cuts.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        groups = salted_points.groupBy("cell", "part").cogroup(
            replicated_splits.groupBy("cell", "part")
        )
        return groups.applyInArrow(assign_child_cells, points.schema)


def _add_jitter(column: str) -> Column:
    normalized_hash = F.xxhash64("country", F.lit(column)) / 2.0**63
    return F.col(column) + (1 + F.abs(column)) * 1e-9 * normalized_hash
