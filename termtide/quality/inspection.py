"""Full inspection of a stored layer: duplicate keys, wrong totals, zero shares and invalid ranks."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide.functions.dates import DateRange, in_scope
from termtide.functions.shares import share_total
from termtide.model import (
    BIGINT,
    DATE,
    DEFAULT_TERMS,
    RANK_GROUP,
    STRING,
    Terms,
    build_schema,
)
from termtide.operators.numbering import number_rows
from termtide.operators.ranking import rank_order
from termtide.quality.checks import CheckResult, DataQualityError, duplicates_by_date
from termtide.session import local_table, partitioned_io
from termtide.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_VIOLATION_COLUMNS = (
    "duplicate_keys",
    "wrong_totals",
    "zero_groups",
    "broken_rankings",
)
_COUNT_COLUMNS = ("row_count", *_VIOLATION_COLUMNS)
_SCHEMA = build_schema(
    layer=STRING, start_date=DATE, **dict.fromkeys(_COUNT_COLUMNS, BIGINT)
)


class InspectionResult(NamedTuple):
    """Row and violation counts for one layer and start date.

    The last three fields count the groups whose shares do not total 100, that contain a share of 0,
    and whose stored ranks differ from the recomputed ranks. A group is a single row in the raw
    layer and a (country, window) pair in the others. Only the final layer has ranks.
    """

    layer: str
    start_date: date | None
    row_count: int
    duplicate_keys: int
    wrong_totals: int
    zero_groups: int
    broken_rankings: int | None


def inspect_layer(
    warehouse: Warehouse,
    layer: str,
    *,
    scope: DateRange | None = None,
    strict: bool = False,
) -> list[InspectionResult]:
    """Inspect a stored layer and log its totals. If ``strict``, then raise on any violation."""
    df = warehouse.layers[layer].recovered().read().filter(in_scope(scope))
    with partitioned_io(warehouse.spark):
        inspections = [
            InspectionResult(*row)
            for row in violations_by_date(layer, df, warehouse.terms).collect()
        ]
    totals = {
        name: sum(getattr(row, name) or 0 for row in inspections)
        for name in _COUNT_COLUMNS
    }
    violations = ", ".join(
        f"{totals[name]} {name}" for name in _VIOLATION_COLUMNS if totals[name]
    )
    logger.log(logging.WARNING if violations else logging.INFO, "%s: %s", layer, totals)
    if strict and violations:
        result = CheckResult(
            layer, totals["row_count"], totals["duplicate_keys"], passed=False
        )
        raise DataQualityError({layer: result}, violations)
    return inspections


def violations_by_date(
    layer: str, df: DataFrame, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return one :class:`InspectionResult` row per start date.

    ``layer`` is ``raw``, ``staging`` or ``final``.
    """
    rank_violations = F.count_if("_broken") if layer == "final" else F.lit(None)
    group_stats_df = (
        _summarize_groups(layer, df, terms)
        .groupBy(F.lit(layer).alias("layer"), "start_date")
        .agg(
            F.count_if(~F.col("_total").eqNullSafe(100)).alias("wrong_totals"),
            F.count_if("_has_zero").alias("zero_groups"),
            rank_violations.cast("long").alias("broken_rankings"),
        )
    )
    duplicate_stats_df = duplicates_by_date(terms, **{layer: df})
    stats_df = group_stats_df.unionByName(duplicate_stats_df, allowMissingColumns=True)
    return stats_df.groupBy("layer", "start_date").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def inspections_table(
    spark: SparkSession, inspections: Iterable[InspectionResult]
) -> DataFrame:
    return local_table(spark, inspections, _SCHEMA)


def _summarize_groups(layer: str, df: DataFrame, terms: Terms) -> DataFrame:
    if layer == "raw":
        has_zero = F.array_contains(F.array(*terms.columns), 0)
        return df.withColumns({"_total": share_total(terms), "_has_zero": has_zero})
    share = F.col("search_term_interest")
    total = F.sum(share.cast("decimal(19, 0)"))
    agg_exprs = [total.alias("_total"), F.bool_or(share == 0).alias("_has_zero")]
    if layer == "final":
        # Duplicate rows may be ranked in either order, so use the stored rank as the tiebreaker.
        df = number_rows(df, RANK_GROUP, {"_due": [*rank_order(terms), F.asc("rank")]})
        agg_exprs.append(
            F.bool_or(~F.col("_due").eqNullSafe(F.col("rank"))).alias("_broken")
        )
    return df.groupBy(*RANK_GROUP).agg(*agg_exprs)
