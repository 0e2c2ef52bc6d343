"""Single-layer data quality checks: duplicate keys, share totals and zero shares."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide.model import (
    BIGINT,
    BOOLEAN,
    DEFAULT_TERMS,
    RANK_GROUP,
    RAW_KEY,
    STAGING_KEY,
    STRING,
    Terms,
    build_schema,
)
from termtide.operators.keys import count_duplicates
from termtide.session import local_table, partitioned_io

logger = logging.getLogger(__name__)

# The unique key of each layer. The final layer's key includes the rank, so a term stored under two
# ranks passes this check; `audits.audit_ranks` detects that case.
CHECKED_KEYS = {"raw": RAW_KEY, "staging": STAGING_KEY, "final": (*STAGING_KEY, "rank")}

_RESULT_SCHEMA = build_schema(
    layer=STRING, row_count=BIGINT, duplicate_keys=BIGINT, passed=BOOLEAN
)


class DuplicateStats(NamedTuple):
    """Row and duplicate key counts for one layer and start date."""

    layer: str
    start_date: date | None
    row_count: int
    duplicate_keys: int


@dataclass(frozen=True)
class CheckResult:
    """The outcome of one layer's duplicate check."""

    layer: str
    row_count: int
    duplicate_keys: int
    passed: bool


class DataQualityError(RuntimeError):
    """Raised when a check fails in strict mode. Data already loaded is not rolled back."""

    def __init__(
        self, results: Mapping[str, CheckResult], violations: str = "repeated keys"
    ):
        self.results = results
        failed_layers = [
            layer for layer, result in results.items() if not result.passed
        ]
        super().__init__(f"{violations} in {', '.join(failed_layers)}")


def duplicates_by_date(terms: Terms = DEFAULT_TERMS, **layers: DataFrame) -> DataFrame:
    """Return one :class:`DuplicateStats` row per given layer and start date.

    Pass layers as ``raw``, ``staging`` or ``final``. The checks form a single job, so they run in
    parallel and none depends on another's outcome.
    """
    expected_values = {"search_term": terms.labels, "rank": range(1, len(terms) + 1)}

    def check_layer(layer: str, df: DataFrame) -> DataFrame:
        counts_df = count_duplicates(
            df, CHECKED_KEYS[layer], "start_date", expected_values
        )
        return counts_df.withColumn("layer", F.lit(layer)).select(
            *DuplicateStats._fields
        )

    return reduce(
        DataFrame.union, [check_layer(layer, df) for layer, df in layers.items()]
    )


def find_duplicates(
    terms: Terms = DEFAULT_TERMS, **layers: DataFrame
) -> list[DuplicateStats]:
    """Run :func:`duplicates_by_date` and collect one small row per table partition."""
    stats_df = duplicates_by_date(terms, **layers)
    with partitioned_io(stats_df.sparkSession):
        return [DuplicateStats(*row) for row in stats_df.collect()]


def report_checks(
    layers: Iterable[str], stats: Sequence[DuplicateStats], *, strict: bool = False
) -> dict[str, CheckResult]:
    """Aggregate and log the duplicate counts per layer. If ``strict``, then raise on a failure."""
    results = {}
    for layer in layers:
        row_count = sum(stat.row_count for stat in stats if stat.layer == layer)
        duplicate_count = sum(
            stat.duplicate_keys for stat in stats if stat.layer == layer
        )
        results[layer] = CheckResult(
            layer, row_count, duplicate_count, passed=not duplicate_count
        )
        logger.log(
            logging.WARNING if duplicate_count else logging.INFO, "%s", results[layer]
        )
    if strict and not all(result.passed for result in results.values()):
        raise DataQualityError(results)
    return results


def run_duplicate_checks(
    terms: Terms = DEFAULT_TERMS, *, strict: bool = False, **layers: DataFrame
) -> dict[str, CheckResult]:
    """Run and report the duplicate checks for the given layers. An empty layer passes."""
    return report_checks(layers, find_duplicates(terms, **layers), strict=strict)


def results_table(spark: SparkSession, results: Mapping[str, CheckResult]) -> DataFrame:
    """Convert check results to a DataFrame with one row per layer."""
    return local_table(spark, map(astuple, results.values()), _RESULT_SCHEMA)


def find_duplicate_pulls(raw_df: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Return the raw layer's duplicate keys. If ``distinct_values`` is 1, their shares match."""
    variants_df = raw_df.groupBy(*RAW_KEY, *terms.columns).agg(
        F.count("*").alias("row_count"),
        F.min("batch_date").alias("first_batch_date"),
        F.max("batch_date").alias("last_batch_date"),
    )
    key_stats_df = variants_df.groupBy(*RAW_KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("distinct_values"),
        F.min("first_batch_date").alias("first_batch_date"),
        F.max("last_batch_date").alias("last_batch_date"),
    )
    return key_stats_df.filter("row_count > 1")


def wrong_totals(staging_df: DataFrame, tolerance: int = 0) -> DataFrame:
    """Return (country, window) groups whose share total differs from 100 by over ``tolerance``.

    A total that overflows a bigint is reported as null.
    """
    share_col = "search_term_interest"
    groups_df = staging_df.groupBy(*RANK_GROUP).agg(
        F.try_sum(F.coalesce(share_col, F.lit(0))).alias("share_total"),
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(share_col)).alias("null_shares"),
    )
    within_tolerance = F.col("share_total").between(100 - tolerance, 100 + tolerance)
    return groups_df.filter(~within_tolerance | F.isnull("share_total"))


def find_zero_shares(staging_df: DataFrame) -> DataFrame:
    """Return (country, window) groups that contain a share of 0.

    ``all_zero`` is true if every non-null share in the group is 0.
    """
    is_zero = F.col("search_term_interest") == 0
    groups_df = staging_df.groupBy(*RANK_GROUP).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_zero).alias("n_zero"),
        F.bool_and(is_zero).alias("all_zero"),
    )
    return groups_df.filter("n_zero > 0")
