"""Spark session helpers and job-scoped configuration overrides."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One run generates more classes than the default codegen cache holds, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Initial shuffle partitions per core. Adaptive query execution (AQE) coalesces the small ones.
_SPLITS_PER_CORE = 16


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and catalog come from ``spark-submit`` or ``settings``."""
    merged = {**_SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("termtide").config(map=merged).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as a report, via Arrow so that no Python workers are needed."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def repartition_for_parallelism(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Repartition a DataFrame that is much more expensive to process than its size suggests.

    Passing the session's shuffle partition count explicitly prevents AQE from coalescing the result.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols
    )


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings within the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like :func:`overriding`, but values already set on the session take precedence."""
    unset = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return overriding(spark, unset)


def partitioned_io(spark: SparkSession) -> AbstractContextManager[None]:
    """Tune Spark for tables with hundreds of date partitions, where per-file overhead dominates.

    Partition discovery uses one task per core instead of one per directory, and small loads are
    still written by all cores instead of being coalesced into one task that opens every file. The
    tables compress so well that Spark's default thresholds would let it broadcast millions of rows
    and assign tens of millions to one task. Scans and shuffles therefore use smaller partitions, so
    a larger table gets more tasks rather than larger ones.
    """
    cores = str(spark.sparkContext.defaultParallelism)
    configured_partitions = int(
        spark.conf.get("spark.sql.shuffle.partitions", None) or 0
    )
    num_partitions = max(
        configured_partitions,
        _SPLITS_PER_CORE * int(cores),
        0 if is_local(spark) else 200,
    )
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.autoBroadcastJoinThreshold": "1m",
    }
    if is_local(spark):
        # With Spark's default, a streaming query would open 200 state stores on a single machine.
        settings["spark.sql.shuffle.partitions"] = cores
    return default_settings(spark, settings)


def small_files_io(spark: SparkSession) -> AbstractContextManager[None]:
    """Tune Spark for many small files, so each task reads hundreds of them instead of dozens."""
    return default_settings(spark, {"spark.sql.files.openCostInBytes": "256k"})
