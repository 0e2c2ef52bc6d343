"""Read incoming files as a stream and run streaming queries over all available data."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termtide.session import overriding, partitioned_io, default_settings
from termtide.sources.datasets import SCHEMAS, dataset_path
from termtide.sources.tables import Table
from termtide.workspace import escape_glob

# Searches and pulls count however late they arrive, so state is never evicted and must stay off
# the executor heap. Changelog checkpointing uploads only each batch's changes. These jobs end
# before background state maintenance would run, so each commit runs it and unloads the store.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
_STATE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_KEYS_PER_STORE = 500_000


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``path``, oldest first, using an explicit schema.

    Each micro-batch reads all new files, or at most ``files_per_batch`` if set.
    """
    # By default, Spark ignores new files more than a week older than the latest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a dataset from the data directory without copying it."""
    # The file source only accepts a single file if its path is a glob pattern.
    escaped_path = escape_glob(dataset_path(data_dir, name))
    return read_parquet_stream(
        spark, f"{escaped_path[:-1]}[{escaped_path[-1]}]", SCHEMAS[name]
    )


def process_available_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    expected_keys: int = 0,
) -> None:
    """Call ``process_batch`` on each available micro-batch of new or updated rows, then stop.

    The number of state partitions is fixed when the query first starts. It is raised above the
    session setting if ``expected_keys`` would overload the state stores. Results are unaffected.
    """

    def process_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streaming disables adaptive query execution (AQE). The batch's own plan is
        # already fixed, so re-enable AQE for the downstream writes, which need it to size files.
        with overriding(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            process_batch(batch_df, batch_id)

    spark = stream.sparkSession
    writer = stream.writeStream.outputMode("update").foreachBatch(process_with_aqe)
    # The query captures the session configuration when it starts.
    with default_settings(spark, _STATE_SETTINGS), partitioned_io(spark):
        num_partitions = max(
            int(spark.conf.get(_STATE_PARTITIONS_CONF)),
            math.ceil(expected_keys / _KEYS_PER_STORE),
        )
        with overriding(spark, {_STATE_PARTITIONS_CONF: str(num_partitions)}):
            query = writer.trigger(availableNow=True).start(
                checkpointLocation=checkpoint
            )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Read the streaming query ID from the checkpoint. The ID is stable across restarts."""
    return (
        spark.read.schema("id string")
        .json(escape_glob(f"{checkpoint}/metadata"))
        .first()
        .id
    )


def upsert_stream(
    changes: DataFrame,
    table: Table,
    key: Sequence[str],
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    expected_keys: int = 0,
) -> DataFrame:
    """Upsert all available updates of a streaming aggregate into a table and return its contents.

    The aggregate emits full values rather than deltas, so replaying a batch is idempotent.
    ``transform`` maps each update to the rows stored for its key, as in :meth:`Table.upsert`.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.in_session(batch_df.sparkSession).upsert(batch_df, key, transform)

    table.ensure()
    process_available_batches(changes, upsert_batch, checkpoint, expected_keys)
    return table.read_back()
