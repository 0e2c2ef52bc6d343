"""Key-based deduplication and comparison, within a table and between incoming and existing rows."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COUNTERS_PER_ROW = 32


def key_counts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each distinct key with its ``row_count``."""
    return df.groupBy(*key).agg(F.count("*").alias("row_count"))


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return key_counts(df, key).filter("row_count > 1")


def count_duplicates(
    df: DataFrame,
    key: Sequence[str],
    group_column: str,
    common_values: Mapping[str, Sequence[str | int]],
) -> DataFrame:
    """Return ``row_count`` and ``duplicate_keys`` for each value of the key column ``group_column``.

    ``common_values`` lists the frequent values of some key columns. Keys that differ only in those
    are pivoted into counter columns, 32 per row, which shrinks the shuffle by a factor of up to the
    number of terms. Any other key gets its own row, so the counts are exact for all values.
    """
    pivot_columns = [column for column in key if column in common_values]
    num_slots = math.prod(len(common_values[column]) for column in pivot_columns)

    slot = F.lit(0)
    for column in pivot_columns:
        position = F.array_position(
            F.array(*map(F.lit, common_values[column])), F.col(column)
        )
        slot = slot * len(common_values[column]) + F.nullif(position, F.lit(0)) - 1
    grouping_exprs = [
        F.when(F.isnull("_slot"), F.col(c)) if c in pivot_columns else c for c in key
    ]
    counters = {
        f"_{index}": f"count_if(_slot % {_COUNTERS_PER_ROW} <=> {index})"
        for index in [*range(min(num_slots, _COUNTERS_PER_ROW)), "null"]
    }
    pivoted_counts = (
        df.withColumn("_slot", slot)
        .groupBy(*grouping_exprs, F.expr(f"_slot div {_COUNTERS_PER_ROW}"))
        .agg(
            *[F.expr(f"{count_sql} AS {name}") for name, count_sql in counters.items()]
        )
    )
    duplicate_flags = [f"int({name} > 1)" for name in counters]
    return pivoted_counts.groupBy(group_column).agg(
        F.expr(f"sum({' + '.join(counters)}) AS row_count"),
        F.expr(f"sum({' + '.join(duplicate_flags)}) AS duplicate_keys"),
    )


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame in which rows with the same key are identical.

    Both paths deduplicate map-side before the shuffle, so a heavily duplicated row causes no skew.
    """
    if not df.isStreaming:
        # Deduplicating on all columns uses a hash aggregate; on a subset, Spark would sort.
        return df.distinct()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    # Streaming deduplication has no built-in map-side step.
    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(key))


def find_new_rows(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``.

    Non-key columns are not compared, and null keys never match. Existing keys are deduplicated
    map-side, as part of the shuffle that the join already requires.
    """
    return df.join(existing_df.select(*key).distinct(), list(key), "left_anti").select(
        *df.columns
    )


def find_mismatched_partitions(
    left: DataFrame, right: DataFrame, columns: Sequence[str], partition_column: str
) -> DataFrame:
    """Return the ``partition_column`` values where the checksums (summed hashes) of ``columns`` differ."""
    # Split each hash into 32-bit halves to sum them as integers, which is much faster than decimals.
    row_hash = F.xxhash64(*columns)
    high = F.shiftright(row_hash, 32)
    low = F.shiftright(F.shiftleft(row_hash, 32), 32)
    signed_hashes = (
        left.select(partition_column, high, low)
        .union(right.select(partition_column, -high, -low))
        .toDF(partition_column, "_hi", "_lo")
    )
    checksum_diffs = signed_hashes.groupBy(partition_column).agg(
        F.sum("_hi").alias("_hi"), F.sum("_lo").alias("_lo")
    )
    return checksum_diffs.filter("_hi != 0 OR _lo != 0").select(partition_column)
