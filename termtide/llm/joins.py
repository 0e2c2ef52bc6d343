"""Broadcast and salted joins that keep tasks small when join keys are skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtide.llm.columns import OutputBuilder, create_literal_table, unique_column_name

# A million rows with a few fixed-width columns produce a hash table of about 100 MB.
BROADCAST_ROWS = 1_000_000

_SLICES_PER_TASK = 4
_MIN_SLICE_ROWS = 32


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count a materialized, fixed-width table and add a broadcast hint if it is small enough."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: Column | str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join on ``key`` to a lookup table with few rows per key, salting hot keys to reduce skew.

    ``df`` is treated as four equal slices per shuffle partition. A key that spans several slices
    gets one salt value per slice, assigned by hashing ``spread_by``, and its rows in ``table`` are
    replicated for each salt. Hot keys cannot outnumber slices, so the list collected to the driver
    is bounded regardless of data size.

    Pass ``sizes``, with the ``key`` and ``count`` columns, to avoid counting ``df`` by key.
    """
    spark = df.sparkSession
    num_slices = _SLICES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = df.groupBy(key).count() if sizes is None else sizes
    hash_col, num_salts_col, salt_col = (
        unique_column_name(df, name) for name in ("hashed", "salts", "salt")
    )

    slices_per_key = F.ceil(
        F.col("count") * num_slices / sizes.agg(F.sum("count")).scalar()
    )
    capped_slices = F.least(slices_per_key, F.ceil(F.col("count") / _MIN_SLICE_ROWS))
    salt_counts_df = sizes.select(
        F.xxhash64(key).alias(hash_col), capped_slices.alias(num_salts_col)
    )
    hot_keys = [
        row.asDict()
        for row in salt_counts_df.filter(F.col(num_salts_col) > 1).collect()
    ]
    if not hot_keys:
        return df.join(table, key, how)
    hot_keys_df = F.broadcast(
        create_literal_table(
            spark, hot_keys, f"{hash_col} bigint, {num_salts_col} bigint"
        )
    )
    num_salts = F.coalesce(num_salts_col, F.lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.join(
            hot_keys_df, F.xxhash64(key) == F.col(hash_col), "left"
        )
        return joined_df.withColumn(salt_col, salt).drop(hash_col, num_salts_col)

    salted_df = add_salt(df, F.pmod(F.xxhash64(spread_by), num_salts))
    replicated_df = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [key, salt_col], how).drop(salt_col)


def join_key_summary(
    df: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Join ``df`` to its materialized, fixed-width aggregate, which has a ``count`` per key.

    The aggregate is broadcast if it is small enough. Otherwise its counts drive a salted join.
    """
    if table.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(table), key)
    return salted_join(df, table, key, spread_by=spread_by, sizes=table)


def with_lookup_columns(
    df: DataFrame,
    key: Column,
    table: DataFrame,
    build_outputs: OutputBuilder,
    *,
    spread_by: str,
    sizes: DataFrame,
) -> DataFrame:
    """Left join ``table`` on its ``key`` column and add columns derived from the matching row.

    ``build_outputs`` receives that row as a struct (null if unmatched), which avoids column name
    collisions. ``sizes`` holds the row ``count`` per ``key`` for :func:`salted_join`.
    """
    key_col = unique_column_name(df, "wanted")
    match_col = unique_column_name(df, "found")
    # Compute the join key first so its source columns do not have to be shuffled.
    keyed_df = df.withColumn(key_col, key)
    sizes = sizes.withColumnRenamed("key", key_col)
    lookup_df = table.select(
        F.col("key").alias(key_col), F.struct("*").alias(match_col)
    )
    joined_df = salted_join(
        keyed_df, lookup_df, key_col, "left", spread_by=spread_by, sizes=sizes
    )
    return joined_df.withColumns(dict(build_outputs(F.col(match_col)))).drop(
        key_col, match_col
    )
