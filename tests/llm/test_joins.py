"""Tests for joins on skewed keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termtide.llm import joins
from termtide.llm.joins import broadcast_if_small, join_key_summary, salted_join
from termtide.session import overriding
from tests.support import assert_same_rows

NO_AQE_OR_BROADCAST = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_reduces_skew_and_matches_plain_join(spark, how):
    skewed_key = F.when(F.col("id") % 4 > 0, 0).when(F.col("id") > 40, F.col("id"))
    df = spark.range(40_000).withColumn("key", skewed_key)
    lookup_df = spark.range(0, 40_000, 8).selectExpr("id AS key", "id + 1 AS value")
    with overriding(spark, NO_AQE_OR_BROADCAST):
        joined_df = salted_join(df, lookup_df, "key", how, spread_by="id")
        assert_same_rows(joined_df, df.join(lookup_df, "key", how))
        partition_sizes = [
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.35 * sum(partition_sizes)


def test_join_key_summary_matches_with_and_without_broadcast(spark, monkeypatch):
    df = spark.range(9_000).withColumn("key", F.greatest(F.col("id") % 90, F.lit(30)))
    summary_df = df.groupBy("key").count().filter("key != 50")
    broadcast_result_df = join_key_summary(df, summary_df, "key", "id")
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert_same_rows(join_key_summary(df, summary_df, "key", "id"), broadcast_result_df)


def test_broadcast_if_small_respects_row_threshold(spark, monkeypatch):
    def is_broadcast(max_rows: int) -> bool:
        monkeypatch.setattr(joins, "BROADCAST_ROWS", max_rows)
        joined_df = spark.range(100).join(broadcast_if_small(spark.range(10)), "id")
        return "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()

    with overriding(spark, NO_AQE_OR_BROADCAST):
        assert (is_broadcast(10), is_broadcast(9)) == (True, False)
