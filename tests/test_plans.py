"""Tests for the physical plan properties that queries need in order to scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame

from termtide.functions.dates import DateRange
from termtide.operators.matching import find_unstaged_rows
from termtide.registry import all_queries
from termtide.session import overriding
from tests.support import week

QUERIES = all_queries()
READ_ONLY = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("operators", "quality", "analytics")
]


def get_plan_without_broadcast(df: DataFrame) -> str:
    """Return the physical plan with auto-broadcast joins disabled, to simulate large tables."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with overriding(df.sparkSession, conf), contextlib.redirect_stdout(
        io.StringIO()
    ) as stdout:
        df.explain()
    return stdout.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_python_udfs_cross_joins_or_forced_broadcasts(
    spark, awkward_folder, name
):
    plan = get_plan_without_broadcast(QUERIES[name](spark, awkward_folder))
    assert not re.search("Python|Pandas|Arrow|Cartesian|Broadcast", plan)


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("latest_ranking", 1, 1),
        ("rank_terms", 1, 1),
        ("new_rows", 2, 2),
        ("interest_by_region", 1, 2),
        ("weekly_change", 1, 2),
        ("rolling_interest", 1, 2),
        ("vpn_correlation", 1, 2),
        ("fill_missing_weeks", 1, 2),
        ("leader_spells", 1, 2),
        ("late_search_impact", 1, 3),
    ],
)
def test_number_of_scans_and_shuffles(spark, awkward_folder, name, scans, shuffles):
    plan = get_plan_without_broadcast(QUERIES[name](spark, awkward_folder))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (scans, shuffles)


def test_hot_keys_are_partially_aggregated_before_shuffle(spark, awkward_folder):
    plan = get_plan_without_broadcast(QUERIES["latest_ranking"](spark, awkward_folder))
    assert "partial_max" in plan.split("Exchange")[-1]


@pytest.mark.parametrize("name", ["top_regions", "biggest_movers"])
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_folder, name):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_plan_without_broadcast(QUERIES[name](spark, awkward_folder)),
    )


def test_search_log_scan_uses_filter_pushdown_and_column_pruning(spark, awkward_folder):
    plan = get_plan_without_broadcast(
        QUERIES["interest_by_region"](spark, awkward_folder)
    )
    assert "PushedFilters: [IsNotNull(geoname), IsNotNull(searched_at)]" in plan
    assert "searcher_id" not in plan and "received_at" not in plan


def test_date_range_filter_prunes_raw_and_staging_partitions(warehouse):
    date_filter = DateRange(*week(0)).holds("start_date")
    layer_dfs = [
        table.ensure().read().where(date_filter)
        for table in (warehouse.raw, warehouse.staging)
    ]
    plan = get_plan_without_broadcast(find_unstaged_rows(*layer_dfs))
    partition_filters = re.findall(
        r"PartitionFilters: \[[^\]]*start_date#\d+ < 2023-01-08", plan
    )
    assert len(partition_filters) == plan.count("FileScan") >= 2
