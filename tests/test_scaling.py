"""Tests for the number of rows each job shuffles and sorts, in total and per task."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from random import Random

from pyspark.sql import functions as F

from termtide.analytics import queries as reports
from termtide.model import FINAL_SCHEMA
from termtide.operators.ranking import rank_pulls, rank_terms
from termtide.operators.reshape import unpivot_terms
from termtide.plans import maintenance, restatements, runs, steps
from termtide.session import overriding
from termtide.streaming.files import read_parquet_stream
from termtide.streaming.pulls import maintain_latest_ranking
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    list_table_files,
    make_df,
    local_path,
    capture_spark_events,
    make_pull,
    to_tuples,
    sunday,
    week,
    write_test_datasets,
)


def get_max_shuffle_rows(events: list[dict]) -> int:
    """Return the row count of the largest shuffle in an event log."""
    rows_by_stage = Counter()
    for event in events:
        if "Task Metrics" in event:
            write_metrics = event["Task Metrics"]["Shuffle Write Metrics"]
            rows_by_stage[event["Stage ID"]] += write_metrics["Shuffle Records Written"]
    return max(rows_by_stage.values())


def test_repull_avoids_shuffling_unpivoted_rows_and_preserves_unaffected_rows(
    spark, warehouse, tmp_path
):
    event_time = datetime(2023, 1, 2)
    initial_searches = [
        (n, event_time, event_time, f"Region {n}", n, "vpn") for n in range(1_000)
    ]
    restatements.repull(
        warehouse, make_df(spark, initial_searches, "search_log"), pull_date=sunday(1)
    )
    for region, rank in [("Region 0", 6), ("Region 1", 9)]:
        other_term = make_df(
            spark, [(region, "proxy", 70, *week(0), rank)], FINAL_SCHEMA
        )
        for table in (warehouse.staging, warehouse.final):
            table.append(other_term)
    unchanged = to_tuples(warehouse.final.read().filter("country != 'Region 1'"))

    log = make_df(
        spark,
        [*initial_searches[1:], (-1, event_time, event_time, "Region 1", 1, "wifi")],
        "search_log",
    )
    events = capture_spark_events(
        spark, tmp_path, lambda: restatements.repull(warehouse, log)
    )
    assert get_max_shuffle_rows(events) < 2 * len(initial_searches)
    shares = {"proxy": 70, "wifi": 50, "vpn": 50, "cyber": 0, "hack": 0, "security": 0}
    revised = [
        ("Region 1", *pair, *week(0), n)
        for n, pair in enumerate(shares.items(), start=1)
    ]
    assert_same_rows(warehouse.final.read(), unchanged + revised)
    assert_same_rows(warehouse.staging.read(), warehouse.final.read().drop("rank"))


def get_sort_task_row_counts(events: list[dict]) -> list[list[int]]:
    """Return the per-task input row counts for each sort in an event log."""

    def find_accumulator_ids(node: dict, in_sort: bool) -> list[int]:
        metric_names = ("number of output rows", "records read")
        metric_ids = [
            metric["accumulatorId"]
            for metric in node["metrics"]
            if metric["name"] in metric_names
        ]
        child_in_sort = node["nodeName"] == "Sort" or (in_sort and not metric_ids)
        child_ids = [
            acc_id
            for child in node["children"]
            for acc_id in find_accumulator_ids(child, child_in_sort)
        ]
        return metric_ids + child_ids if in_sort else child_ids

    plans = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    counts_by_id = {
        acc_id: [] for plan in plans for acc_id in find_accumulator_ids(plan, False)
    }
    for task in (event["Task Info"] for event in events if "Task Metrics" in event):
        for accumulator in task["Accumulables"]:
            if accumulator["ID"] in counts_by_id:
                counts_by_id[accumulator["ID"]].append(int(accumulator["Update"]))
    return [counts for counts in counts_by_id.values() if counts]


def generate_pulls(num_regions: int, num_weeks: int) -> list[tuple]:
    """Generate one synthetic pull per region and week, with ties, nulls and out-of-range shares."""
    rng, shares = Random(1), [None, *range(-20, 130)]
    keys = [
        (f"Region {n}", week_index)
        for n in range(num_regions)
        for week_index in range(num_weeks)
    ]
    return [
        make_pull(region, rng.choices(shares, k=5), week_index)
        for region, week_index in keys
    ]


def test_replay_avoids_sorting_unpivoted_rows_and_writes_one_file_per_date(
    spark, warehouse, tmp_path
):
    raw = make_df(spark, generate_pulls(100, 20), "raw_interest")
    warehouse.raw.ensure().append(raw)
    events = capture_spark_events(
        spark, tmp_path, lambda: maintenance.replay_final(warehouse)
    )
    assert max(map(sum, get_sort_task_row_counts(events))) == raw.count()
    assert len(list_table_files(warehouse.final)) == 20
    assert_same_rows(warehouse.final.read(), rank_pulls(raw))


def measure_query_sorts(spark, query, work_dir, pulls: list[tuple]) -> list[list[int]]:
    """Assert that a query matches its definition and return its :func:`get_sort_task_row_counts`."""
    data = write_test_datasets(work_dir, raw_interest=pulls)
    events = capture_spark_events(
        spark, work_dir, lambda: assert_matches_definition(spark, query, data)
    )
    return get_sort_task_row_counts(events)


def test_biggest_movers_avoids_sorting_all_share_changes(spark, tmp_path):
    pulls = generate_pulls(1_000, 3)
    assert (
        max(
            map(
                sum, measure_query_sorts(spark, reports.biggest_movers, tmp_path, pulls)
            )
        )
        == 3_000
    )


def test_top_regions_avoids_sorting_all_shares(spark, tmp_path):
    tied_week = [make_pull(f"Region {n}", (20,) * 5, 3) for n in range(100)]
    sparse_week = [make_pull(f"Region {n}", (n, None, 0, -n, 7), 4) for n in range(4)]
    pulls = generate_pulls(1_000, 3) + tied_week + sparse_week
    assert max(
        map(sum, measure_query_sorts(spark, reports.top_regions, tmp_path, pulls))
    ) == len(pulls)


def test_resumed_run_ranks_only_dates_with_keys_missing_from_final(
    spark, warehouse, tmp_path
):
    raw = make_df(spark, generate_pulls(100, 10), "raw_interest")
    steps.insert_shares(warehouse, raw)
    assert steps.load_final(warehouse) == 5_000
    late_pulls = make_df(
        spark, [make_pull("Late", (1, 2, 3, 4, 90), n) for n in (3, 10)], "raw_interest"
    )
    steps.insert_shares(warehouse, late_pulls)

    events = capture_spark_events(spark, tmp_path, lambda: steps.load_final(warehouse))
    assert get_max_shuffle_rows(events) == 510
    assert_same_rows(warehouse.final.read(), rank_pulls(raw.union(late_pulls)))
    assert steps.load_final(warehouse) == 0


def test_merge_increases_parallelism_when_session_has_too_few_shuffle_partitions(
    spark, warehouse, tmp_path
):
    raw = make_df(spark, generate_pulls(500, 16), "raw_interest")
    warehouse.raw.ensure().append(raw)
    low_parallelism_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.files.minPartitionNum": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with overriding(spark, low_parallelism_conf):
        events = capture_spark_events(
            spark, tmp_path, lambda: maintenance.merge_revisions(warehouse)
        )
    assert max(map(max, get_sort_task_row_counts(events))) < raw.count() / 4
    assert_same_rows(warehouse.final.read(), rank_pulls(raw))


def test_stream_scales_state_partition_count_and_preserves_it_on_restart(
    spark, sandbox
):
    table = sandbox.table_name("ranking")
    checkpoint = sandbox.folder("checkpoint")
    landing_dir = sandbox.folder("landing")
    for days_late, expected_pulls in [(0, 6_000_000), (1, 0)]:
        pulls = [
            make_pull(f"Region {n}", (n, days_late, 3, 4, 5), 0, days_late)
            for n in range(50)
        ]
        raw = make_df(spark, pulls, "raw_interest")
        raw.write.mode("append").parquet(landing_dir)
        stream = read_parquet_stream(spark, landing_dir, raw.schema)
        ranking = maintain_latest_ranking(
            stream, table, checkpoint, expected_pulls=expected_pulls
        )
        assert_same_rows(ranking, rank_pulls(raw, keep=["batch_date"]))
        assert len(list(local_path(checkpoint).glob("state/0/[0-9]*"))) == 12


def test_ranking_by_date_scales_partitions_with_row_count(spark):
    num_weeks = 10 * spark.sparkContext.defaultParallelism
    raw = make_df(spark, generate_pulls(10, num_weeks), "raw_interest")
    ranked = rank_terms(unpivot_terms(raw), by_date=True, rows_per_task=100)
    rows = to_tuples(ranked.withColumn("task", F.spark_partition_id()))
    assert max(Counter(row[-1] for row in rows).values()) < 500
    assert_same_rows([row[:-1] for row in rows], rank_pulls(raw))


def test_incremental_run_sorts_unpivoted_rows_only_for_ranking(
    spark, warehouse, tmp_path
):
    raw = make_df(spark, generate_pulls(100, 10), "raw_interest")
    steps.extract_pulls(warehouse, raw)
    events = capture_spark_events(
        spark, tmp_path, lambda: runs.run_load(warehouse, incremental=True)
    )
    assert [
        sum(counts)
        for counts in get_sort_task_row_counts(events)
        if sum(counts) > 1_000
    ] == [5_000]
    assert_same_rows(warehouse.final.read(), rank_pulls(raw))


def test_ranking_with_existing_keys_adds_partitions_for_extra_sorts(spark):
    raw = make_df(
        spark,
        generate_pulls(4, 10 * spark.sparkContext.defaultParallelism),
        "raw_interest",
    )
    staged = unpivot_terms(raw)
    is_stored = F.col("search_term") == "vpn"
    ranked = rank_terms(
        staged, absent_from=staged.filter(is_stored), by_date=True, rows_per_task=100
    )
    copartitioned_join_conf = {
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overriding(spark, copartitioned_join_conf):
        rows = to_tuples(ranked.withColumn("task", F.spark_partition_id()))
    assert len({row[-1] for row in rows}) > 1.5 * staged.count() / 100
    assert_same_rows([row[:-1] for row in rows], rank_pulls(raw).filter(~is_stored))
