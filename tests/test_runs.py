"""End-to-end tests of pipeline runs and maintenance jobs under reruns, revisions and failures."""

from __future__ import annotations

from datetime import date, datetime, time
from time import monotonic

import pytest
from pyspark.sql import functions as F

from termtide import Terms, Warehouse
from termtide.functions.dates import DateRange
from termtide.model import FINAL_SCHEMA, STAGING_SCHEMA
from termtide.operators.pulls import get_latest_pulls
from termtide.operators.ranking import rank_pulls
from termtide.plans import maintenance, runs, steps
from termtide.plans.steps import ExtractResult
from termtide.quality.checks import DataQualityError, run_duplicate_checks
from termtide.session import overriding
from termtide.sources.sandbox import Sandbox
from termtide.workspace import materialize
from tests.support import (
    assert_same_rows,
    list_table_files,
    make_df,
    capture_spark_events,
    make_pull,
    to_tuples,
    sunday,
    week,
)

PULLS = [
    make_pull("Alpha", (10, 10, 10, 10, 60)),
    make_pull("Alpha", (40, 5, 10, 15, 30), days_late=1),
    make_pull("Alpha", (20, 20, 20, 20, 20), 1),
    make_pull("Beta", (30, 10, 10, 20, 30)),
    make_pull("Beta", (30, 10, 10, 20, 30)),
    make_pull("Gamma", (0, 0, 0, 0, 0)),
    make_pull("Delta", (None, 50, None, 25, 25)),
]


def waiting(spark, pulls: list[tuple]):
    rows = [
        (
            1,
            *region_and_shares,
            str(start),
            str(end),
            datetime.combine(batch_date, time(23, 59)),
        )
        for *region_and_shares, start, end, batch_date in pulls
    ]
    return make_df(spark, rows, "snapshot_rows")


def rank_latest_pulls(spark, pulls: list[tuple]) -> list[tuple]:
    return to_tuples(
        rank_pulls(get_latest_pulls(make_df(spark, pulls, "raw_interest")))
    )


def stop(*_arguments, **_options):
    raise OSError("the cluster went away")


def test_rerun_changes_only_raw_layer(spark, warehouse):
    first = runs.run_weekly(
        warehouse, waiting(spark, [*PULLS, make_pull(None, (1, 2, 3, 4, 5))])
    )
    assert (first.extracted, first.staged, first.ranked) == (
        ExtractResult(7, 1),
        25,
        25,
    )
    assert [check.duplicate_keys for check in first.checks.values()] == [2, 0, 0]
    assert [row.reason for row in warehouse.rejected.read().collect()] == ["no_region"]

    second = runs.run_weekly(warehouse, waiting(spark, PULLS))
    assert (second.staged, second.ranked, second.checks["raw"].row_count) == (0, 0, 14)
    assert_same_rows(warehouse.final.read(), rank_latest_pulls(spark, PULLS))


def test_weekly_run_loads_late_keys_but_not_late_revisions(spark, warehouse):
    runs.run_weekly(warehouse, waiting(spark, PULLS))
    revision = make_pull("Beta", (96, 1, 1, 1, 1), days_late=30)
    new_region = make_pull("Epsilon", (96, 1, 1, 1, 1), days_late=30)
    longer_window = (
        "Alpha",
        1,
        2,
        3,
        4,
        90,
        sunday(0),
        date(2023, 1, 31),
        date(2023, 2, 1),
    )
    runs.run_weekly(warehouse, waiting(spark, [revision, new_region, longer_window]))
    assert_same_rows(
        warehouse.final.read(),
        rank_latest_pulls(spark, [*PULLS, new_region, longer_window]),
    )


def test_raw_is_promoted_even_if_extract_fails(spark, warehouse):
    steps.extract_snapshots(warehouse, waiting(spark, PULLS))
    with pytest.raises(runs.ExtractError) as exc_info:
        runs.run_weekly(warehouse, waiting(spark, PULLS).drop("pulled_at"), strict=True)
    assert list(exc_info.value.report.checks) == ["raw", "staging", "final"]
    assert_same_rows(warehouse.final.read(), rank_latest_pulls(spark, PULLS))


def test_strict_run_raises_after_all_checks_without_rollback(spark, warehouse):
    with pytest.raises(DataQualityError, match="raw") as exc_info:
        runs.run_weekly(warehouse, waiting(spark, PULLS), strict=True)
    assert [check.passed for check in exc_info.value.results.values()] == [
        False,
        True,
        True,
    ]
    assert warehouse.final.read().count() == 25


def test_final_duplicate_check_allows_same_term_with_different_ranks(spark):
    final = make_df(
        spark, [("Alpha", "vpn", 5, *week(0), rank) for rank in (1, 2)], FINAL_SCHEMA
    )
    results = run_duplicate_checks(staging=final, final=final)
    assert (results["staging"].passed, results["final"].passed) == (False, True)


def test_scoped_run_defers_out_of_range_dates(spark, warehouse):
    report = runs.run_weekly(
        warehouse, waiting(spark, PULLS), scope=DateRange(*week(1))
    )
    assert (report.staged, report.ranked, report.passed) == (5, 5, True)
    assert runs.run_load(warehouse).ranked == 20
    assert_same_rows(warehouse.final.read(), rank_latest_pulls(spark, PULLS))


def test_term_added_later_can_duplicate_existing_rank(spark, warehouse):
    for term, share in [("vpn", 60), ("proxy", 90)]:
        row = ("Alpha", term, share, *week(0))
        warehouse.staging.ensure().append(make_df(spark, [row], STAGING_SCHEMA))
        assert steps.load_final(warehouse) == 1
    assert [row.rank for row in warehouse.final.read().collect()] == [1, 1]


def test_extract_new_snapshots_is_idempotent(spark, warehouse):
    snapshots = waiting(spark, [*PULLS, *[make_pull(None, (1, 2, 3, 4, None))] * 2])
    results = [steps.extract_new_snapshots(warehouse, snapshots) for _ in range(2)]
    assert warehouse.rejected.read().count() == 2
    assert [(report.appended, df.count()) for report, df in results] == [(5, 5), (0, 0)]
    assert_same_rows(warehouse.raw.read(), results[0][1])


def test_resumed_weekly_backfill_matches_single_backfill(spark, sandbox):
    log = sandbox.read("search_log")
    incremental_warehouse = sandbox.warehouse()
    for week_index in (0, 1):
        runs.run_backfill(
            incremental_warehouse, log, *week(week_index), run_date=sunday(30)
        )
    since = date(2022, 12, 28)
    until = date(2023, 2, 8)
    assert runs.run_backfill(
        incremental_warehouse, log, since, until, run_date=sunday(31)
    ).passed

    bulk_warehouse = Sandbox(spark, sandbox.data_dir).warehouse()
    runs.run_backfill(bulk_warehouse, log, since, until)
    assert bulk_warehouse.final.partitions() == {
        sunday(0),
        sunday(1),
        sunday(2),
        sunday(4),
    }
    assert_same_rows(incremental_warehouse.final.read(), bulk_warehouse.final.read())
    (batch_date,) = {row.batch_date for row in bulk_warehouse.raw.read().collect()}
    assert abs((batch_date - date.today()).days) <= 1


def test_manual_run_validates_requests_and_is_idempotent(sandbox, warehouse):
    log = sandbox.read("search_log")
    valid_request = '{"start_date": "2023-01-01", "end_date": "2023-01-31"}'
    reversed_dates = '{"start_date": "2023-01-31", "end_date": "2023-01-01"}'
    first = runs.run_manual(
        warehouse, log, [valid_request, reversed_dates, valid_request, "{}"]
    )
    assert first.passed and first.ranked > 0
    assert to_tuples(warehouse.refused.read()) == [(2, reversed_dates, "bad_order")]
    second = runs.run_manual(warehouse, log, [valid_request, reversed_dates])
    assert (second.extracted, second.staged, second.ranked) == (ExtractResult(), 0, 0)


def test_supports_column_names_and_sql_keywords_as_terms(spark, sandbox):
    labels = ["volume", "start_date", "Select", "null", "rank", "count", "it's a.b `c`"]
    warehouse = sandbox.warehouse(Terms(labels, demoted="count"))
    event_time = datetime(2023, 1, 2)
    log = [
        (n, event_time, event_time, "Alpha", n, label.upper())
        for n, label in enumerate(labels)
    ]
    runs.run_backfill(warehouse, make_df(spark, log, "search_log"))
    order = [*sorted(set(labels) - {"count"}), "count"]
    expected = [
        ("Alpha", label, 14, *week(0), rank)
        for rank, label in enumerate(order, start=1)
    ]
    assert_same_rows(warehouse.final.read(), expected)


def test_forty_terms_load_within_time_limit(spark, sandbox):
    labels = [f"term{n:02d}" for n in range(40)]
    event_time = datetime(2023, 1, 2)
    warehouse = sandbox.warehouse(Terms(labels, demoted=labels[0]))
    log = [
        (n, event_time, event_time, "Alpha", n, text)
        for n, text in enumerate(labels + labels[-1:] * 60)
    ]
    start_time = monotonic()
    report = runs.run_backfill(warehouse, make_df(spark, log, "search_log"))
    assert monotonic() - start_time < 90

    order = enumerate([labels[-1], *labels[1:-1], labels[0]], start=1)
    expected = [
        ("Alpha", label, 61 if rank == 1 else 1, *week(0), rank)
        for rank, label in order
    ]
    assert_same_rows(warehouse.final.read(), expected)
    assert [(c.row_count, c.duplicate_keys) for c in report.checks.values()] == [
        (1, 0),
        *[(40, 0)] * 2,
    ]
    reranked_row = (*expected[0][:-1], 33)
    warehouse.final.append(
        make_df(spark, [*expected[::13], reranked_row], FINAL_SCHEMA)
    )
    assert runs.check_layers(warehouse)["final"].duplicate_keys == 4


def test_insert_ranks_into_nonempty_final_scans_twice_and_shuffles_once(
    spark, warehouse, tmp_path
):
    rows = [
        (f"Region {n // 20}", f"term {n % 5}", n, *week(n // 5 % 4))
        for n in range(20_000)
    ]
    steps.insert_ranks(warehouse, make_df(spark, rows[:10], STAGING_SCHEMA))
    staged = materialize(make_df(spark, rows, STAGING_SCHEMA))
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        events = capture_spark_events(
            spark, tmp_path, lambda: steps.insert_ranks(warehouse, staged)
        )
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    rows_read = sum(task["Input Metrics"]["Records Read"] for task in task_metrics)
    rows_shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )
    assert (round(rows_read / len(rows), 1), round(rows_shuffled / len(rows), 1)) == (
        2,
        1,
    )
    assert (warehouse.final.read().count(), len(list_table_files(warehouse.final))) == (
        len(rows),
        6,
    )


def test_rebuild_without_raw_raises_before_dropping_tables(warehouse):
    warehouse.staging.ensure()
    with pytest.raises(ValueError, match="nothing to rebuild"):
        runs.run_rebuild(warehouse)
    assert warehouse.staging.exists()


def test_warehouse_rejects_duplicate_table_names(spark):
    with pytest.raises(ValueError):
        Warehouse(spark, "raw", "RAW", "final")


def test_replay_matches_daily_loads(spark, warehouse):
    for batch_date in sorted({row[-1] for row in PULLS}):
        runs.run_weekly(
            warehouse, waiting(spark, [row for row in PULLS if row[-1] == batch_date])
        )
    expected = to_tuples(warehouse.final.read())
    maintenance.replay_final(warehouse)
    assert_same_rows(warehouse.final.read(), expected)


@pytest.mark.parametrize(
    ("job", "layer", "dataset"),
    [
        (maintenance.compact_raw, "raw", "raw_interest"),
        (maintenance.repair_staging, "staging", "staged_interest"),
    ],
)
def test_deduplication_writes_returned_rows_and_is_idempotent(
    sandbox, job, layer, dataset
):
    warehouse = sandbox.warehouse()
    table = getattr(warehouse, layer)
    sandbox.copy(dataset, table)
    deduplicated = job(warehouse)
    assert_same_rows(table.read(), deduplicated.select(*table.schema.names))
    files_before = set(table.read().inputFiles())
    job(warehouse)
    assert set(table.read().inputFiles()) == files_before


def test_merge_recovers_from_failure_before_final_write(spark, warehouse, monkeypatch):
    runs.run_weekly(warehouse, waiting(spark, PULLS))
    revision = make_pull("Beta", (96, 1, 1, 1, 1), days_late=30)
    steps.extract_snapshots(warehouse, waiting(spark, [revision]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(maintenance, "differing_dates", stop)
        maintenance.merge_revisions(warehouse)

    merged = maintenance.merge_revisions(warehouse)
    assert {row.merge_action for row in merged.collect()} == {"unchanged"}
    assert_same_rows(
        warehouse.final.read(), rank_latest_pulls(spark, [*PULLS, revision])
    )
    assert_same_rows(warehouse.staging.read(), warehouse.final.read().drop("rank"))


def test_merge_rewrites_only_changed_partitions_in_scope(spark, warehouse):
    def list_partition_files(week_index: int) -> list[set]:
        return [
            list_table_files(t, [sunday(week_index)])
            for t in (warehouse.staging, warehouse.final)
        ]

    runs.run_weekly(warehouse, waiting(spark, PULLS))
    files_before = [list_partition_files(0), list_partition_files(1)]
    maintenance.merge_revisions(warehouse)
    assert [list_partition_files(0), list_partition_files(1)] == files_before

    revisions = [
        make_pull("Alpha", (96, 1, 1, 1, 1), week_index, days_late=30)
        for week_index in (0, 1)
    ]
    steps.extract_snapshots(warehouse, waiting(spark, revisions))
    maintenance.merge_revisions(warehouse, DateRange(*week(1)))
    assert list_partition_files(0) == files_before[0]
    assert_same_rows(
        warehouse.final.read(), rank_latest_pulls(spark, [*PULLS, revisions[1]])
    )


def test_reload_overwrites_only_partitions_in_range(sandbox):
    warehouse = sandbox.warehouse_over_raw()
    sandbox.copy("staged_interest", warehouse.staging)
    date_range = DateRange(sunday(0), sunday(2))
    orphaned_date = date(2023, 1, 10)

    def list_files_outside_range() -> set[str]:
        return set(
            warehouse.staging.read()
            .filter(~date_range.holds("start_date"))
            .inputFiles()
        )

    files_before = list_files_outside_range()
    assert orphaned_date in warehouse.staging.partitions()
    written_counts = [
        maintenance.reload_staging(warehouse, date_range) for _ in range(2)
    ]
    in_range = warehouse.staging.read().filter(date_range.holds("start_date"))
    assert written_counts == [in_range.count()] * 2
    assert in_range.filter(F.col("start_date") == orphaned_date).isEmpty()
    assert list_files_outside_range() == files_before


def test_small_file_compaction_preserves_rows_and_skips_compact_partitions(
    spark, warehouse
):
    raw = warehouse.raw.ensure()
    late_pull = make_pull("Late", (1, 2, 3, 4, 90))
    for rows in (PULLS, [late_pull], [late_pull], [late_pull]):
        raw.append(make_df(spark, rows, "raw_interest"))
    compact_partition_files = list_table_files(raw, [sunday(1)])

    assert [maintenance.compact_small_files(raw) for _ in range(2)] == [
        {sunday(0)},
        set(),
    ]
    assert len(list_table_files(raw, [sunday(0)])) == 1
    assert list_table_files(raw, [sunday(1)]) == compact_partition_files
    assert_same_rows(raw.read(), [*PULLS, *[late_pull] * 3])
