"""Tests for reprocessing a search log window through repeated, scheduled and restated pulls."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from termtide.plans import maintenance, restatements, runs
from termtide.sources.tables import Table
from tests.support import (
    assert_same_rows,
    list_table_files,
    make_df,
    to_tuples,
    sunday,
    week,
)

MONDAY = datetime(2023, 1, 2)
FIRST_WEEK = '{"start_date": "2023-01-01", "end_date": "2023-01-08"}'

# Alpha's vpn search arrives on time. Its three wifi searches and Beta's only search arrive late.
ON_TIME_SEARCHES = [(1, MONDAY, MONDAY, "Alpha", 1, "vpn")]
LATE_SEARCHES = [
    (search_id, MONDAY, datetime(2023, 1, 8, 9), region, 1, "wifi")
    for search_id, region in enumerate(["Alpha", "Alpha", "Alpha", "Beta"], start=2)
]


@pytest.fixture
def logs(spark):
    return [
        make_df(spark, rows, "search_log")
        for rows in (ON_TIME_SEARCHES, ON_TIME_SEARCHES + LATE_SEARCHES)
    ]


def get_vpn_rankings(warehouse) -> dict[str, tuple]:
    rows = warehouse.final.read().filter("search_term = 'vpn'").collect()
    return {row.country: (row.search_term_interest, row.rank) for row in rows}


def list_warehouse_files(warehouse) -> list[set]:
    return [list_table_files(table) for table in warehouse.layers.values()]


def test_changed_same_day_manual_pull_becomes_latest(warehouse, logs):
    reports = [
        runs.run_manual(warehouse, logs[n], [FIRST_WEEK], run_date=sunday(1))
        for n in (0, 1, 1)
    ]
    assert [report.extracted.appended for report in reports] == [1, 2, 0]
    assert get_vpn_rankings(warehouse) == {"Alpha": (100, 1), "Beta": (0, 5)}
    maintenance.merge_revisions(warehouse)
    assert get_vpn_rankings(warehouse) == {"Alpha": (25, 2), "Beta": (0, 5)}


def test_scheduled_run_uses_earliest_pull_per_region(spark, warehouse, logs):
    run_times = [datetime(2023, 1, 9), datetime(2023, 1, 8, 9), datetime(2023, 1, 8, 8)]
    requests = [(n, "weekly", run_time, None) for n, run_time in enumerate(run_times)]
    requests += [(3, "weekly", MONDAY, FIRST_WEEK), (4, "weekly", MONDAY, "{")]
    for run_number, expected_staged in [(1, 10), (2, 0)]:
        report = runs.run_scheduled(
            warehouse, logs[1], make_df(spark, requests, "run_requests")
        )
        assert (report.checks["raw"].row_count, report.staged) == (
            5 * run_number,
            expected_staged,
        )
        assert get_vpn_rankings(warehouse) == {"Alpha": (100, 1), "Beta": (0, 5)}
    skipped_requests = warehouse.unscheduled.read().select("run_id", "status")
    assert_same_rows(skipped_requests, [(3, "manual"), (4, "bad_json")])


@pytest.mark.parametrize("windows", [restatements.ALL_WEEKS, [FIRST_WEEK]])
def test_repull_recovers_from_failure_and_is_idempotent(
    warehouse, logs, monkeypatch, windows
):
    def fail_during_overwrite(table, *_args, **_kwargs):
        table.drop_partitions(table.partitions())
        raise OSError("the cluster went away")

    restatements.repull(warehouse, logs[0], windows, sunday(1))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "overwrite_partitions", fail_during_overwrite)
        restatements.repull(warehouse, logs[1], windows, sunday(2))
    restatements.repull(warehouse, logs[1], windows, sunday(2))

    expected_pulls = [
        ("Alpha", 100, sunday(1)),
        ("Alpha", 25, sunday(2)),
        ("Beta", 0, sunday(2)),
    ]
    assert_same_rows(
        warehouse.raw.read().select("geoname", "vpn", "batch_date"), expected_pulls
    )
    assert get_vpn_rankings(warehouse) == {"Alpha": (25, 2), "Beta": (0, 5)}
    assert_same_rows(warehouse.staging.read(), warehouse.final.read().drop("rank"))
    files_before = list_warehouse_files(warehouse)
    restatements.repull(warehouse, logs[1], windows, sunday(3))
    assert list_warehouse_files(warehouse) == files_before


def test_add_terms_evolves_raw_schema_recovers_from_failure_and_is_idempotent(
    spark, warehouse, monkeypatch
):
    def fail_on_final_rewrite(table, *args):
        if table.name == warehouse.final.name:
            raise OSError("the cluster went away")
        return original_rewrite(table, *args)

    original_rewrite = Table.rewrite
    next_week = MONDAY + timedelta(weeks=1)
    searches = [
        *ON_TIME_SEARCHES,
        (2, MONDAY, MONDAY, "Alpha", 1, " Proxy"),
        (3, next_week, MONDAY, "Beta", 1, ""),
    ]
    log = make_df(spark, searches, "search_log")
    runs.run_backfill(warehouse, log, run_date=sunday(2))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "rewrite", fail_on_final_rewrite)
        restatements.add_terms(warehouse, log, ["proxy"], run_date=sunday(3))
    result = restatements.add_terms(warehouse, log, ["proxy"], run_date=sunday(3))

    assert_same_rows(
        result.warehouse.raw.read().select("geoname", "vpn", "proxy", "batch_date"),
        [
            ("Alpha", 100, None, sunday(2)),
            ("Beta", 0, None, sunday(2)),
            ("Alpha", 50, 50, sunday(3)),
        ],
    )
    assert to_tuples(warehouse.final.read().filter("search_term = 'proxy'")) == [
        ("Alpha", "proxy", 50, *week(0), 1)
    ]
    assert get_vpn_rankings(warehouse) == {"Alpha": (50, 2), "Beta": (0, 5)}
    assert_same_rows(warehouse.staging.read(), warehouse.final.read().drop("rank"))
    assert [check.passed for check in result.checks.values()] == [False, True, True]
    files_before = list_warehouse_files(result.warehouse)
    restatements.add_terms(result.warehouse, log, ["proxy"])
    assert list_warehouse_files(result.warehouse) == files_before
