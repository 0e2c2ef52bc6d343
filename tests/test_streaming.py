"""Streaming tests covering out-of-order input, multiple micro-batches, failures and restarts.

Each stream's final table must match its SQL definition run as a batch query over all rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from termtide.definitions import get_query_sql
from termtide.operators.keys import deduplicate_by_key
from termtide.plans.steps import ExtractResult
from termtide.sources.datasets import SCHEMAS
from termtide.sources.sandbox import Sandbox
from termtide.sources.tables import Table
from termtide.streaming import pulls, queries, searches, snapshots
from termtide.streaming.files import read_parquet_stream
from tests import awkward_data
from tests.support import (
    arrow_table,
    assert_same_rows,
    local_path,
    make_pull,
    to_tuples,
    run_sql,
    fetch_sql_rows,
    sunday,
    week,
)


class LandingZone:
    """A landing directory for one dataset's files, streamed one file per micro-batch."""

    def __init__(self, sandbox: Sandbox, folder: Path, dataset: str):
        self.spark = sandbox.spark
        self.folder = folder
        self.schema = SCHEMAS[dataset]

    def deliver(self, *batches: list[tuple]) -> DataFrame:
        for rows in batches:
            file_index = len(list(self.folder.iterdir()))
            path = self.folder / f"{file_index}.parquet"
            pq.write_table(arrow_table(rows, self.schema), path)
            os.utime(path, (1_700_000_000 + file_index,) * 2)
        return read_parquet_stream(
            self.spark, str(self.folder), self.schema, files_per_batch=1
        )


def split_into_thirds(dataset: str, order: Callable | None = None) -> list[list[tuple]]:
    rows = awkward_data.generate_tables()[dataset]
    Random(3).shuffle(rows)
    if order:
        rows.sort(key=order)
    batch_size = len(rows) // 3 + 1
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def inject_failure_after(patch: pytest.MonkeyPatch, method_name: str) -> None:
    """Patch a Table method to raise after it completes, before the stream commits the batch."""
    original_method = getattr(Table, method_name)

    def call_then_fail(*args, **kwargs):
        original_method(*args, **kwargs)
        raise OSError("the cluster went away")

    patch.setattr(Table, method_name, call_then_fail)


@pytest.mark.parametrize(
    ("job", "dataset", "query"),
    [
        (pulls.maintain_latest_ranking, "raw_interest", queries.stream_latest_ranking),
        (pulls.maintain_lead_alerts, "raw_interest", queries.stream_vpn_rank_alerts),
        (searches.maintain_weekly_ranking, "search_log", queries.stream_weekly_ranking),
        (snapshots.monitor_pulls, "snapshot_rows", queries.stream_pull_monitor),
    ],
)
def test_target_table_recovers_after_failure(
    sandbox, tmp_path, monkeypatch, job, dataset, query
):
    landing, (first, second, third) = LandingZone(
        sandbox, tmp_path, dataset
    ), split_into_thirds(dataset)
    target = (sandbox.table_name("target"), sandbox.folder("checkpoint"))
    assert not job(landing.deliver(first), *target).isEmpty()
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after(patch, "upsert")
        job(landing.deliver(second), *target)
    result_df = job(landing.deliver(third), *target)
    assert_same_rows(result_df, run_sql(sandbox.data_dir, get_query_sql(query)))


def test_new_pulls_do_not_rewrite_unaffected_report_files(sandbox, tmp_path):
    def make_rows(ids: range) -> list[tuple]:
        return [
            (n, "Alpha", *[20] * 5, "2023-01-01", "2023-01-08", datetime(2023, 1, 8))
            for n in ids
        ]

    landing = LandingZone(sandbox, tmp_path, "snapshot_rows")
    target = (sandbox.table_name("report"), sandbox.folder("checkpoint"))
    files = [
        set(
            snapshots.monitor_pulls(
                landing.deliver(make_rows(ids)), *target
            ).inputFiles()
        )
        for ids in (range(5_000), range(5_000, 5_150), range(5_149, 5_160))
    ]
    assert files[0] < files[1] and len(files[1] - files[2]) == 1
    assert sandbox.spark.table(target[0]).count() == 5_160


def test_pull_monitor_is_stateless_and_counts_rows_exactly_once(
    sandbox, tmp_path, monkeypatch
):
    def make_row(geoname: str | None, share: int) -> tuple:
        return (
            7,
            geoname,
            *[share] * 5,
            "2023-01-01",
            "2023-01-08",
            datetime(2023, 1, 8),
        )

    batch = [make_row("Alpha", 20), make_row(None, 0), make_row("", 19)]
    stream_df = LandingZone(sandbox, tmp_path, "snapshot_rows").deliver(batch, batch)
    table_name = sandbox.table_name("report")
    checkpoint = sandbox.folder("checkpoint")
    expected = [(7, 6, 2, 2, 2, 2, False)]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        inject_failure_after(patch, "append_unseen")
        snapshots.monitor_pulls(stream_df, table_name, checkpoint)
    assert_same_rows(
        snapshots.monitor_pulls(stream_df, table_name, checkpoint), expected
    )
    assert not (local_path(checkpoint) / "state").exists()

    single_batch_df = read_parquet_stream(
        sandbox.spark, str(tmp_path), stream_df.schema
    )
    assert_same_rows(
        snapshots.monitor_pulls(single_batch_df, table_name, sandbox.folder("anew")),
        expected,
    )
    assert_same_rows(
        snapshots.pull_report(sandbox.spark.read.parquet(str(tmp_path))), expected
    )


def test_weekly_ranking_is_stateless_and_reads_only_affected_weeks(sandbox, tmp_path):
    week0_ts = datetime(2023, 1, 2)
    week1_ts = datetime(2023, 1, 9)
    landing = LandingZone(sandbox, tmp_path, "search_log")
    target = (sandbox.table_name("ranking"), sandbox.folder("checkpoint"))
    old_row = (1, week0_ts, week0_ts, "Alpha", 1, "vpn")
    duplicate_row = (2, week1_ts, week1_ts, "Alpha", 1, "vpn")
    searches.maintain_weekly_ranking(landing.deliver([old_row, duplicate_row]), *target)
    for uri in sandbox.spark.table(f"{target[0]}_seen").inputFiles():
        if str(sunday(0)) in uri:
            local_path(uri).write_bytes(b"made unreadable for the test")

    stream_df = landing.deliver(
        [duplicate_row, (3, week1_ts, week1_ts, "Alpha", 1, "vpn")]
    )
    ranking_df = searches.maintain_weekly_ranking(stream_df, *target).filter("rank = 1")
    assert_same_rows(
        ranking_df.select("start_date", "searches"), [(sunday(0), 1), (sunday(1), 2)]
    )
    assert not (local_path(target[1]) / "state").exists()


def test_revision_retracts_alert_and_stale_pull_does_not_restore_it(sandbox, tmp_path):
    landing = LandingZone(sandbox, tmp_path, "raw_interest")
    target = (sandbox.table_name("alerts"), sandbox.folder("checkpoint"))
    leading_shares = (60, 10, 10, 10, 10)
    trailing_shares = (30, 40, 10, 10, 10)

    initial_df = landing.deliver(
        [make_pull("Alpha", leading_shares, 1)],
        [make_pull("Alpha", trailing_shares, 0)],
    )
    alerts_df = pulls.maintain_lead_alerts(initial_df, *target)
    assert to_tuples(alerts_df) == [("Alpha", sunday(1), "took_lead", 2, 1)]

    revised_df = landing.deliver(
        [make_pull("Alpha", trailing_shares, 1, 9)],
        [make_pull("Alpha", leading_shares, 1, 5)],
    )
    assert pulls.maintain_lead_alerts(revised_df, *target).isEmpty()


def test_snapshot_rows_are_ingested_exactly_once_after_failure(
    sandbox, warehouse, tmp_path, monkeypatch
):
    landing = LandingZone(sandbox, tmp_path, "snapshot_rows")
    checkpoint = sandbox.folder("checkpoint")
    stream_df = landing.deliver(*split_into_thirds("snapshot_rows"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after(patch, "append")
        snapshots.run_available(warehouse, stream_df, checkpoint)
    assert not warehouse.staging.exists()
    snapshots.run_available(warehouse, stream_df, checkpoint)

    accepted_rows = fetch_sql_rows(sandbox.data_dir, "FROM accepted")
    assert_same_rows(warehouse.raw.read(), accepted_rows)
    input_count = sandbox.read("snapshot_rows").count()
    assert warehouse.rejected.read().count() == input_count - len(accepted_rows)
    expected = run_sql(sandbox.data_dir, get_query_sql(queries.stream_ingest_available))
    assert_same_rows(warehouse.final.read(), expected)

    noop_run = snapshots.run_available(warehouse, stream_df, checkpoint)
    assert (noop_run.extracted, noop_run.staged, noop_run.ranked) == (
        ExtractResult(),
        0,
        0,
    )


@pytest.mark.parametrize("last_step", ["append", "drop_partitions"])
def test_weeks_are_published_once_after_failure(
    spark, sandbox, tmp_path, monkeypatch, last_step
):
    landing = LandingZone(sandbox, tmp_path, "search_log")
    checkpoint = sandbox.folder("checkpoint")
    first, second, third = split_into_thirds("search_log", order=lambda row: row[2])
    publisher = searches.WeekPublisher(sandbox.table_name("weeks"))
    initial_files = set(publisher.run(landing.deliver(first), checkpoint).inputFiles())
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after(patch, last_step)
        publisher.run(landing.deliver(second), checkpoint)
    published_df = publisher.run(landing.deliver(third), checkpoint)

    assert_same_rows(
        published_df,
        run_sql(sandbox.data_dir, get_query_sql(queries.stream_closed_weeks)),
    )
    assert initial_files and initial_files < set(published_df.inputFiles())
    late_ids_sql = "SELECT search_id FROM searches WHERE received_at >= start_date + 9"
    late_ids_df = publisher.late(spark).read().select("search_id")
    assert_same_rows(late_ids_df, fetch_sql_rows(sandbox.data_dir, late_ids_sql))


def test_search_for_already_published_week_is_routed_to_late_table(
    spark, sandbox, tmp_path
):
    monday = datetime(2023, 1, 2)
    closing_time = datetime(2023, 1, 10)
    stream_df = LandingZone(sandbox, tmp_path, "search_log").deliver(
        [(1, monday, monday, "Alpha", 1, "vpn")],
        [(2, None, closing_time, None, None, None)],
        [(3, monday, monday, "Beta", 1, "vpn")],
    )
    publisher = searches.WeekPublisher(sandbox.table_name("weeks"))
    published_df = publisher.run(stream_df, sandbox.folder("checkpoint"))
    assert to_tuples(published_df) == [("Alpha", 100, 0, 0, 0, 0, *week(0))]
    assert [row.search_id for row in publisher.late(spark).read().collect()] == [3]


def test_file_with_old_modification_time_is_ingested(sandbox, warehouse, tmp_path):
    landing = LandingZone(sandbox, tmp_path, "snapshot_rows")
    checkpoint = sandbox.folder("checkpoint")
    row = (
        1,
        "Alpha",
        20,
        20,
        20,
        20,
        20,
        "2023-01-01",
        "2023-01-08",
        datetime(2023, 1, 8),
    )
    snapshots.stream_into_raw(warehouse, landing.deliver([row]), checkpoint)
    stream_df = landing.deliver([row])
    os.utime(tmp_path / "1.parquet", (1_600_000_000,) * 2)
    assert snapshots.stream_into_raw(warehouse, stream_df, checkpoint) == ExtractResult(
        1, 0
    )


def test_stream_duplicates_are_dropped_before_reaching_state_store(sandbox, tmp_path):
    monday = datetime(2023, 1, 2)
    duplicate_row = (1, monday, monday, "Alpha", None, "vpn")
    unique_row = (2, None, monday, None, 7, None)
    stream_df = LandingZone(sandbox, tmp_path, "search_log").deliver(
        [duplicate_row] * 30_000, [duplicate_row, unique_row]
    )
    writer = deduplicate_by_key(stream_df, ["search_id"]).writeStream.trigger(
        availableNow=True
    )
    query = writer.start(
        sandbox.folder("out"), checkpointLocation=sandbox.folder("checkpoint")
    )
    query.awaitTermination()

    assert_same_rows(
        sandbox.spark.read.parquet(sandbox.folder("out")), [duplicate_row, unique_row]
    )
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10
