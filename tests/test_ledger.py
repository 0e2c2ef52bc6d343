"""Tests that incremental runs skip unchanged date partitions and still match a full run."""

from __future__ import annotations

import os
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from termtide import Warehouse
from termtide.functions.dates import DateRange
from termtide.model import STAGING_SCHEMA
from termtide.plans import maintenance, runs, steps
from termtide.plans.ledger import Ledger
from termtide.sources.tables import Table
from tests.support import (
    assert_same_rows,
    list_table_files,
    make_df,
    local_path,
    make_pull,
    to_tuples,
    sunday,
    week,
)

SHARES = (40, 5, 10, 15, 30)
HISTORY = [make_pull("Alpha", SHARES, week_num) for week_num in (0, 0, 1, 2)]


def load(warehouse: Warehouse, pulls: list[tuple], **options) -> runs.RunReport:
    pulls_df = make_df(warehouse.spark, pulls, "raw_interest")
    steps.extract_pulls(warehouse, pulls_df)
    return runs.run_load(warehouse, incremental=True, **options)


def get_due_partitions(warehouse: Warehouse) -> set[date]:
    is_due = Ledger(warehouse).is_due()
    return warehouse.raw.partitions_of(warehouse.raw.read().filter(is_due))


@pytest.fixture
def loaded(warehouse) -> Warehouse:
    load(warehouse, HISTORY)
    return warehouse


def test_incremental_run_skips_unchanged_partitions_but_reports_on_all(loaded):
    for table in loaded.layers.values():
        for uri in table.read().inputFiles():
            # Corrupt the file so reads fail, keeping its size and mtime so the listing is unchanged.
            path = local_path(uri)
            original_stat = local_path(uri).stat()
            path.write_bytes(bytes(original_stat.st_size))
            os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    report = load(loaded, [make_pull("Alpha", SHARES, 3)])
    assert (report.staged, report.ranked) == (5, 5)
    actual = [
        (check.row_count, check.duplicate_keys) for check in report.checks.values()
    ]
    assert actual == [(5, 1), (20, 0), (20, 0)]


def test_overwriting_file_in_place_invalidates_partition(loaded):
    (path,) = map(local_path, list_table_files(loaded.raw, [sunday(1)]))
    original_table = pq.ParquetFile(path).read()
    pq.write_table(pa.concat_tables([original_table, original_table]), path)
    path.with_name(f".{path.name}.crc").unlink()
    assert get_due_partitions(loaded) == {sunday(1)}
    assert runs.run_load(loaded, incremental=True).checks["raw"].duplicate_keys == 2


def test_full_run_ignores_ledger(spark, loaded):
    fake_entries = [
        (*entry[:2], 99, 99, entry[-1]) for entry in to_tuples(loaded.ledger.read())
    ]
    loaded.ledger.overwrite(make_df(spark, fake_entries, loaded.ledger.schema))
    assert runs.run_load(loaded).checks == runs.check_layers(loaded)


def test_change_in_any_layer_invalidates_partition(spark, loaded):
    assert get_due_partitions(loaded) == set()

    maintenance.compact_raw(loaded)
    assert get_due_partitions(loaded) == {sunday(0)}
    loaded.staging.append(
        make_df(spark, [("Alpha", "proxy", 1, *week(1))], STAGING_SCHEMA)
    )
    assert get_due_partitions(loaded) == {sunday(0), sunday(1)}
    loaded.final.drop_partitions([sunday(2)])
    assert get_due_partitions(loaded) == {sunday(0), sunday(1), sunday(2)}

    report = runs.run_load(loaded, incremental=True)
    assert (report.ranked, report.passed) == (6, True)
    assert report.checks == runs.check_layers(loaded)
    assert get_due_partitions(loaded) == set()


def test_failure_before_final_load_leaves_partition_due(loaded, monkeypatch):
    def fail_load_final(*_args):
        raise OSError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(steps, "load_final", fail_load_final)
        load(loaded, [make_pull("Beta", SHARES, 1)])
    assert get_due_partitions(loaded) == {sunday(1)}
    assert runs.run_load(loaded, incremental=True).ranked == 5


def test_rows_appended_to_raw_mid_run_are_deferred_to_next_run(
    spark, warehouse, monkeypatch
):
    original_load_final = steps.load_final

    def load_final_with_concurrent_append(*args):
        warehouse.raw.append(
            make_df(spark, [make_pull("Beta", SHARES, 1)], "raw_interest")
        )
        return original_load_final(*args)

    with monkeypatch.context() as patch:
        patch.setattr(steps, "load_final", load_final_with_concurrent_append)
        load(warehouse, HISTORY)
    assert get_due_partitions(warehouse) == {sunday(1)}


def test_scoped_run_preserves_ledger_entries_for_other_partitions(loaded):
    late_pulls = [make_pull("Beta", SHARES, 1), make_pull("Beta", SHARES, 2)]
    report = load(loaded, late_pulls, scope=DateRange(*week(1)))
    assert report.checks["raw"].row_count == 2
    assert get_due_partitions(loaded) == {sunday(2)}


def test_dropping_ledger_does_not_change_results(loaded):
    expected = to_tuples(loaded.final.read())
    loaded.ledger.drop()
    assert runs.run_load(loaded, incremental=True).checks == runs.check_layers(loaded)
    assert_same_rows(loaded.final.read(), expected)


def test_falls_back_to_full_run_when_table_is_not_partitioned_by_date(spark, warehouse):
    Table(spark, warehouse.raw.name, warehouse.raw.schema, partition_by=None).ensure()
    load(warehouse, HISTORY)
    assert not warehouse.ledger.exists()
    assert load(warehouse, [make_pull("Beta", SHARES, 1)]).ranked == 5
