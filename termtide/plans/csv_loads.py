"""Ingest CSV files from a landing folder. Rejected files and records are quarantined."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtide.functions.dates import DateRange
from termtide.operators.keys import find_new_rows
from termtide.plans.steps import ExtractResult, log_extract
from termtide.session import local_table, partitioned_io
from termtide.sources import csv_snapshots, landing, snapshots
from termtide.sources.warehouse import Warehouse
from termtide.workspace import cached, materialize


def extract_folder(
    warehouse: Warehouse, folder: str, window: DateRange | None = None
) -> ExtractResult:
    """Append valid records from all files in the folder to raw, optionally for one window only."""
    files = materialize(landing.list_files(warehouse.spark, folder))
    with _read_parsed_lines(warehouse, files, folder) as parsed:
        rejected_count = quarantine_lines(warehouse, parsed)
        records = snapshots.filter_by_window(
            csv_snapshots.get_valid_records(parsed), window
        )
        return log_extract(
            warehouse,
            ExtractResult(warehouse.raw.ensure().append(records), rejected_count),
        )


def extract_new_files(warehouse: Warehouse, folder: str) -> ExtractResult:
    """Append valid records from new files exactly once, tracking ingested files by name.

    New files are first registered under a load number. An interrupted load is resumed before the
    next one starts, and appends only the records it had not yet written. Files must land in the
    folder atomically and stay there until their load has finished.
    """
    file_registry = warehouse.taken_files.ensure()
    results = []
    last_load_no = file_registry.read().agg(F.max("load_no")).first()[0] or 0
    if last_load_no:
        results.append(_finish_load(warehouse, folder, last_load_no))
    new_files = find_new_rows(
        landing.list_files(warehouse.spark, folder), file_registry.read(), ["file_name"]
    )
    if file_registry.append(new_files.withColumn("load_no", F.lit(last_load_no + 1))):
        results.append(_finish_load(warehouse, folder, last_load_no + 1))
    total = ExtractResult(
        sum(r.appended for r in results), sum(r.rejected for r in results)
    )
    return log_extract(warehouse, total)


def quarantine_lines(warehouse: Warehouse, parsed: DataFrame) -> int:
    """Append rejected CSV lines to the quarantine table and return the number of new rows."""
    quarantine = warehouse.quarantine.ensure()
    return quarantine.append_absent(
        csv_snapshots.get_rejected_lines(parsed), quarantine.schema.names
    )


def _finish_load(warehouse: Warehouse, folder: str, load_no: int) -> ExtractResult:
    checkpoint_table = warehouse.file_loads.ensure()
    load_filter = F.col("load_no") == load_no
    checkpoints = checkpoint_table.read().filter(load_filter).collect()
    if any(checkpoint.finished for checkpoint in checkpoints):
        return ExtractResult()

    def write_checkpoint(
        finished: bool, earlier_writes: list[str] | None = None
    ) -> None:
        row = (load_no, finished, earlier_writes)
        checkpoint_table.append(
            local_table(warehouse.spark, [row], checkpoint_table.schema), arranged=True
        )

    raw = warehouse.raw.ensure()
    with _read_parsed_lines(
        warehouse, warehouse.taken_files.read().filter(load_filter), folder
    ) as parsed:
        rejected_count = quarantine_lines(warehouse, parsed)
        records = csv_snapshots.get_valid_records(parsed)
        partitions = raw.partitions_of(records)
        if checkpoints:
            already_written = raw.read(partitions).filter(
                ~raw.written_by(checkpoints[0].earlier_writes)
            )
            records = records.exceptAll(already_written)
        else:
            write_checkpoint(False, raw.writes(partitions))
        appended_count = raw.append(records)
    write_checkpoint(True)
    return ExtractResult(appended_count, rejected_count)


@contextmanager
def _read_parsed_lines(
    warehouse: Warehouse, files: DataFrame, folder: str
) -> Iterator[DataFrame]:
    with partitioned_io(warehouse.spark):
        lines = landing.read_lines(files, folder)
        with cached(csv_snapshots.parse_lines(lines, warehouse.terms)) as parsed:
            yield parsed
