"""Queries that validate inputs and exports using the tables in a data directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide.sources import csv_snapshots, exports, landing, run_requests, snapshots
from termtide.sources.datasets import read_dataset
from termtide.workspace import fresh_folder


def stamp_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the extract: return the pending rows it would accept, with window and batch date."""
    return snapshots.get_accepted_rows(read_dataset(spark, data_dir, "snapshot_rows"))


def rejected_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending snapshot rows that the extract would reject, each with the reason."""
    return snapshots.get_rejected_rows(read_dataset(spark, data_dir, "snapshot_rows"))


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the CSV load: return the valid records with their source file and line number."""
    lines_df = landing.split_lines(read_dataset(spark, data_dir, "snapshot_files"))
    return csv_snapshots.get_valid_records(
        csv_snapshots.parse_lines(lines_df), with_origin=True
    )


def resolve_run_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated window and timeframe string for each run request."""
    return run_requests.resolve_windows(read_dataset(spark, data_dir, "run_requests"))


def export_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw table through each export format and return the union of the results."""
    raw_df = read_dataset(spark, data_dir, "raw_interest")
    export_dir = fresh_folder(spark, "export")
    round_trip_dfs = []
    for file_format in exports.FORMATS:
        exports.export_snapshots(raw_df, export_dir, file_format)
        df = exports.read_export(spark, export_dir, file_format)
        round_trip_dfs.append(df.select(F.lit(file_format).alias("file_format"), "*"))
    return reduce(DataFrame.union, round_trip_dfs)
