"""Incoming snapshots: add window and batch date columns, and reject invalid rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termtide.functions.dates import DateRange, parse_date
from termtide.model import DEFAULT_TERMS, STRING, Terms, raw_schema, build_schema
from termtide.sources.datasets import waiting_snapshot_schema


def rejected_schema(terms: Terms = DEFAULT_TERMS) -> StructType:
    """Return the schema for rejected snapshot rows: the input columns plus ``reason``."""
    return build_schema(waiting_snapshot_schema(terms), reason=STRING)


def get_accepted_rows(snapshots: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Return the snapshot rows that have a region and two valid dates, in the raw schema.

    The raw layer preserves source values, so names and shares are not cleaned and the order of the
    dates is not checked. ``batch_date`` is the date of the pull.
    """
    return (
        _validate_snapshots(snapshots)
        .filter("reason IS NULL")
        .select(*raw_schema(terms).names)
    )


def get_rejected_rows(snapshots: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Return rows with an incomplete key, flagged as ``no_region``, ``bad_start`` or ``bad_end``.

    A null key never matches an existing key, so every run would promote these rows again.
    """
    return (
        _validate_snapshots(snapshots)
        .filter("reason IS NOT NULL")
        .select(*rejected_schema(terms).names)
    )


def stamp_batch(snapshots: DataFrame, run_date: date | None = None) -> DataFrame:
    """Add ``batch_date`` to computed snapshots, using ``run_date`` or the current date."""
    return snapshots.withColumn(
        "batch_date", F.lit(run_date) if run_date else F.current_date()
    )


def filter_by_window(snapshots: DataFrame, window: DateRange | None) -> DataFrame:
    """Return the rows that match ``window`` exactly, or all rows if it is None."""
    if window is None:
        return snapshots
    same_start = F.col("start_date") == window.start
    same_end = F.col("end_date") == window.end
    return snapshots.filter(same_start & same_end)


def _validate_snapshots(snapshots: DataFrame) -> DataFrame:
    parsed_df = snapshots.withColumns(
        {
            "geoname": F.col("geoname").cast("string"),
            "start_date": parse_date(F.col("extract_start")),
            "end_date": parse_date(F.col("extract_end")),
            "batch_date": F.to_date("pulled_at"),
        }
    )
    reason = (
        F.when(F.isnull("geoname"), "no_region")
        .when(F.isnull("start_date"), "bad_start")
        .when(F.isnull("end_date"), "bad_end")
    )
    return parsed_df.withColumn("reason", reason)
