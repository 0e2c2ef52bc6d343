"""Run requests: validate configurations and resolve the windows of scheduled and manual runs."""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtide.functions.dates import format_timeframe, parse_date, week_start
from termtide.model import BIGINT, STRING, WINDOW, build_schema
from termtide.sources import strict_json

# Pickle the JSON parser by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(strict_json)

REQUEST_SCHEMA = build_schema(run_id=BIGINT, conf=STRING)
REJECTED_REQUEST_SCHEMA = build_schema(REQUEST_SCHEMA, status=STRING)

_EMPTY_CONF_PATTERN = r"\A(?:[ \t\r\n]*\{[ \t\r\n]*\}[ \t\r\n]*)?\z"


def validate_configurations(requests: DataFrame) -> DataFrame:
    """Validate each request's ``conf``, adding a ``status`` and, for ``manual`` runs, the window.

    A null or empty configuration means ``scheduled``. A configuration is rejected as ``bad_json``
    if it is not a strict JSON object, as ``missing_date`` or ``bad_date`` if ``start_date`` or
    ``end_date`` is missing or invalid, and as ``bad_order`` if the start is not before the end.
    """
    parsed_df = requests.withColumn(
        "_asked", F.explode(F.array(_parse_object(F.col("conf"))))
    )
    start = F.col("_asked.start_date")
    end = F.col("_asked.end_date")
    with_dates_df = parsed_df.withColumns(
        {"_start": parse_date(start), "_end": parse_date(end)}
    )
    status = (
        F.when(F.isnull("conf") | F.col("conf").rlike(_EMPTY_CONF_PATTERN), "scheduled")
        .when(F.isnull("_asked"), "bad_json")
        .when(start.isNull() | end.isNull(), "missing_date")
        .when(F.isnull("_start") | F.isnull("_end"), "bad_date")
        .when(F.expr("_start >= _end"), "bad_order")
        .otherwise("manual")
    )
    is_manual = F.col("status") == "manual"
    return with_dates_df.withColumn("status", status).select(
        *requests.columns,
        "status",
        F.when(is_manual, F.col("_start")).alias("start_date"),
        F.when(is_manual, F.col("_end")).alias("end_date"),
    )


def resolve_windows(requests: DataFrame) -> DataFrame:
    """Return each run's status, window and timeframe string; rejected runs have only a status.

    A scheduled run covers the last complete week before its trigger time.
    """
    is_scheduled = F.col("status") == "scheduled"
    start = scheduled_week()
    resolved_df = validate_configurations(requests).select(
        "run_id",
        "status",
        F.coalesce("start_date", F.when(is_scheduled, start)).alias("start_date"),
        F.coalesce("end_date", F.when(is_scheduled, F.date_add(start, 7))).alias(
            "end_date"
        ),
    )
    return resolved_df.withColumn(
        "timeframe", format_timeframe("start_date", "end_date")
    )


def scheduled_week() -> Column:
    """Return the start date of the last complete week as of ``triggered_at``."""
    return F.date_sub(week_start("triggered_at"), 7)


def _parse_object(json_col: Column) -> Column:
    """Extract the date fields, or return null if the input is not exactly one JSON object.

    Spark's built-in parser ignores trailing text, and rejects long keys and deep nesting even in
    fields that are not selected. A value that cannot be a date, such as a number, becomes an empty
    string.
    """

    @F.arrow_udf("struct<start_date: string, end_date: string>")
    def extract_date_fields(texts: pa.Array) -> pa.Array:
        def sanitize(value: object) -> str | None:
            return (
                value
                if value is None or isinstance(value, str) and value.isascii()
                else ""
            )

        objects = [
            strict_json.top_level_fields(text or "") for text in texts.to_pylist()
        ]
        dates = [
            obj and {name: sanitize(obj.get(name)) for name in WINDOW}
            for obj in objects
        ]
        return pa.array(dates, pa.struct(dict.fromkeys(WINDOW, pa.string())))

    return extract_date_fields(json_col)
