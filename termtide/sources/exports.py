"""CSV and Parquet exports of raw snapshots that round-trip losslessly.

The current exports are in the ``csv`` and ``parquet`` subdirectories, which any reader can open. A
new export is written to a temporary sibling directory and replaces the previous one only once it
is complete. Nothing in the caller's directory is ever deleted: replaced contents are archived under
``_superseded``, which Spark's readers ignore.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from termtide.functions.dates import DateRange
from termtide.model import DEFAULT_TERMS, Terms, raw_schema
from termtide.sources.csv_snapshots import REGION_HEADER
from termtide.sources.snapshots import filter_by_window
from termtide.workspace import escape_glob, move, path_exists

FORMATS = ("csv", "parquet")

# Quotes are escaped by doubling, no other character is special and nothing is trimmed. An explicit
# line separator prevents the reader from normalizing line breaks inside a region name.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_snapshots(
    raw_df: DataFrame, export_dir: str, file_format: str, terms: Terms = DEFAULT_TERMS
) -> str:
    """Write ``raw_df`` as the current export in the given format and return the output path."""
    spark = raw_df.sparkSession
    current_path = _subfolder(export_dir, file_format)
    export_id = (
        f"{file_format}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    temp_path = f"{export_dir}/_writing-{export_id}"
    df = raw_df.select(*raw_schema(terms).names)
    if file_format == "csv":
        df.withColumnRenamed("geoname", REGION_HEADER).write.options(
            **_CSV_DIALECT
        ).csv(temp_path)
    else:
        df.write.parquet(temp_path)
    if path_exists(spark, current_path):
        move(spark, current_path, f"{export_dir}/_superseded/{export_id}")
    move(spark, temp_path, current_path)
    return current_path


def read_export(
    spark: SparkSession,
    export_dir: str,
    file_format: str,
    terms: Terms = DEFAULT_TERMS,
    window: DateRange | None = None,
) -> DataFrame:
    """Read the current export with the raw schema, optionally filtered to one window.

    The read fails if a CSV file has a mismatched header or a malformed record.
    """
    current_path = _subfolder(export_dir, file_format)
    if not path_exists(spark, current_path):
        raise FileNotFoundError(f"{export_dir} holds no complete {file_format} export")
    reader = spark.read.schema(raw_schema(terms)).format(file_format)
    if file_format == "csv":
        # Use a null sentinel that matches no region name, so only unquoted empty fields are null.
        strict_options = {
            "enforceSchema": False,
            "mode": "FAILFAST",
            "nullValue": uuid.uuid4().hex,
        }
        reader = reader.options(
            **_CSV_DIALECT, **strict_options, multiLine=True, encoding="UTF-8"
        )
    return filter_by_window(reader.load(escape_glob(current_path)), window)


def _subfolder(export_dir: str, file_format: str) -> str:
    if file_format not in FORMATS:
        raise ValueError(f"the format must be one of {FORMATS}, not {file_format!r}")
    return f"{export_dir.rstrip('/')}/{file_format}"
