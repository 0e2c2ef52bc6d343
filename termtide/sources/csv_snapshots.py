"""Strict record-level parsing and validation of CSV snapshots.

Spark's CSV reader repairs stray quotes, trims numbers and cannot report the line number of a
malformed record. Here each record is one line, validated with a regular expression, so a malformed
line is reported with its location and never affects adjacent lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtide.functions.dates import parse_date
from termtide.model import (
    BIGINT,
    DEFAULT_TERMS,
    STRING,
    Terms,
    raw_schema,
    build_schema,
)

QUARANTINE_SCHEMA = build_schema(
    file_name=STRING, line_no=BIGINT, reason=STRING, line_text=STRING
)

# The name of the region column in the source files.
REGION_HEADER = "geoName"

_DATES = ("start_date", "end_date", "batch_date")

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas. Possessive
# quantifiers keep matching linear and non-recursive on lines of any length.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_FIELD = r'[^",]*+'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_FIELD})'
_FIELD_CONTENT = f'"?((?<="){_QUOTED_CONTENT}|{_UNQUOTED_FIELD})"?,'
_NUMBER = r"(?:-?[0-9]{1,18})?"
_SHARE = f'(?:"{_NUMBER}"|{_NUMBER})'


def csv_header(terms: Terms = DEFAULT_TERMS) -> str:
    """Return the required header line of a snapshot file."""
    return ",".join([REGION_HEADER, *terms.columns, *_DATES])


def parse_lines(lines_df: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Parse numbered lines into the columns of the quarantine and raw schemas.

    A file with an invalid header yields only that line, with the reason ``header``. In other files,
    each non-empty line after the header is a record. Its reason is the first check it fails:
    ``fields`` (wrong number of well-formed fields), ``region``, ``share`` or ``date``. Valid
    records have a null ``reason`` and ``line_text``.
    """
    line = F.col("line_text")
    is_header = F.col("line_no") == 1
    has_valid_header = F.col("first_line") == csv_header(terms)
    filtered_df = lines_df.filter(
        F.when(has_valid_header, ~is_header & (line != "")).otherwise(is_header)
    )

    # Spark inlines a projected expression into each filter that uses it, but not generator output,
    # so exploding a single-element array ensures that each line is split only once.
    split_df = filtered_df.withColumn(
        "_fields", F.explode_outer(F.array(_fields(line)))
    )
    fields = {
        name: F.get("_fields", index)
        for index, name in enumerate(raw_schema(terms).names)
    }
    typed_df = split_df.withColumns(
        {
            "geoname": F.replace(fields["geoname"], F.lit('""'), F.lit('"')),
            **{column: fields[column].try_cast("long") for column in terms.columns},
            **{column: parse_date(fields[column]) for column in _DATES},
        }
    )

    def matches_format(share_pattern: str) -> Column:
        shares = f"(?:,{share_pattern}){{{len(terms)}}}"
        dates = f"(?:,{_FIELD}){{{len(_DATES)}}}"
        return line.rlike(rf"\A{_FIELD}{shares}{dates}\z")

    region_error = F.when(fields["geoname"] == "", "region")
    has_invalid_date = F.expr(" OR ".join(f"{column} IS NULL" for column in _DATES))
    reason = (
        F.when(is_header, "header")
        .when(matches_format(_SHARE), region_error.when(has_invalid_date, "date"))
        .when(matches_format(_FIELD), region_error.otherwise("share"))
        .otherwise("fields")
    )
    validated_df = typed_df.withColumn("reason", reason)
    validated_df = validated_df.withColumn(
        "line_text", F.when(F.isnotnull("reason"), line)
    )
    return validated_df.select(*QUARANTINE_SCHEMA.names, *raw_schema(terms).names)


def get_valid_records(parsed_df: DataFrame, *, with_origin: bool = False) -> DataFrame:
    """Return valid records as raw rows, with ``file_name`` and ``line_no`` if ``with_origin``."""
    valid_df = parsed_df.filter("reason IS NULL").drop("reason", "line_text")
    return valid_df if with_origin else valid_df.drop("file_name", "line_no")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected headers and records, each with its location and rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").select(*QUARANTINE_SCHEMA.names)


def _fields(line: Column) -> Column:
    """Split a well-formed record into fields and strip their outer quotes."""
    contents = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT))
    return F.when(line.contains('"'), contents).otherwise(F.split(line, ","))
