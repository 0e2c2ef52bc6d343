"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

OutputBuilder = Callable[[Column], Mapping[str, Column]]


def text_or_empty(column: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(column, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def fingerprint(*values: Column) -> Column:
    """Return a null-safe 16-byte hash of the given values."""
    digests = [text_or_empty(F.sha2(value.cast("string"), 256)) for value in values]
    combined_digest = F.sha2(F.concat_ws(":", *digests), 256)
    return F.unhex(F.substring(combined_digest, 1, 32))


def deterministic_uniform(*values: Column) -> Column:
    """Hash the values to a uniform number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(2**53)


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal, passing it to the JVM as a single JSON string."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_table(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, so executors need no Python workers."""
    rows_array = nested_literal(rows, f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, build_outputs: OutputBuilder
) -> DataFrame:
    """Add the columns that ``build_outputs`` derives from an expensive expression.

    The expression is wrapped in a generator so the optimizer cannot inline it into a later filter.
    """
    temp_col = unique_column_name(df, "value")
    computed_df = df.withColumn(temp_col, F.explode(F.array(value)))
    return computed_df.withColumns(dict(build_outputs(F.col(temp_col)))).drop(temp_col)


def select_before_explode(df: DataFrame, **columns: Column) -> DataFrame:
    """Select expensive columns so that a later explode does not recompute them per output row."""
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return df.select(F.inline(F.array(F.struct(*aliased_cols))))


def fields(*names: str) -> OutputBuilder:
    """Return an output builder that extracts struct fields into columns of the same names."""
    return lambda struct_col: {name: struct_col[name] for name in names}
