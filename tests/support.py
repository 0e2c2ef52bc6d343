"""Test helpers for building small input datasets and comparing results."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termtide.definitions import get_query_sql, with_common_ctes
from termtide.sources.datasets import SCHEMAS, dataset_path

FIRST_SUNDAY = date(2023, 1, 1)


def sunday(number: int) -> date:
    return FIRST_SUNDAY + timedelta(weeks=number)


def week(number: int) -> tuple[date, date]:
    return sunday(number), sunday(number + 1)


def make_pull(
    geoname: str, shares: Sequence[int | None], number: int = 0, days_late: int = 0
) -> tuple:
    """Build a raw row for week ``number``, pulled ``days_late`` days after the week ends."""
    return (
        geoname,
        *shares,
        *week(number),
        sunday(number + 1) + timedelta(days=days_late),
    )


def arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows; ``schema`` is a StructType or the name of an input table."""
    schema = SCHEMAS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def local_path(uri: str) -> Path:
    return Path(unquote(urlparse(uri).path))


def list_table_files(table, partitions=None) -> set[str]:
    """Return the files containing a table's rows, optionally limited to the given partitions."""
    return {
        row.file_path
        for row in table.read_with_file(partitions).select("file_path").collect()
    }


def capture_spark_events(
    spark: SparkSession, folder: Path, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` and return the Spark events it logs, including those from eager jobs."""
    spark_context, jvm = spark._jsc.sc(), spark._jvm
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        spark_context.hadoopConfiguration(),
    )
    spark_context.listenerBus().waitUntilEmpty()
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        action()
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    return [json.loads(line) for line in (folder / "work").read_text().splitlines()]


def write_test_datasets(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), dataset_path(folder, name)
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(dataset_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query, which may reference the common CTEs, and return its rows."""
    return to_tuples(run_sql(data_dir, with_common_ctes(sql)))


def to_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*[column.to_pylist() for column in result.columns]))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, including duplicates, ignoring order and small float differences."""
    actual_counts = Counter(to_tuples(actual))
    expected_counts = Counter(to_tuples(expected))
    extra = sorted((actual_counts - expected_counts).elements(), key=_row_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_row_sort_key)
    assert len(extra) == len(missing), f"unexpected {extra[:3]}, missing {missing[:3]}"
    for got, want in zip(extra, missing):
        assert len(got) == len(want) and all(
            map(_is_close, got, want)
        ), f"got {got}, wanted {want}"


def assert_matches_definition(
    spark: SparkSession, query: Callable, data_dir: str
) -> None:
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(data_dir, get_query_sql(query))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    # Fast path: most results match exactly, which Arrow can check without converting to Python.
    sort_keys = [(name, "ascending") for name in expected.schema.names]
    if actual.sort_by(sort_keys).columns != expected.sort_by(sort_keys).columns:
        assert_same_rows(actual, expected)


def _row_sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _is_close(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=2e-9)
    return got == want
