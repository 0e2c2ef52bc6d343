"""Synthetic documents and helpers for testing the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termtide.definitions import get_query_sql
from termtide.llm.corpus import SCHEMAS
from termtide.sources.datasets import dataset_path
from tests.support import make_df

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    "key line row host lines value _value _found _key _cell _chance _salt count node root content "
    "blob holder grams weight tokens level_0 part pair side id vector tile payload a.b"
).split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or a corpus table name."""
    return make_df(spark, rows, StructType.fromDDL(SCHEMAS.get(schema, schema)))


def documents(
    spark: SparkSession, texts: Iterable[str | None], source: str = "a"
) -> DataFrame:
    """Create a documents DataFrame for a single source, with IDs starting at 0."""
    rows = [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, "documents")


def write_dataset(rows: DataFrame, data_dir, table_name: str = "documents") -> str:
    """Write the rows as a Parquet table under ``data_dir`` and return that directory."""
    rows.write.parquet(dataset_path(data_dir, table_name))
    return str(data_dir)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*",
        *[F.lit("mine").alias(n) for n in CLASHING_COLUMNS if n not in rows.columns],
    )


def assert_clashing_columns_survive(result_df: DataFrame) -> None:
    values = (
        result_df.select(*[f"`{name}`" for name in CLASHING_COLUMNS])
        .distinct()
        .collect()
    )
    assert [set(row) for row in values] == [{"mine"}]


def words(count: int, seed: object) -> list[str]:
    rng = Random(str(seed))
    return ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(count)]


def make_text(word_count: int, seed: object) -> str:
    return " ".join(words(word_count, seed))


def run_reference_sql(query, data_dir: str, table_name: str) -> pa.Table:
    """Run the query's reference SQL in DuckDB against its single input table."""
    with duckdb.connect() as connection:
        connection.read_parquet(dataset_path(data_dir, table_name)).create_view(
            table_name
        )
        return connection.sql(get_query_sql(query)).to_arrow_table()


def assert_native_plan(rows: DataFrame) -> None:
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
    )
