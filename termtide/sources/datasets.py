"""Input tables in a data directory, always read with explicit schemas rather than inferred ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termtide.model import (
    BIGINT,
    DEFAULT_TERMS,
    FINAL_SCHEMA,
    STAGING_SCHEMA,
    STRING,
    TIMESTAMP,
    Terms,
    raw_schema,
    build_schema,
)


def waiting_snapshot_schema(terms: Terms = DEFAULT_TERMS) -> StructType:
    """Return the schema of a pending pull: one row per region, with the requested window unparsed."""
    return build_schema(
        pull_id=BIGINT,
        geoname=STRING,
        **dict.fromkeys(terms.columns, BIGINT),
        extract_start=STRING,
        extract_end=STRING,
        pulled_at=TIMESTAMP,
    )


SCHEMAS = {
    "search_log": build_schema(
        search_id=BIGINT,
        searched_at=TIMESTAMP,
        received_at=TIMESTAMP,
        geoname=STRING,
        searcher_id=BIGINT,
        query_text=STRING,
    ),
    "raw_interest": raw_schema(),
    "staged_interest": STAGING_SCHEMA,
    "ranked_interest": FINAL_SCHEMA,
    "snapshot_rows": waiting_snapshot_schema(),
    "snapshot_files": build_schema(
        file_name=STRING, landed_at=TIMESTAMP, file_text=STRING
    ),
    "geo_areas": build_schema(
        geoname=STRING, parent_geoname=STRING, world_zone=STRING, population=BIGINT
    ),
    "run_requests": build_schema(
        run_id=BIGINT, schedule_name=STRING, triggered_at=TIMESTAMP, conf=STRING
    ),
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a Parquet file or a directory of Parquet files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables declared in :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))
