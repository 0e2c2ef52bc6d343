"""Read-only queries that run individual operators on the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide.model import SCHEDULE_START, STAGING_KEY, snapshot_schema
from termtide.operators import keys, matching, pulls, ranking, reshape, searches
from termtide.sources.datasets import read_dataset
from termtide.sources.run_requests import validate_configurations
from termtide.workspace import materialize


def latest_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank terms per country and window from the latest pulls (raw to final in one shuffle)."""
    return ranking.rank_pulls(latest_per_key(spark, data_dir))


def ranking_as_of(
    spark: SparkSession, data_dir: str, as_of_date: date = SCHEDULE_START
) -> DataFrame:
    """Return the ranking at the end of ``as_of_date``, to reproduce what was reported then."""
    raw_as_of = read_dataset(spark, data_dir, "raw_interest").filter(
        F.col("batch_date") <= as_of_date
    )
    return ranking.rank_pulls(pulls.get_latest_pulls(raw_as_of))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest pull for each region and window."""
    return pulls.get_latest_pulls(read_dataset(spark, data_dir, "raw_interest"))


def unpivot_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the latest pulls into the rows that staging holds after a full refresh."""
    return reshape.unpivot_terms(latest_per_key(spark, data_dir))


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the staging load would insert (dry run)."""
    raw = read_dataset(spark, data_dir, "raw_interest")
    return matching.find_unstaged_rows(
        raw, read_dataset(spark, data_dir, "staged_interest")
    )


def rank_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rows currently in staging."""
    return ranking.rank_terms(read_dataset(spark, data_dir, "staged_interest"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that fail the staging uniqueness check, with their row counts."""
    return keys.duplicate_keys(
        read_dataset(spark, data_dir, "staged_interest"), STAGING_KEY
    )


def combined_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated union of all shares in raw and staging, in long format."""
    raw = read_dataset(spark, data_dir, "raw_interest")
    return reshape.reported_shares(
        raw, read_dataset(spark, data_dir, "staged_interest")
    )


def assign_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated search log with each search's week and matching term."""
    return searches.weekly_searches(read_dataset(spark, data_dir, "search_log"))


def assign_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per term and region in each requested date range, to check its volume."""
    # Materialize the small requests table so its size is known and the log job needs no Python.
    requests = materialize(
        validate_configurations(read_dataset(spark, data_dir, "run_requests"))
    )
    search_log = read_dataset(spark, data_dir, "search_log")
    counts = searches.window_counts(search_log, requests.filter("status = 'manual'"))
    return counts.select(*snapshot_schema().names)


def interest_by_region(
    spark: SparkSession, data_dir: str, min_volume: int = 3
) -> DataFrame:
    """Compute weekly snapshots from the search log; regions below ``min_volume`` get zeros."""
    search_log = read_dataset(spark, data_dir, "search_log")
    return searches.interest_by_region(search_log, min_volume=min_volume)
