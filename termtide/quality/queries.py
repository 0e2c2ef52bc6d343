"""Queries that run the data quality checks and audits on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termtide.quality import audits, checks, corrections, coverage
from termtide.sources.datasets import read_dataset


def raw_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate raw (region, window) keys, whether exact duplicates or conflicting pulls."""
    return checks.find_duplicate_pulls(read_dataset(spark, data_dir, "raw_interest"))


def duplicates_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw and staging duplicates per start date to identify partitions that need repair."""
    raw_df = read_dataset(spark, data_dir, "raw_interest")
    staging_df = read_dataset(spark, data_dir, "staged_interest")
    return checks.duplicates_by_date(raw=raw_df, staging=staging_df)


def share_total_check(
    spark: SparkSession, data_dir: str, tolerance: int = 0
) -> DataFrame:
    """Return staged (country, window) groups whose shares do not total 100."""
    return checks.wrong_totals(
        read_dataset(spark, data_dir, "staged_interest"), tolerance
    )


def zero_share_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged (country, window) groups with zero shares, which say little about interest."""
    return checks.find_zero_shares(read_dataset(spark, data_dir, "staged_interest"))


def sort_label_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows whose rank depends on whether ties break by label or by ranking rule."""
    return audits.tie_break_differences(
        read_dataset(spark, data_dir, "staged_interest")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count equal, differing and unmatched keys per window between staging and the latest pulls."""
    raw_df = read_dataset(spark, data_dir, "raw_interest")
    return audits.reconcile_layers(
        raw_df, read_dataset(spark, data_dir, "staged_interest")
    )


def revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure share and rank drift of revisions from the first pull, which the final layer keeps."""
    return audits.revision_drift(read_dataset(spark, data_dir, "raw_interest"))


def region_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name variants that split a region's history, each with its preferred spelling."""
    return audits.name_variants(read_dataset(spark, data_dir, "raw_interest"))


def catch_up_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of weeks to backfill for each region."""
    return coverage.find_week_gaps(read_dataset(spark, data_dir, "raw_interest"))


def window_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, pull lag and added or dropped regions for each scheduled week."""
    return coverage.week_completeness(read_dataset(spark, data_dir, "raw_interest"))


def manual_vs_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the shares of manual date ranges with estimates from the overlapping weekly pulls."""
    return coverage.compare_manual_to_weekly(
        read_dataset(spark, data_dir, "raw_interest")
    )


def late_search_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rankings that late-arriving searches would change after 0, 1, 3 or 7 days."""
    return coverage.lateness_impact(read_dataset(spark, data_dir, "search_log"))


def pull_log_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's pulled shares with those computed from the search log."""
    raw_df = read_dataset(spark, data_dir, "raw_interest")
    return coverage.compare_pulls_to_log(
        raw_df, read_dataset(spark, data_dir, "search_log")
    )


def trusted_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank by the latest valid pulls, skipping invalid revisions."""
    return corrections.rank_valid_pulls(read_dataset(spark, data_dir, "raw_interest"))


def merged_spelling_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank by the latest pulls after normalizing each region name to a single spelling."""
    return corrections.rank_merged_spellings(
        read_dataset(spark, data_dir, "raw_interest")
    )
