"""Entry points that run the load and maintenance jobs on the tables in a data directory.

Jobs that write use a :class:`~termtide.sources.sandbox.Sandbox`. If a job needs existing tables,
raw is seeded from ``raw_interest``, staging from ``staged_interest`` and final from
``ranked_interest``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide.functions.dates import DateRange
from termtide.model import FINAL_SCHEMA, RANK_GROUP, SCHEDULE_START, Terms
from termtide.operators.reshape import rename_geoname_to_country
from termtide.plans import csv_loads, maintenance, restatements, runs, steps
from termtide.quality.inspection import inspections_table
from termtide.sources import csv_snapshots, landing
from termtide.sources.sandbox import Sandbox

HISTORY = DateRange(date(2020, 1, 1), date(2023, 5, 31))
RELOADED_DATES = DateRange(date(2023, 1, 1), SCHEDULE_START)
PRIVACY_TERMS = Terms(["vpn", "free vpn", "proxy", "écoute"], demoted="vpn")


def weekly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly load on the pending ``snapshot_rows`` and return the final table."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse()
    sandbox.copy("raw_interest", warehouse.raw)
    sandbox.copy("staged_interest", warehouse.staging)
    runs.run_weekly(warehouse, sandbox.read("snapshot_rows"))
    return warehouse.final.read()


def incremental_weekly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all of raw, then incrementally load only the snapshot dates; return the final table."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse()
    steps.extract_pulls(warehouse, sandbox.read("raw_interest"))
    runs.run_load(warehouse, incremental=True)
    runs.run_weekly(warehouse, sandbox.read("snapshot_rows"), incremental=True)
    return warehouse.final.read()


def stepwise_checked_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspect each layer as it is loaded and return its data quality issues by start date."""
    warehouse = Sandbox(spark, data_dir).loaded_warehouse()
    return inspections_table(spark, runs.run_stepwise(warehouse))


def history_backfill(
    spark: SparkSession, data_dir: str, dates: DateRange = HISTORY
) -> DataFrame:
    """Backfill every full week in ``dates`` from the search log and return the final table."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse()
    runs.run_backfill(warehouse, sandbox.read("search_log"), dates.start, dates.end)
    return warehouse.final.read()


def manual_window_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date ranges in ``run_requests`` from the search log and return the final table."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse()
    runs.run_manual(warehouse, sandbox.read("search_log"), sandbox.read("run_requests"))
    return warehouse.final.read()


def scheduled_request_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each scheduled request's week as of its trigger time and return the final table."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse()
    runs.run_scheduled(
        warehouse, sandbox.read("search_log"), sandbox.read("run_requests")
    )
    return warehouse.final.read()


def add_term_migration(
    spark: SparkSession, data_dir: str, labels: Sequence[str] = ("proxy",)
) -> DataFrame:
    """Add terms to the loaded history and return final, flagging new shares as ``restated``."""
    sandbox = Sandbox(spark, data_dir)
    result = restatements.add_terms(
        sandbox.loaded_warehouse(), sandbox.read("search_log"), labels
    )
    windows = rename_geoname_to_country(result.restated).select(
        *RANK_GROUP, F.lit(True).alias("_pulled")
    )
    is_restated = F.isnotnull("_pulled") & F.col("search_term").isin(
        result.warehouse.terms.labels
    )
    final = result.warehouse.final.read().join(windows, list(RANK_GROUP), "left")
    return final.select(*FINAL_SCHEMA.names, is_restated.alias("restated"))


def custom_terms_run(
    spark: SparkSession, data_dir: str, terms: Terms = PRIVACY_TERMS
) -> DataFrame:
    """Backfill all weeks of the search log for a custom term list and return the final table."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(terms)
    runs.run_backfill(warehouse, sandbox.read("search_log"))
    return warehouse.final.read()


def rebuild_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop staging and final, rebuild both from raw and return the final table."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse_over_raw()
    sandbox.copy("staged_interest", warehouse.staging)
    runs.run_rebuild(warehouse)
    return warehouse.final.read()


def extract_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid ``snapshot_rows`` to raw with their batch date and return the raw table."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse()
    sandbox.copy("raw_interest", warehouse.raw)
    steps.extract_snapshots(warehouse, sandbox.read("snapshot_rows"))
    return warehouse.raw.read_back()


def ingest_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idempotently load ``snapshot_rows`` into raw; return the appended rows, one per new key."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse()
    sandbox.copy("raw_interest", warehouse.raw)
    _, appended = steps.extract_new_snapshots(warehouse, sandbox.read("snapshot_rows"))
    return appended


def prepare_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging from raw and return it, flagging rows in newly written files as ``is_new``."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse_over_raw()
    sandbox.copy("staged_interest", warehouse.staging)
    is_old = warehouse.staging.written_by(warehouse.staging.writes())
    steps.load_staging(warehouse)
    # Filtering on file names prunes each scan, so every file is read only once.
    old, new = (
        warehouse.staging.read().filter(predicate) for predicate in (is_old, ~is_old)
    )
    return old.withColumn("is_new", F.lit(False)).union(
        new.withColumn("is_new", F.lit(True))
    )


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``snapshot_files`` to a landing folder, load the valid records and return raw."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse()
    folder = sandbox.folder("landing")
    landing.land_files(sandbox.read("snapshot_files"), folder)
    csv_loads.extract_folder(warehouse, folder)
    return warehouse.raw.read_back()


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the files and lines in ``snapshot_files`` and return the quarantine table."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse()
    lines = landing.split_lines(sandbox.read("snapshot_files"))
    csv_loads.quarantine_lines(warehouse, csv_snapshots.parse_lines(lines))
    return warehouse.quarantine.read()


def compact_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw and return the retained rows with the number of rows removed per key."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse()
    sandbox.copy("raw_interest", warehouse.raw)
    return maintenance.compact_raw(warehouse)


def repair_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staging and return its rows with each key's original count and conflict flag."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse()
    sandbox.copy("staged_interest", warehouse.staging)
    return maintenance.repair_staging(warehouse)


def upsert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest pulls into staging and return the reranked rows with their merge action."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse_over_raw()
    sandbox.copy("staged_interest", warehouse.staging)
    return maintenance.merge_revisions(warehouse)


def reload_date_range(
    spark: SparkSession, data_dir: str, dates: DateRange = RELOADED_DATES
) -> DataFrame:
    """Reload a range of start dates from raw into staging and return the staging table."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse_over_raw()
    sandbox.copy("staged_interest", warehouse.staging)
    maintenance.reload_staging(warehouse, dates)
    return warehouse.staging.read_back()


def replay_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final as if a load had run after every pull date, with each row's load date."""
    return maintenance.replay_final(Sandbox(spark, data_dir).warehouse_over_raw())


def rank_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the history table: every share and rank version with its validity period."""
    warehouse = Sandbox(spark, data_dir).warehouse_over_raw()
    maintenance.write_history(warehouse)
    return warehouse.history.read_back()
