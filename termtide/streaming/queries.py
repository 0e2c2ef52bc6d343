"""Run the streaming jobs on the datasets in a data directory until all input is processed.

All files exist at startup and are ingested together, so their order does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termtide.sources.sandbox import Sandbox
from termtide.streaming import pulls, searches, snapshots
from termtide.streaming.files import stream_dataset


def stream_ingest_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest available snapshot rows into raw, promote them once, and return the final table."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse()
    df = stream_dataset(spark, data_dir, "snapshot_rows")
    snapshots.run_available(warehouse, df, sandbox.folder("checkpoint"))
    return warehouse.final.read()


def stream_pull_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored report of duplicate, total and zero checks for each pull."""
    sandbox = Sandbox(spark, data_dir)
    df = stream_dataset(spark, data_dir, "snapshot_rows")
    return snapshots.monitor_pulls(
        df, sandbox.table_name("pulls"), sandbox.folder("checkpoint")
    )


def stream_latest_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ranking based on the latest pull for each key."""
    sandbox = Sandbox(spark, data_dir)
    raw_df = stream_dataset(spark, data_dir, "raw_interest")
    table_name = sandbox.table_name("ranking")
    checkpoint = sandbox.folder("checkpoint")
    num_pulls = sandbox.read("raw_interest").count()
    return pulls.maintain_latest_ranking(
        raw_df, table_name, checkpoint, expected_pulls=num_pulls
    )


def stream_vpn_rank_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts for vpn gaining or losing first place that remain after all revisions."""
    sandbox = Sandbox(spark, data_dir)
    raw_df = stream_dataset(spark, data_dir, "raw_interest")
    table_name = sandbox.table_name("alerts")
    checkpoint = sandbox.folder("checkpoint")
    num_pulls = sandbox.read("raw_interest").count()
    return pulls.maintain_lead_alerts(
        raw_df, table_name, checkpoint, expected_pulls=num_pulls
    )


def stream_weekly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored weekly shares and ranks, including all late-arriving searches."""
    sandbox = Sandbox(spark, data_dir)
    search_log_df = stream_dataset(spark, data_dir, "search_log")
    table_name = sandbox.table_name("ranking")
    checkpoint = sandbox.folder("checkpoint")
    return searches.maintain_weekly_ranking(search_log_df, table_name, checkpoint)


def stream_closed_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots published two days after each week ends, excluding late searches."""
    sandbox = Sandbox(spark, data_dir)
    search_log_df = stream_dataset(spark, data_dir, "search_log")
    table_name = sandbox.table_name("weeks")
    checkpoint = sandbox.folder("checkpoint")
    return searches.publish_closed_weeks(search_log_df, table_name, checkpoint)
