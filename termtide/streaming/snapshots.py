"""Streaming ingestion of snapshot rows, with data quality checks for each pull."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtide.functions.shares import all_zero, share_total
from termtide.model import BIGINT, BOOLEAN, DEFAULT_TERMS, STRING, Terms, build_schema
from termtide.plans.runs import RunReport, run_load
from termtide.plans.steps import ExtractResult, log_extract
from termtide.sources.snapshots import get_accepted_rows, get_rejected_rows
from termtide.sources.tables import Table
from termtide.sources.warehouse import Warehouse
from termtide.streaming.files import process_available_batches, stream_id
from termtide.workspace import cleaning_up, materialize

_VIOLATION_COLUMNS = (
    "unnamed_rows",
    "duplicate_rows",
    "all_zero_rows",
    "bad_total_rows",
)
_REPORT_SCHEMA = build_schema(
    pull_id=BIGINT,
    row_count=BIGINT,
    **dict.fromkeys(_VIOLATION_COLUMNS, BIGINT),
    passed=BOOLEAN,
    pull_block=BIGINT,
)
_REGION_COUNTS_SCHEMA = build_schema(
    pull_id=BIGINT,
    geoname=STRING,
    **dict.fromkeys(("row_count", "all_zero_rows", "bad_total_rows"), BIGINT),
    stream_id=STRING,
    batch_id=BIGINT,
    pull_block=BIGINT,
)

# The report is partitioned by blocks of consecutive pull IDs, so a batch of recent pulls does not
# rewrite other partitions. Block numbers wrap around to cap the partition count for sparse IDs.
_PULLS_PER_BLOCK = 1_024
_BLOCKS = 1_024


def run_available(
    warehouse: Warehouse, stream_df: DataFrame, checkpoint: str, **options
) -> RunReport:
    """Run the recurring load from a stream: ingest new rows into raw, then promote and validate.

    Promotion runs only after the stream completes successfully. Staging is first-write-wins, so
    promoting earlier would make the result depend on micro-batch boundaries. ``options`` are
    passed to :func:`~termtide.plans.runs.run_load`.
    """
    extract_result = stream_into_raw(warehouse, stream_df, checkpoint)
    return run_load(warehouse, lambda: extract_result, **options)


def stream_into_raw(
    warehouse: Warehouse, stream_df: DataFrame, checkpoint: str
) -> ExtractResult:
    """Append each new snapshot row exactly once to either the raw or the rejected table.

    Spark's built-in file sink would hide rows from other writers. Avoiding it keeps raw a regular
    table that batch loads and compaction can modify between streaming runs.
    """
    terms = warehouse.terms
    appended_counts = []
    rejected_counts = []

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append(table: Table, rows: DataFrame, name: str) -> int:
            append_state_dir = f"{checkpoint}/appends/{batch_id}-{name}"
            return (
                table.in_session(batch_df.sparkSession)
                .ensure()
                .append_once(rows, append_state_dir)
            )

        appended_counts.append(
            append(warehouse.raw, get_accepted_rows(batch_df, terms), "accepted")
        )
        rejected_counts.append(
            append(warehouse.rejected, get_rejected_rows(batch_df, terms), "rejected")
        )

    process_available_batches(stream_df, apply_batch, checkpoint)
    warehouse.rejected.ensure()
    return log_extract(
        warehouse, ExtractResult(sum(appended_counts), sum(rejected_counts))
    )


def pull_report(rows: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Count null-region, duplicate, all-zero and invalid-total rows for each pull in a batch."""
    return _build_report(_count_by_region(rows, terms))


def monitor_pulls(
    rows: DataFrame, table_name: str, checkpoint: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Incrementally maintain a :func:`pull_report` table from a stream and return its contents.

    Arbitrarily late rows still count, so a watermark could never evict state. Instead, each batch
    appends its counts per pull and region to ``<table>_seen`` once, then recomputes the report for
    its pulls from the affected partitions. Counts written under other checkpoints are ignored.
    """
    table = Table(
        rows.sparkSession, table_name, _REPORT_SCHEMA, partition_by="pull_block"
    )
    pull_block = F.expr(f"pmod(pull_id div {_PULLS_PER_BLOCK}, {_BLOCKS})")

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        report_table = table.in_session(spark)
        current_stream_id = stream_id(spark, checkpoint)
        seen_table = report_table.sibling(
            "seen", _REGION_COUNTS_SCHEMA, "pull_block"
        ).ensure()
        metadata_cols = {
            "stream_id": F.lit(current_stream_id),
            "batch_id": F.lit(batch_id),
            "pull_block": pull_block,
        }
        with cleaning_up():
            counts_df = materialize(
                _count_by_region(batch_df, terms).withColumns(metadata_cols)
            )
            partitions = seen_table.partitions_of(counts_df)
            is_same_stream = F.col("stream_id") == current_stream_id
            is_same_batch = F.col("batch_id") == batch_id
            seen_table.append_unseen(
                counts_df,
                seen_table.in_partitions(partitions) & is_same_stream & is_same_batch,
            )
            report_df = _build_report(
                seen_table.read(partitions).filter(is_same_stream)
            )
            affected_df = report_df.join(
                counts_df.select("pull_id").distinct(), "pull_id", "left_semi"
            )
            report_table.upsert(
                affected_df.withColumn("pull_block", pull_block), ["pull_id"]
            )

    table.ensure()
    process_available_batches(rows, apply_batch, checkpoint)
    return table.read_back().drop("pull_block")


def _count_by_region(rows: DataFrame, terms: Terms) -> DataFrame:
    is_all_zero = all_zero(terms)
    return rows.groupBy("pull_id", "geoname").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_all_zero).alias("all_zero_rows"),
        F.count_if(~is_all_zero & (share_total(terms) != 100)).alias("bad_total_rows"),
    )


def _build_report(counts_df: DataFrame) -> DataFrame:
    """Aggregate region counts by pull. The input may have multiple rows per pull and region."""
    null_region_count = F.sum(
        F.when(F.isnull("geoname"), F.col("row_count")).otherwise(0)
    )
    totals_df = counts_df.groupBy("pull_id").agg(
        F.sum("row_count").alias("row_count"),
        null_region_count.alias("unnamed_rows"),
        (F.sum("row_count") - null_region_count - F.count_distinct("geoname")).alias(
            "duplicate_rows"
        ),
        F.sum("all_zero_rows").alias("all_zero_rows"),
        F.sum("bad_total_rows").alias("bad_total_rows"),
    )
    return totals_df.withColumn("passed", F.greatest(*_VIOLATION_COLUMNS) == 0)
