"""Streaming search aggregations: an upserted weekly ranking and append-only weekly snapshots."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide.functions.dates import week_start
from termtide.model import (
    BIGINT,
    DATE,
    DEFAULT_TERMS,
    FINAL_SCHEMA,
    RANK_GROUP,
    RAW_KEY,
    STRING,
    Terms,
    build_schema,
    snapshot_schema,
)
from termtide.operators.keys import find_new_rows
from termtide.operators.reshape import rename_geoname_to_country
from termtide.operators.searches import (
    count_terms,
    filter_valid_searches,
    deduplicate_searches,
    rank_counts,
    tag_searches,
    term_counts,
    to_shares,
)
from termtide.sources.datasets import SCHEMAS
from termtide.sources.tables import Table
from termtide.streaming.files import process_available_batches
from termtide.workspace import cleaning_up, materialize

_RANKING_SCHEMA = build_schema(FINAL_SCHEMA, searches=BIGINT)
_TAGGED_SCHEMA = build_schema(
    search_id=BIGINT, geoname=STRING, term_position=BIGINT, start_date=DATE
)
_LATE_SCHEMA = build_schema(SCHEMAS["search_log"], received_month=DATE)
_CLOCK_SCHEMA = build_schema(batch_id=BIGINT, today=DATE)


def maintain_weekly_ranking(
    log: DataFrame, table_name: str, checkpoint: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Upsert weekly search counts, shares and ranks per region, and return the resulting table.

    Arbitrarily late searches still count, so a watermark could never evict state. Searches are
    stored in ``<table>_seen`` instead, partitioned by week. Each micro-batch reads only the
    affected weeks and recomputes the counts for its regions, which makes replays idempotent.
    """
    table = Table(log.sparkSession, table_name, _RANKING_SCHEMA)
    rank_fn = partial(rank_counts, keep=RANK_GROUP, terms=terms)
    group_cols = ["geoname", "start_date"]

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ranking_table = table.in_session(batch_df.sparkSession)
        seen_table = ranking_table.sibling(
            "seen", _TAGGED_SCHEMA, "start_date"
        ).ensure()
        tagged_df = tag_searches(
            filter_valid_searches(batch_df), terms, listed_only=True
        )
        with cleaning_up():
            incoming_df = materialize(
                deduplicate_searches(tagged_df, *group_cols, "term_position")
            )
            weeks = seen_table.partitions_of(incoming_df)
            seen_table.append_absent(
                incoming_df, ["search_id"], seen_table.in_partitions(weeks)
            )
            counts_df = (
                seen_table.read(weeks).groupBy(*group_cols).agg(*term_counts(terms))
            )
            affected_df = counts_df.join(
                incoming_df.select(*group_cols).distinct(), group_cols, "left_semi"
            )
            updates_df = rename_geoname_to_country(affected_df).withColumn(
                "end_date", F.date_add("start_date", 7)
            )
            ranking_table.upsert(updates_df, RANK_GROUP, rank_fn)

    table.ensure()
    process_available_batches(log, apply_batch, checkpoint)
    return table.read_back()


def publish_closed_weeks(
    log: DataFrame, table_name: str, checkpoint: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Run a :class:`WeekPublisher` with the default grace period and return all published rows."""
    return WeekPublisher(table_name, terms).run(log, checkpoint)


@dataclass(frozen=True)
class WeekPublisher:
    """Publishes each weekly snapshot once, from a search stream ordered by ingestion time.

    A week closes ``grace_days`` after its end, once any record is received on or after that date.
    A watermark cannot express this, because weeks use event time (device clock) while lateness uses
    ingestion time (collector clock). State is stored in sibling tables instead:

    * ``<table>_open``: buffered searches for weeks that are still open.
    * ``<table>_late``: deduplicated searches that arrived after their week closed.
    * ``<table>_clock``: the high-water mark of the received date after each batch.
    """

    table_name: str
    terms: Terms = DEFAULT_TERMS
    grace_days: int = 2

    def run(self, log: DataFrame, checkpoint: str) -> DataFrame:
        """Process all available micro-batches and return all published rows."""
        spark = log.sparkSession
        process_available_batches(log, self.apply_batch, checkpoint)
        self.late(spark)
        return self._table(spark).read_back()

    def published(self, spark: SparkSession) -> Table:
        return self._table(spark).ensure()

    def late(self, spark: SparkSession) -> Table:
        return (
            self._table(spark).sibling("late", _LATE_SCHEMA, "received_month").ensure()
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Retrying after a failure at any point is idempotent."""
        spark = batch_df.sparkSession
        received_date = F.to_date("received_at")
        min_received, max_received = batch_df.agg(
            F.min(received_date), F.max(received_date)
        ).first()
        if max_received is None:
            return
        clock_table = self._table(spark).sibling("clock", _CLOCK_SCHEMA).ensure()
        prev_as_of_date = (
            clock_table.read()
            .filter(F.col("batch_id") < batch_id)
            .agg(F.max("today"))
            .first()[0]
        )
        as_of_date = max(max_received, prev_as_of_date or max_received)

        # An out-of-order row is also late if an earlier batch has already closed its week.
        close_date = F.date_add(week_start("searched_at"), 7 + self.grace_days)
        is_late = F.greatest(received_date, F.lit(prev_as_of_date)) >= close_date
        valid_df = filter_valid_searches(batch_df)
        self._set_aside(valid_df.filter(is_late), min_received)
        self._publish(
            valid_df.filter(~is_late), prev_as_of_date or min_received, as_of_date
        )
        clock_table.append(
            spark.sql("SELECT ? AS batch_id, ? AS today", [batch_id, as_of_date])
        )

    def _set_aside(self, late_df: DataFrame, min_received: date) -> None:
        late_table = self.late(late_df.sparkSession)
        existing_df = late_table.read().filter(
            F.col("received_month") >= min_received.replace(day=1)
        )
        new_df = find_new_rows(late_df.distinct(), existing_df, ["search_id"])
        late_table.append(
            new_df.withColumn("received_month", F.trunc("received_at", "month"))
        )

    def _publish(
        self, on_time_df: DataFrame, since_date: date, as_of_date: date
    ) -> None:
        """Publish weeks that closed in ``(since_date, as_of_date]`` and buffer the open ones."""
        spark = on_time_df.sparkSession
        published_table = self.published(spark)
        open_table = (
            self._table(spark).sibling("open", _TAGGED_SCHEMA, "start_date").ensure()
        )
        open_duration = timedelta(days=7 + self.grace_days)
        is_closed = F.col("start_date") <= as_of_date - open_duration
        closed_weeks = [
            week
            for week in open_table.partitions()
            if week <= as_of_date - open_duration
        ]

        incoming_df = tag_searches(on_time_df, self.terms).select(*_TAGGED_SCHEMA.names)
        closed_df = incoming_df.filter(is_closed).union(open_table.read(closed_weeks))
        counts_df = count_terms(closed_df, ["geoname", "start_date"], self.terms)
        snapshot_df = to_shares(counts_df, self.terms).withColumn(
            "end_date", F.date_add("start_date", 7)
        )
        # These weeks can only have been published by a previous attempt at this batch.
        existing_df = published_table.read().filter(
            F.col("start_date") > since_date - open_duration
        )
        published_table.append(find_new_rows(snapshot_df, existing_df, RAW_KEY))

        open_table.append(incoming_df.filter(~is_closed))
        open_table.drop_partitions(closed_weeks)

    def _table(self, spark: SparkSession) -> Table:
        return Table(spark, self.table_name, snapshot_schema(self.terms))
