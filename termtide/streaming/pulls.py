"""Streaming jobs over raw pulls: the latest ranking and lead-change alerts.

The state holds the latest pull per key. It is a max aggregate, so arrival order and duplicates do
not matter, and a late-arriving older pull never replaces a newer one. The number of state
partitions is sized from ``expected_pulls``, such as the backlog when the query first starts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtide.functions.dates import is_calendar_week
from termtide.functions.shares import rank_in_row
from termtide.model import (
    BIGINT,
    DATE,
    DEFAULT_TERMS,
    FINAL_SCHEMA,
    RANK_GROUP,
    SERIES_KEY,
    STRING,
    Terms,
    build_schema,
)
from termtide.operators.pulls import get_latest_pulls, pull_version
from termtide.operators.ranking import rank_pulls
from termtide.operators.reshape import rename_geoname_to_country, explode_variants
from termtide.sources.tables import Table
from termtide.streaming.files import upsert_stream

_RANKING_SCHEMA = build_schema(FINAL_SCHEMA, batch_date=DATE)


def maintain_latest_ranking(
    pulls: DataFrame,
    table_name: str,
    checkpoint: str,
    terms: Terms = DEFAULT_TERMS,
    expected_pulls: int = 0,
) -> DataFrame:
    """Upsert and return the ranking of the latest pulls. A window's rows are updated together."""
    table = Table(pulls.sparkSession, table_name, _RANKING_SCHEMA)
    latest_df = rename_geoname_to_country(get_latest_pulls(pulls, terms))
    rank_batch = partial(rank_pulls, terms=terms, keep=["batch_date"])
    return upsert_stream(
        latest_df, table, RANK_GROUP, checkpoint, rank_batch, expected_pulls
    )


def maintain_lead_alerts(
    pulls: DataFrame,
    table_name: str,
    checkpoint: str,
    terms: Terms = DEFAULT_TERMS,
    expected_pulls: int = 0,
) -> DataFrame:
    """Maintain a table of the weeks in which the demoted term gained or lost first place.

    Each pull updates the state for both its own week and the next. A change to either pull in a
    pair re-evaluates that week, which inserts, updates or deletes its alert.
    """
    version = pull_version(terms)
    null_col = F.lit(None)
    variants = [
        {"start_date": "start_date", "_own": version, "_before": null_col},
        {"start_date": "end_date", "_own": null_col, "_before": version},
    ]
    week_pairs_df = (
        explode_variants(
            rename_geoname_to_country(pulls.filter(is_calendar_week())),
            ["country"],
            variants,
        )
        .groupBy(*SERIES_KEY)
        .agg(F.max("_own").alias("_own"), F.max("_before").alias("_before"))
        .filter("_own IS NOT NULL AND _before IS NOT NULL")
    )
    rank_col = f"{terms.demoted.column}_rank"
    candidates_df = week_pairs_df.select(
        *SERIES_KEY,
        rank_in_row(terms.demoted, terms, "_before").alias("previous_rank"),
        rank_in_row(terms.demoted, terms, "_own").alias(rank_col),
    ).withColumn("alert", F.expr(f"IF({rank_col} = 1, 'took_lead', 'lost_lead')"))

    schema = build_schema(
        country=STRING,
        start_date=DATE,
        alert=STRING,
        previous_rank=BIGINT,
        **{rank_col: BIGINT},
    )
    lead_changed = f"(previous_rank = 1) != ({rank_col} = 1)"
    table = Table(pulls.sparkSession, table_name, schema)
    expected_keys = len(variants) * expected_pulls
    return upsert_stream(
        candidates_df,
        table,
        SERIES_KEY,
        checkpoint,
        lambda df: df.filter(lead_changed),
        expected_keys,
    )
