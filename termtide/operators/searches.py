"""Aggregate the search log into term counts and shares per region and window.

The log has at-least-once delivery, so searches are deduplicated before counting. That shuffle is
keyed by ``search_id``, which avoids skew from high-volume regions, and carries the term's position
instead of the search text. The subsequent counts are pre-aggregated on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtide.functions.dates import month_number, week_start
from termtide.functions.shares import rank_in_row, row_total, rounded_percent
from termtide.functions.text import term_label_at, term_position
from termtide.model import DEFAULT_TERMS, RAW_KEY, WINDOW, Terms
from termtide.operators.keys import deduplicate_by_key
from termtide.operators.reshape import explode_per_term

# Number of salt buckets per join key when joining on a month or week.
_NUM_SALT_BUCKETS = 64


def filter_valid_searches(search_log: DataFrame) -> DataFrame:
    """Keep the log records that have both a region and a timestamp."""
    return search_log.filter("geoname IS NOT NULL AND searched_at IS NOT NULL")


def tag_searches(
    search_log: DataFrame, terms: Terms = DEFAULT_TERMS, *, listed_only: bool = False
) -> DataFrame:
    """Add each search's week (``start_date``) and ``term_position`` (0 for unlisted terms)."""
    tagged = search_log.withColumns(
        {
            "start_date": week_start("searched_at"),
            "term_position": term_position("query_text", terms),
        }
    )
    return tagged.filter("term_position > 0") if listed_only else tagged


def deduplicate_searches(searches: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate by ``search_id``, keeping ``columns``, which must be equal across duplicates."""
    return deduplicate_by_key(searches.select("search_id", *columns), ["search_id"])


def weekly_searches(search_log: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Return valid, deduplicated searches with their week and ``search_term`` (null if unlisted)."""
    tagged = tag_searches(filter_valid_searches(search_log), terms)
    return deduplicate_searches(
        tagged, "geoname", "term_position", "start_date"
    ).select(
        "search_id",
        "geoname",
        term_label_at("term_position", terms).alias("search_term"),
        "start_date",
        F.date_add("start_date", 7).alias("end_date"),
    )


def term_counts(terms: Terms) -> list[Column]:
    """Build aggregates that count tagged searches, one column per term."""
    return [
        F.expr(f"count_if(term_position = {position}) AS `{term.column}`")
        for position, term in enumerate(terms, start=1)
    ]


def count_terms(df: DataFrame, group_cols: Sequence[str], terms: Terms) -> DataFrame:
    """Count distinct tagged searches per group, one column per term."""
    return (
        deduplicate_searches(df, *group_cols, "term_position")
        .groupBy(*group_cols)
        .agg(*term_counts(terms))
    )


def weekly_counts(
    search_log: DataFrame, terms: Terms = DEFAULT_TERMS, *, listed_only: bool = False
) -> DataFrame:
    """Count searches for each term per ``geoname`` and week.

    A region and week with only unlisted terms gets zero counts, or is omitted if ``listed_only``.
    """
    tagged = tag_searches(
        filter_valid_searches(search_log), terms, listed_only=listed_only
    )
    counts = count_terms(tagged, ["geoname", "start_date"], terms)
    return counts.withColumn("end_date", F.date_add("start_date", 7))


def window_counts(
    search_log: DataFrame,
    windows: DataFrame,
    terms: Terms = DEFAULT_TERMS,
    *,
    listed_only: bool = False,
) -> DataFrame:
    """Count searches for each term per ``geoname`` and distinct window.

    Windows may overlap and have any length. If ``windows`` has a ``geoname`` column, each window
    applies only to that region. The log is aggregated to daily counts once, regardless of the
    number of windows. These are equi-joined to the windows on month, so each day is compared only
    with the windows that overlap its month.
    """
    tagged = tag_searches(
        filter_valid_searches(search_log), terms, listed_only=listed_only
    )
    dated = tagged.withColumn("_day", F.to_date("searched_at"))
    daily_counts = count_terms(dated, ["geoname", "_day"], terms)
    daily_counts = daily_counts.withColumn("_month", month_number("_day"))

    has_region = "geoname" in windows.columns
    months = F.sequence(
        month_number("start_date"), month_number(F.date_sub("end_date", 1))
    )
    date_ranges = windows.select(*(RAW_KEY if has_region else WINDOW)).filter(
        "start_date < end_date"
    )
    date_ranges = date_ranges.distinct().withColumn("_month", F.explode(months))
    if has_region:
        candidates = daily_counts.join(date_ranges, ["geoname", "_month"])
    else:
        candidates = _salted_join(
            daily_counts, date_ranges, "_month", salt_by="geoname"
        )
    in_window = candidates.filter("start_date <= _day AND _day < end_date")
    return in_window.groupBy(*RAW_KEY).agg(
        *[F.sum(column).alias(column) for column in terms.columns]
    )


def counts_as_of_trigger(
    search_log: DataFrame, runs: DataFrame, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return term counts per run and ``geoname`` for searches received by the run's trigger time.

    ``runs`` must have ``run_id``, ``triggered_at`` and the ``start_date`` of the run's week.
    """
    tagged = tag_searches(filter_valid_searches(search_log), terms)
    searches = deduplicate_searches(
        tagged, "geoname", "start_date", "term_position", "received_at"
    )
    joined = _salted_join(searches, runs, "start_date", salt_by="search_id")
    received = joined.filter("received_at <= triggered_at")
    grouped = received.groupBy("run_id", "triggered_at", "geoname", "start_date")
    return grouped.agg(*term_counts(terms)).withColumn(
        "end_date", F.date_add("start_date", 7)
    )


def to_shares(
    counts: DataFrame, terms: Terms = DEFAULT_TERMS, min_volume: int = 0
) -> DataFrame:
    """Convert term counts to integer percentages of their total, which is added as ``volume``.

    All shares are 0 for rows with fewer than ``min_volume`` searches.
    """
    shares = {
        term.column: rounded_percent(term, "volume", min_volume) for term in terms
    }
    return counts.withColumn("volume", row_total(terms)).withColumns(shares)


def rank_counts(
    counts: DataFrame, keep: Sequence[str], terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Unpivot term counts to one row per term with its count (``searches``), share and rank."""
    return explode_per_term(
        to_shares(counts.withColumn("_counts", F.struct(*terms.columns)), terms),
        keep,
        terms,
        lambda term: {
            "searches": f"_counts.{term.column}",
            "search_term_interest": term.column,
            "rank": rank_in_row(term, terms),
        },
    )


def interest_by_region(
    search_log: DataFrame, terms: Terms = DEFAULT_TERMS, min_volume: int = 0
) -> DataFrame:
    """Compute weekly snapshots with ``volume``, one row per region and week that has searches."""
    shares = to_shares(weekly_counts(search_log, terms), terms, min_volume)
    return shares.select("geoname", *terms.columns, *WINDOW, "volume")


def _salted_join(
    large_df: DataFrame, small_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Join on a calendar period, salting the key to spread each period across tasks."""
    salted = large_df.withColumn(
        "_salt", F.pmod(F.hash(salt_by), F.lit(_NUM_SALT_BUCKETS))
    )
    replicated = small_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated, [join_key, "_salt"]).drop("_salt")
