"""Coverage checks for weekly pulls: completeness, timeliness and consistency with other sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtide.functions.dates import is_calendar_week, sundays_between, week_start
from termtide.functions.shares import (
    has_valid_shares,
    leader,
    row_total,
    has_same_ranking,
)
from termtide.model import (
    DEFAULT_TERMS,
    RANK_GROUP,
    SERIES_KEY,
    STAGING_SCHEMA,
    Term,
    Terms,
)
from termtide.operators.pulls import get_latest_pulls, weekly_series
from termtide.operators.reshape import (
    Fields,
    aggregate_per_term,
    rename_geoname_to_country,
    explode_variants,
    record,
)
from termtide.operators.searches import (
    filter_valid_searches,
    deduplicate_searches,
    tag_searches,
    to_shares,
    weekly_counts,
)

WAIT_DAYS = (0, 1, 3, 7)


def find_week_gaps(raw_df: DataFrame) -> DataFrame:
    """Return each region's ranges of missing weeks, from its first week to the table's last."""
    weekly_df = raw_df.filter(is_calendar_week())
    max_end_date = weekly_df.agg(F.max("end_date")).scalar()
    region_window = Window.partitionBy("geoname").orderBy("start_date")
    region_weeks_df = weekly_df.select("geoname", "start_date").distinct()
    gaps_df = region_weeks_df.withColumn(
        "_next", F.lead("start_date").over(region_window)
    ).select(
        "geoname",
        F.date_add("start_date", 7).alias("gap_start"),
        F.coalesce("_next", max_end_date).alias("gap_end"),
    )
    missing_weeks = F.expr("datediff(gap_end, gap_start) div 7")
    return gaps_df.withColumn("missing_weeks", missing_weeks).filter(
        "missing_weeks > 0"
    )


def week_completeness(raw_df: DataFrame) -> DataFrame:
    """Return region counts and pull lag for every calendar week from the first to the last pulled.

    Regions are ``added`` or ``dropped`` relative to the previous week, and ``premature`` if they
    were only pulled before the week had ended.
    """
    weekly_df = raw_df.filter(is_calendar_week()).withColumn(
        "_lag", F.datediff("batch_date", "end_date")
    )
    pull_stats_df = weekly_df.groupBy("geoname", "start_date").agg(
        F.count("*").alias("_rows"),
        F.min("_lag").alias("_first"),
        F.max("_lag").alias("_last"),
    )
    prev_start = F.lag("start_date").over(
        Window.partitionBy("geoname").orderBy("start_date")
    )
    pull_stats_df = pull_stats_df.withColumn(
        "_stayed", F.datediff("start_date", prev_start) == 7
    )
    totals_df = pull_stats_df.groupBy("start_date").agg(
        F.sum("_rows").alias("row_count"),
        F.count("*").alias("regions"),
        F.count_if("_stayed").alias("_stayed"),
        F.count_if(F.col("_last") < 0).alias("premature_regions"),
        F.min("_first").cast("long").alias("first_pull_lag"),
    )

    bounds_df = weekly_df.agg(
        F.min("start_date").alias("_from"), F.max("start_date").alias("_to")
    )
    calendar_df = bounds_df.select(
        "_from", F.explode(sundays_between("_from", "_to")).alias("start_date")
    )
    count_cols = ["row_count", "regions", "_stayed", "premature_regions"]
    filled_df = calendar_df.join(totals_df, "start_date", "left").fillna(0, count_cols)
    # This window puts the whole calendar in one partition, but that is only one row per week.
    prev_regions = F.lag("regions", 1, 0).over(
        Window.partitionBy("_from").orderBy("start_date")
    )
    return filled_df.select(
        "start_date",
        "row_count",
        "regions",
        (F.col("regions") - F.col("_stayed")).alias("added_regions"),
        (prev_regions - F.col("_stayed")).alias("dropped_regions"),
        "premature_regions",
        "first_pull_lag",
    )


def compare_manual_to_weekly(
    raw_df: DataFrame, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Compare each manual window's shares with the day-weighted mean of the weeks it overlaps.

    Each manual window is exploded into weeks, clipped to the overall date range of the weekly
    pulls. This turns the range join into an equi-join on country and week.
    """
    manual_df = get_latest_pulls(
        raw_df.filter(~is_calendar_week()).filter("start_date < end_date"), terms
    )
    week_bounds = (
        raw_df.filter(is_calendar_week())
        .agg(F.array(F.min("start_date"), F.max("start_date")))
        .scalar()
    )
    ranges_df = rename_geoname_to_country(manual_df).withColumns(
        {
            "_from": F.greatest(week_start("start_date"), week_bounds[0]),
            "_to": F.least(week_start(F.date_sub("end_date", 1)), week_bounds[1]),
        }
    )
    exploded_df = ranges_df.withColumn(
        "_week", F.explode_outer(sundays_between("_from", "_to"))
    )
    overlap_days = F.datediff(
        F.least("end_date", F.date_add("_week", 7)), F.greatest("start_date", "_week")
    )
    weekly_df = weekly_series(raw_df, terms).select(
        "country",
        F.col("start_date").alias("_week"),
        F.struct(*terms.columns).alias("_weekly"),
    )
    joined_df = exploded_df.withColumn("_days", overlap_days).join(
        weekly_df, ["country", "_week"], "left"
    )

    def estimate_share(term: Term) -> Fields:
        share_col = f"_weekly.`{term.column}`"
        days = F.expr(f"sum(IF({share_col} IS NULL, 0, _days))")
        return {
            "search_term_interest": F.max(term.column),
            "covered_days": days,
            "weekly_estimate": F.try_divide(
                F.expr(f"sum(double({share_col}) * _days)"), days
            ),
        }

    comparison_df = aggregate_per_term(joined_df, RANK_GROUP, terms, estimate_share)
    return comparison_df.select(
        *STAGING_SCHEMA.names, "covered_days", "weekly_estimate"
    )


def lateness_impact(
    log_df: DataFrame,
    terms: Terms = DEFAULT_TERMS,
    wait_days: Sequence[int] = WAIT_DAYS,
) -> DataFrame:
    """Count late-arriving searches and the regions they would re-rank, per week and wait period.

    All wait periods are evaluated in a single pass over the log.
    """
    tagged_df = tag_searches(filter_valid_searches(log_df), terms, listed_only=True)
    days_late = F.datediff(F.to_date("received_at"), "start_date") - 7
    searches_df = deduplicate_searches(
        tagged_df, "geoname", "start_date", "term_position", days_late.alias("_late")
    )

    def count_by_term(condition: str) -> Column:
        return record(
            {
                term.column: F.expr(
                    f"count_if(term_position = {position} AND {condition})"
                )
                for position, term in enumerate(terms, start=1)
            }
        )

    cutoffs = sorted(set(wait_days))
    on_time_counts = F.array(
        *[count_by_term(f"_late < {cutoff:d}") for cutoff in cutoffs]
    )
    region_counts_df = searches_df.groupBy("geoname", "start_date").agg(
        count_by_term("true").alias("_all"), on_time_counts.alias("_by_wait")
    )
    variants = [
        {"wait_days": F.lit(cutoff).cast("long"), "_on_time": F.get("_by_wait", index)}
        for index, cutoff in enumerate(cutoffs)
    ]
    total = row_total(terms, "_all")
    on_time_total = row_total(terms, "_on_time")
    return (
        explode_variants(region_counts_df, ["start_date", "_all"], variants)
        .groupBy("start_date", "wait_days")
        .agg(
            F.sum(total).alias("searches"),
            F.sum(total - on_time_total).alias("late_searches"),
            F.count("*").alias("regions"),
            F.count_if(~has_same_ranking(terms, "_all", "_on_time")).alias(
                "reordered_regions"
            ),
        )
    )


def compare_pulls_to_log(
    raw_df: DataFrame,
    log_df: DataFrame,
    terms: Terms = DEFAULT_TERMS,
    min_volume: int = 3,
) -> DataFrame:
    """Compare each country's valid weekly pulls with the shares computed from its logged searches.

    Backfills use the log and regular runs use pulls, so a discrepancy between the two appears as a
    spurious level shift in the history. Weeks with fewer than ``min_volume`` searches are excluded.
    ``mean_gap`` is the mean absolute difference in points per term, weighted by search volume.
    """
    shares = F.struct(*terms.columns)
    pulls_df = weekly_series(raw_df, terms).filter(has_valid_shares(terms))
    pulls_df = pulls_df.select(
        *SERIES_KEY, shares.alias("_pulled"), leader(terms).alias("_leader")
    )
    log_shares_df = rename_geoname_to_country(
        to_shares(weekly_counts(log_df, terms, listed_only=True), terms)
    )
    log_shares_df = log_shares_df.filter(F.col("volume") >= min_volume).withColumn(
        "_counted", shares
    )

    abs_diff_sql = " + ".join(
        f"abs(_pulled.`{column}` - `{column}`)" for column in terms.columns
    )
    return (
        pulls_df.join(log_shares_df, list(SERIES_KEY))
        .groupBy("country")
        .agg(
            F.count("*").alias("weeks"),
            F.sum("volume").alias("searches"),
            F.expr(
                f"sum(({abs_diff_sql}) * volume) / sum(volume) / {len(terms)} AS mean_gap"
            ),
            F.count_if(F.col("_leader") == leader(terms)).alias("same_leader_weeks"),
            F.count_if(has_same_ranking(terms, "_pulled", "_counted")).alias(
                "same_order_weeks"
            ),
        )
    )
