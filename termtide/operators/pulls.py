"""Deduplicate the raw table to one pull per region and window.

Taking the maximum of a struct selects a whole row, so shares from different pulls are never mixed.
As an aggregate, it reduces hot keys on the map side and also works on a stream. Ties between
same-day pulls are broken by their shares, in term order with nulls lowest, which makes the result
independent of row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtide.functions.dates import is_calendar_week, is_seven_day_window
from termtide.model import DEFAULT_TERMS, RAW_KEY, Terms


def pull_version(terms: Terms) -> Column:
    """Build a struct of a pull's batch date and shares that sorts newer pulls higher."""
    return F.struct("batch_date", *terms.columns)


def latest_pull_agg(terms: Terms) -> Column:
    """Build an aggregate that selects the batch date and shares of a group's latest pull."""
    return F.max(pull_version(terms))


def first_pull_agg(terms: Terms) -> Column:
    """Build an aggregate like :func:`latest_pull_agg` for the group's earliest batch date."""
    negated_date = F.negative(F.unix_date("batch_date")).alias("_earliness")
    return F.max(F.struct(negated_date, "batch_date", *terms.columns)).dropFields(
        "_earliness"
    )


def get_latest_pulls(raw: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Return the latest raw row for each region and window."""
    return _flatten_pull(
        raw.groupBy(*RAW_KEY).agg(latest_pull_agg(terms).alias("_pull")), terms
    )


def get_first_pulls(raw: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Return the raw row that an insert-only load would have kept for each region and window."""
    return _flatten_pull(
        raw.groupBy(*RAW_KEY).agg(first_pull_agg(terms).alias("_pull")), terms
    )


def get_daily_pulls(raw: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Return one raw row per region, window and batch date."""
    daily_pulls = raw.groupBy(*RAW_KEY, "batch_date").agg(
        latest_pull_agg(terms).alias("_pull")
    )
    return _flatten_pull(daily_pulls, terms)


def get_changed_pulls(
    pulls: DataFrame, raw: DataFrame, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return the pulls whose key is missing from raw or whose shares have changed.

    ``pulls`` must have one row per key. Each returned pull has to become the latest for its key.
    Pulls are versioned by batch date only, so one that would sort below the stored pull, as a
    second pull on the same day can, is dated one day after the stored pull.
    """
    latest_pulls = raw.groupBy(*RAW_KEY).agg(latest_pull_agg(terms).alias("_stored"))
    stored = F.col("_stored")
    is_changed = stored.isNull() | (
        stored.dropFields("batch_date") != F.struct(*terms.columns)
    )
    adjusted_date = F.when(
        stored > pull_version(terms), F.date_add(stored["batch_date"], 1)
    )
    changed = pulls.join(latest_pulls, list(RAW_KEY), "left").filter(is_changed)
    return changed.withColumn(
        "batch_date", F.coalesce(adjusted_date, "batch_date")
    ).select(*pulls.columns)


def weekly_series(
    raw: DataFrame, terms: Terms = DEFAULT_TERMS, *, any_weekday: bool = False
) -> DataFrame:
    """Return the latest shares per ``country`` and week (``start_date``), one column per term.

    Each region has one row per week regardless of how often it was pulled, so the number of weeks
    bounds the size of any window partition or collected list for a single region.
    """
    weekly_pulls = raw.filter(
        is_seven_day_window() if any_weekday else is_calendar_week()
    )
    latest_pulls = weekly_pulls.groupBy(
        F.col("geoname").alias("country"), "start_date"
    ).agg(latest_pull_agg(terms).alias("_pull"))
    return latest_pulls.select("country", "start_date", *_share_field_paths(terms))


def _flatten_pull(df: DataFrame, terms: Terms) -> DataFrame:
    return df.select(
        "geoname",
        *_share_field_paths(terms),
        "start_date",
        "end_date",
        "_pull.batch_date",
    )


def _share_field_paths(terms: Terms) -> list[str]:
    return [f"_pull.{column}" for column in terms.columns]
