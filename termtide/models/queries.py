"""Entry points that run the models on the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from termtide.model import SCHEDULE_START
from termtide.models import anomalies, forecasts, peers, profiles, regimes, strength
from termtide.operators.pulls import weekly_series
from termtide.sources.datasets import read_dataset

# Forecasts are trained on the backfilled weeks and tested on the scheduled ones.
DEFAULT_TEST_START = SCHEDULE_START


def similar_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's five nearest neighbors by search interest profile."""
    return peers.nearest_regions(
        profiles.region_profiles(_read_weekly_series(spark, data_dir))
    )


def cluster_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's profile, assigned to one of six clusters."""
    return profiles.segment_regions(
        profiles.region_profiles(_read_weekly_series(spark, data_dir))
    )


def term_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each term's weekly strength from its pairwise wins across all regions."""
    return strength.term_strengths(_read_weekly_series(spark, data_dir))


def vpn_share_regimes(
    spark: SparkSession, data_dir: str, penalty: float = 400
) -> DataFrame:
    """Split each region's vpn series into constant-mean segments."""
    return regimes.share_regimes(_read_weekly_series(spark, data_dir), penalty=penalty)


def forecast_shares(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_TEST_START
) -> DataFrame:
    """Forecast shares one week ahead from ``cutoff`` on, training on the earlier weeks."""
    return forecasts.forecast_shares(_read_weekly_series(spark, data_dir), cutoff)


def predict_leader_change(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_TEST_START
) -> DataFrame:
    """Predict next-week leader change probabilities from ``cutoff`` on, training on earlier weeks."""
    return forecasts.predict_leader_changes(
        _read_weekly_series(spark, data_dir), cutoff
    )


def unusual_region_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each region's weeks and classify them, e.g. as normal, local incident or faulty pull."""
    return anomalies.score_weeks(_read_weekly_series(spark, data_dir))


def _read_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_series(read_dataset(spark, data_dir, "raw_interest"))
