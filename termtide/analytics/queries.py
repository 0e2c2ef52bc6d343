"""Entry points that run each report against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termtide.analytics import estimates, geography, standings, trends
from termtide.operators.pulls import weekly_series
from termtide.sources.datasets import read_dataset


def weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each term's share and rank between consecutive seven-day windows."""
    raw = read_dataset(spark, data_dir, "raw_interest")
    return trends.weekly_change(weekly_series(raw, any_weekday=True))


def rolling_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weekly share with its trailing four-week and thirteen-week means."""
    return trends.compute_rolling_means(_read_weekly_series(spark, data_dir))


def interest_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks where a share deviates at least 15 points from the prior 12-week median."""
    return trends.detect_spikes(_read_weekly_series(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's mean share with the same month of the previous year."""
    return trends.compare_year_over_year(_read_weekly_series(spark, data_dir))


def interest_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and trend slope of each term's share per region."""
    return trends.compute_trend_slopes(_read_weekly_series(spark, data_dir))


def vpn_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate vpn's share with each other term's share lagged by zero, one and two weeks."""
    return trends.compute_lagged_correlations(_read_weekly_series(spark, data_dir))


def fill_missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous weekly series, forward-filling shares over failed pulls and nulls."""
    return trends.forward_fill_gaps(_read_weekly_series(spark, data_dir))


def smoothed_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each term's share per region."""
    return trends.apply_exponential_smoothing(_read_weekly_series(spark, data_dir))


def vpn_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weeks vpn was ahead of, behind or tied with each other term, per region."""
    return standings.compare_head_to_head(_read_weekly_series(spark, data_dir))


def rank_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard for each region's latest week, with the terms in rank order."""
    return standings.get_latest_leaderboard(_read_weekly_series(spark, data_dir))


def rank_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the regions in which each term holds each rank, per week."""
    return standings.compute_rank_distribution(_read_weekly_series(spark, data_dir))


def leader_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive weeks in which one term led a region, with the previous leader."""
    return standings.leader_spells(_read_weekly_series(spark, data_dir))


def rank_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's week-over-week rank transition probabilities."""
    return standings.compute_rank_transitions(_read_weekly_series(spark, data_dir))


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten regions by share for each week and term."""
    return standings.top_regions(_read_weekly_series(spark, data_dir))


def biggest_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five regions by share gain and by share loss for each week and term."""
    return standings.biggest_movers(_read_weekly_series(spark, data_dir))


def quarterly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank terms per region and quarter from the weekly pulls."""
    return standings.rank_terms_by_quarter(_read_weekly_series(spark, data_dir))


def zone_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank terms by population-weighted share per week, for each world zone and worldwide."""
    areas = read_dataset(spark, data_dir, "geo_areas")
    return geography.rank_terms_by_zone(_read_weekly_series(spark, data_dir), areas)


def area_hierarchy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank terms per area and week, including searches from all descendant areas."""
    areas = read_dataset(spark, data_dir, "geo_areas")
    return geography.rank_terms_by_area_hierarchy(
        read_dataset(spark, data_dir, "search_log"), areas
    )


def approx_searcher_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct searchers per term, weekly and over a trailing four-week window."""
    return estimates.estimate_distinct_searchers(
        read_dataset(spark, data_dir, "search_log")
    )


def approx_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each term's weekly share across regions."""
    return estimates.estimate_share_quantiles(_read_weekly_series(spark, data_dir))


def approx_candidate_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent untracked search queries that are candidates for the term list."""
    return estimates.find_candidate_terms(read_dataset(spark, data_dir, "search_log"))


def sampled_weekly_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate worldwide weekly shares from a deterministic 10% sample of searches."""
    return estimates.estimate_shares_from_sample(
        read_dataset(spark, data_dir, "search_log")
    )


def leader_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most searched term per region and week, and test whether its lead is significant."""
    return estimates.compute_lead_significance(
        read_dataset(spark, data_dir, "search_log")
    )


def _read_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_series(read_dataset(spark, data_dir, "raw_interest"))
