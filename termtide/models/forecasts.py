"""One-week-ahead forecasts of each term's share and the probability of a leader change.

Both models are linear in a few features of a region's history, so the target week cannot leak into
its prediction. They are trained on all examples before a cutoff date and applied to the rest.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtide.functions.series import (
    UNBOUNDED_PRECEDING,
    rolling_sum,
    lead_one_week,
    lag_one_week,
    with_week_number,
)
from termtide.functions.shares import leader, sorted_shares
from termtide.model import DEFAULT_TERMS, Term, Terms
from termtide.models.regression import fit_linear, fit_logistic
from termtide.operators.reshape import Fields, explode_per_term
from termtide.workspace import materialize


def forecast_shares(
    series: DataFrame, cutoff: date, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Forecast each share from ``cutoff`` on, where the actual and previous shares are non-null.

    The baseline is the trailing 13-week mean. The model learns how far to adjust it towards the
    previous week's share, the trailing 4-week mean and the mean of all earlier weeks.
    """
    features = {
        "_last_week": _clamp_percentage("previous_share") - F.col("_level"),
        "_last_month": F.expr("_month_mean - _level"),
        "_long_run": F.expr("_overall_mean - _level"),
    }
    features_df = materialize(_build_share_features(series, terms)).withColumns(
        features
    )
    is_training = F.col("start_date") < cutoff
    train_df = features_df.filter(is_training).withColumn(
        "_share", _clamp_percentage("actual_share")
    )
    forecast = fit_linear(
        train_df, "_share", list(features), offset="_level", ridge=100
    )

    predictions = features_df.filter(~is_training).withColumn("_forecast", forecast)
    return predictions.select(
        "country",
        "search_term",
        "start_date",
        "actual_share",
        "previous_share",
        _clamp_percentage("_forecast").alias("predicted_share"),
    )


def predict_leader_changes(
    series: DataFrame, cutoff: date, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Predict the leader change probability for each week from ``cutoff`` on that has a next week.

    The baseline reflects how rarely the leader ranked first in the last 13 weeks. The model also
    uses its average and current margin over the best other term, relative to the region's noise.
    """
    features_df = materialize(_build_leader_features(series, terms))
    is_training = F.col("start_date") < cutoff
    features = ["_rarity", "_usual_lead", "_present_lead"]
    probability = fit_logistic(
        features_df.filter(is_training), "changed", features, offset="_rarity", ridge=1
    )
    return features_df.filter(~is_training).select(
        "country",
        "start_date",
        "leader",
        "changed",
        probability.alias("change_probability"),
    )


def _build_share_features(series: DataFrame, terms: Terms) -> DataFrame:
    def build_term_features(term: Term) -> Fields:
        share = _clamp_percentage(term.column)
        is_non_null = F.isnotnull(term.column).cast("int")

        def trailing_mean(start: int) -> Column:
            return F.try_divide(
                rolling_sum(share, start, -1), rolling_sum(is_non_null, start, -1)
            )

        return {
            "actual_share": term.column,
            "previous_share": f"_before.{term.column}",
            "_level": trailing_mean(-13),
            "_month_mean": trailing_mean(-4),
            "_overall_mean": trailing_mean(UNBOUNDED_PRECEDING),
        }

    weeks = with_week_number(series).withColumn(
        "_before", lag_one_week(F.struct(*terms.columns))
    )
    features_df = explode_per_term(
        weeks, ["country", "start_date"], terms, build_term_features
    )
    return features_df.filter("actual_share IS NOT NULL AND previous_share IS NOT NULL")


def _build_leader_features(series: DataFrame, terms: Terms) -> DataFrame:
    weeks = with_week_number(series).withColumn("leader", leader(terms))
    weeks = weeks.withColumns(
        {c: F.zeroifnull(_clamp_percentage(c)) for c in terms.columns}
    )
    is_leader = {term: F.col("leader") == term.label for term in terms}

    def trailing_sum(value: Column) -> Column:
        return rolling_sum(value, -12, 0)

    week_count = trailing_sum(F.lit(1))
    means = {term: trailing_sum(F.col(term.column)) / week_count for term in terms}
    leader_mean = F.coalesce(*[F.when(is_leader[term], means[term]) for term in terms])
    best_other_mean = F.array_max(
        F.array(*[F.when(~is_leader[term], means[term]) for term in terms])
    )
    weeks_led = F.coalesce(
        *[F.when(flag, trailing_sum(flag.cast("int"))) for flag in is_leader.values()]
    )

    sum_of_squares = F.expr(
        " + ".join(f"`{column}` * `{column}`" for column in terms.columns)
    )
    variance = trailing_sum(sum_of_squares) / week_count - sum(
        F.pow(mean, 2) for mean in means.values()
    )
    shares = sorted_shares(terms)
    features_df = weeks.select(
        "country",
        "start_date",
        "leader",
        (lead_one_week("leader") != F.col("leader")).alias("changed"),
        F.log((week_count - weeks_led + 0.5) / weeks_led).alias("_rarity"),
        (leader_mean - best_other_mean).alias("_usual_lead"),
        (F.get(shares, 0) - F.get(shares, 1)).alias("_present_lead"),
        F.sqrt(variance + len(terms)).alias("_noise"),
    )
    # Bound the margins with atan so that an extreme value cannot dominate the other features.
    scaled_margins = {
        column: F.zeroifnull(F.atan(F.col(column) / F.col("_noise")))
        for column in ("_usual_lead", "_present_lead")
    }
    return (
        features_df.filter("changed IS NOT NULL")
        .withColumns(scaled_margins)
        .drop("_noise")
    )


def _clamp_percentage(column: str) -> Column:
    """Clamp a column to 0..100 so that one out-of-range share cannot skew a mean or a fit."""
    value = f"`{column}`"
    return F.expr(
        f"CASE WHEN {value} < 0 THEN 0 WHEN {value} > 100 THEN 100 ELSE {value} END"
    )
