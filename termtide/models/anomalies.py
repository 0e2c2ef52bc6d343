"""Anomaly detection for weeks in which a region deviates from its usual share distribution.

A term's expected share per region and week is estimated from the valid weeks. The baseline is the
region's long-run mean share, scaled by three factors:

* the global trend for that week, which captures both global events and global seasonality;
* the region's remaining annual seasonality, such as a southern hemisphere summer;
* the local level over the surrounding weeks, which tracks drift and level shifts.

A week's shares are then scored as a sample of searches drawn from the expected distribution. Pulls
do not report the sample size, so it is estimated from the variance of the region's shares. A share
of 100 is thus not anomalous at two searches a week, while a ten-point shift in a large region is.

Only the global trend aggregates across regions; all other steps share one partitioning by country.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtide.functions.series import week_range_window, with_week_number
from termtide.functions.shares import all_zero, has_valid_shares
from termtide.model import DEFAULT_TERMS, Term, Terms
from termtide.operators.reshape import record

_WEEKS_PER_YEAR = 365.25 / 7
_LEVEL_WEEKS = 6

# Pseudo-counts of searches and weeks that match the expectation. They shrink a factor towards 1
# when there is little data.
_PRIOR_SEARCHES = 10
_PRIOR_WEEKS = 13

# Variance added by rounding a share to an integer, in squared percentage points.
_ROUNDING_VARIANCE = 1 / 12

# An all-zero week is not a fault in regions below this weekly volume or at this all-zero rate or more.
_LOW_VOLUME = 10
_LOW_VOLUME_RATE = 0.05


def score_weeks(
    series: DataFrame,
    terms: Terms = DEFAULT_TERMS,
    *,
    threshold: float = 5,
    min_weeks: int = 8,
) -> DataFrame:
    """Return a ``verdict`` and an anomaly ``score`` for each region and week.

    The score is the largest deviation of any term, in standard deviations. That term is reported
    with its share and ``expected_share``. Faulty pulls have ``threshold`` added to their score, so
    sorting by score surfaces every kind of anomaly. The verdict is the first that applies:

    * ``low_volume``: all shares are 0, in a region where that is normal. The score is null.
    * ``faulty_pull``: a share is null or out of range, or the total is outside rounding tolerance.
    * ``short_history``: the region has fewer than ``min_weeks`` valid weeks. The score is null.
    * ``normal``: the score is below ``threshold``.
    * ``local_incident``: an anomaly of up to six weeks. Longer changes count as level shifts.
    """
    weeks = _add_baseline_shares(
        series.withColumn("_sound", has_valid_shares(terms)), terms
    )
    weeks = with_week_number(_scale_by_global_trend(weeks, terms))
    weeks = _scale_by_level(_scale_by_season(weeks, terms), terms)
    weeks = weeks.withColumns(
        {
            "_noise": _noise(terms),
            "_silent_rate": _over_region(F.avg(all_zero(terms).cast("int"))),
        }
    )

    is_small_region = F.expr(
        f"_noise > 1 / {_LOW_VOLUME} OR _silent_rate >= {_LOW_VOLUME_RATE}"
    )
    is_low_volume = all_zero(terms) & is_small_region
    max_residual = F.array_max(F.array(*map(_deviance_residual, terms)))
    scored = weeks.withColumn(
        "_worst", F.when(~is_low_volume & (F.col("_weeks") >= min_weeks), max_residual)
    )
    verdict = (
        F.when(is_low_volume, "low_volume")
        .when(~F.col("_sound"), "faulty_pull")
        .when(F.isnull("_worst"), "short_history")
        .when(F.col("_worst.score") < threshold, "normal")
        .otherwise("local_incident")
    )
    classified = scored.select(
        "country", "start_date", verdict.alias("verdict"), "_worst.*"
    )
    faulty_score = F.when(
        F.col("verdict") == "faulty_pull", F.zeroifnull("score") + threshold
    )
    return classified.withColumn("score", faulty_score.otherwise(F.col("score")))


def _add_baseline_shares(weeks: DataFrame, terms: Terms) -> DataFrame:
    """Add each region's baseline shares, valid week count ``_weeks`` and weekly ``_volume``.

    The volume attributes all variance to sampling, so it is an underestimate. It is used as a weight.
    """

    def valid_mean(value_sql: str) -> Column:
        return _over_region(F.expr(f"avg(IF(_sound, {value_sql}, NULL))"))

    means = {
        _expected_column_name(term): valid_mean(f"`{term.column}`") for term in terms
    }
    mean_square = valid_mean(
        " + ".join(f"pow(`{column}`, 2)" for column in terms.columns)
    )
    valid_week_count = _over_region(F.count_if("_sound"))
    baseline = weeks.withColumns(
        {**means, "_mean_square": mean_square, "_weeks": valid_week_count}
    )

    squared_means = " + ".join(f"pow({name}, 2)" for name in means)
    variance = f"(_mean_square - ({squared_means}) + {_ROUNDING_VARIANCE})"
    per_search_variance = f"(100 * 100 - ({squared_means}))"
    # A prior of one week with a single search avoids overestimating precision on short histories.
    volume = f"(_weeks + 1) * {per_search_variance} / (_weeks * {variance} + abs({per_search_variance}))"
    return baseline.withColumn("_volume", F.expr(f"greatest({volume}, 0)")).drop(
        "_mean_square"
    )


def _scale_by_global_trend(weeks: DataFrame, terms: Terms) -> DataFrame:
    """Scale by each term's weekly ratio of observed to expected searches in all other regions."""

    def search_counts(term: Term) -> dict[str, Column]:
        return {
            f"_seen_{term.column}": F.expr(
                f"IF(_sound, _volume * `{term.column}` / 100, 0)"
            ),
            f"_due_{term.column}": F.expr(
                f"IF(_sound, _volume * {_expected_column_name(term)} / 100, 0)"
            ),
        }

    def factor(term: Term) -> Column:
        observed, expected = (
            F.col(name) - count + _PRIOR_SEARCHES
            for name, count in search_counts(term).items()
        )
        return observed / expected

    totals = [
        F.sum(count).alias(name)
        for term in terms
        for name, count in search_counts(term).items()
    ]
    # Safe to broadcast: one small row per calendar week, regardless of the number of regions.
    global_totals = F.broadcast(weeks.groupBy("start_date").agg(*totals))
    return _scale_expected_shares(
        weeks.join(global_totals, "start_date"), terms, factor
    ).select(*weeks.columns)


def _scale_by_season(weeks: DataFrame, terms: Terms) -> DataFrame:
    angle = F.col("week_no") * (2 * math.pi / _WEEKS_PER_YEAR)
    harmonics = {"_sine": F.sin(angle), "_cosine": F.cos(angle)}

    def factor(term: Term) -> Column:
        components = [
            F.col(name) * _over_region(F.sum(_share_residual(term) * F.col(name)))
            for name in harmonics
        ]
        return _adjustment_factor(
            term, sum(components), weeks=(F.col("_weeks") + _PRIOR_WEEKS) / 2
        )

    return _scale_expected_shares(weeks.withColumns(harmonics), terms, factor).drop(
        *harmonics
    )


def _scale_by_level(weeks: DataFrame, terms: Terms) -> DataFrame:
    """Scale by the rolling median residual, which ignores incidents but tracks level shifts."""
    residuals = F.when(
        F.col("_sound"), record({term.column: _share_residual(term) for term in terms})
    )
    window_residuals = F.collect_list(residuals).over(
        week_range_window(-_LEVEL_WEEKS, _LEVEL_WEEKS)
    )
    sorted_residuals = {
        f"_sorted_{column}": F.sort_array(f"_around.{column}")
        for column in terms.columns
    }

    def factor(term: Term) -> Column:
        middle_values = [
            f"get(_sorted_{term.column}, int((size(_around) - {n}) / 2))"
            for n in (0, 1)
        ]
        count = F.size("_around")
        return _adjustment_factor(
            term, F.expr(" + ".join(middle_values)) / 2 * count, weeks=count
        )

    with_residuals = weeks.withColumn("_around", window_residuals).withColumns(
        sorted_residuals
    )
    return _scale_expected_shares(with_residuals, terms, factor).select(*weeks.columns)


def _noise(terms: Terms) -> Column:
    """Estimate a region's dispersion (1 / weekly sample size), using a median to resist outliers."""
    deviance = sum(
        _unit_deviance(f"`{term.column}`", _expected_column_name(term))
        for term in terms
    )
    degrees_of_freedom = max(1, len(terms) - 1)
    # Approximate median of a chi-squared distribution (Wilson and Hilferty, 1931).
    chi2_median = degrees_of_freedom * (1 - 2 / (9 * degrees_of_freedom)) ** 3
    return (
        _over_region(F.percentile(F.when(F.col("_sound"), deviance), 0.5)) / chi2_median
    )


def _deviance_residual(term: Term) -> Column:
    """Return a term's deviance residual (McCullagh and Nelder, 1989) with its reporting fields."""
    share = f"greatest(0, least(100, `{term.column}`))"
    expected = _expected_column_name(term)
    deviance = _unit_deviance(share, expected) + _unit_deviance(
        f"(100 - {share})", f"(100 - {expected})"
    )
    rounding_noise = F.expr(f"{_ROUNDING_VARIANCE} / ({expected} * (100 - {expected}))")
    fields = {
        "score": F.sqrt(F.abs(deviance) / (F.col("_noise") + rounding_noise)),
        "search_term": F.lit(term.label),
        "search_term_interest": term.column,
        "expected_share": expected,
    }
    return F.when(F.isnotnull(term.column), record(fields))


def _unit_deviance(share: str, expected: str) -> Column:
    """Return one share's contribution to the per-search deviance; 0 if it equals ``expected``."""
    log_component = f"IF({share} > 0, {share} * ln({share} / {expected}), 0)"
    return F.expr(f"({log_component} - {share} + {expected}) / 50")


def _adjustment_factor(term: Term, total_residual: Column, weeks: Column) -> Column:
    """Convert a residual summed over ``weeks`` to a multiplier, shrunk towards 1 at low volume."""
    expected_searches = (
        F.col("_volume") * weeks * F.col(_expected_column_name(term)) / 100
    )
    return 1 + F.col("_volume") * total_residual / 100 / (
        expected_searches + _PRIOR_SEARCHES
    )


def _scale_expected_shares(
    weeks: DataFrame, terms: Terms, factor: Callable[[Term], Column]
) -> DataFrame:
    """Scale the expected shares, renormalize to 100 and keep each strictly between 0 and 100."""
    names = [_expected_column_name(term) for term in terms]
    scaled = {
        _expected_column_name(t): F.greatest(
            F.col(_expected_column_name(t)) * factor(t), F.lit(0.1)
        )
        for t in terms
    }
    normalized = {
        name: F.expr(f"least(100 * {name} / _total, 99.9D)") for name in names
    }
    with_total = weeks.withColumns(scaled).withColumn(
        "_total", F.expr(" + ".join(names))
    )
    return with_total.withColumns(normalized).drop("_total")


def _expected_column_name(term: Term) -> str:
    return f"_expected_{term.column}"


def _share_residual(term: Term) -> Column:
    """Return the observed share minus the current expected share, or null for an invalid week."""
    return F.expr(f"IF(_sound, `{term.column}` - {_expected_column_name(term)}, NULL)")


def _over_region(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("country"))
