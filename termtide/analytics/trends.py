"""Time series analysis of each term's share within a region.

Every function takes the wide weekly series from :func:`termtide.operators.pulls.weekly_series` and
adds one shuffle, by country.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtide.functions.dates import month_number, sundays_between
from termtide.functions.series import (
    UNBOUNDED_PRECEDING,
    country_week_window,
    week_range_window,
    with_week_number,
)
from termtide.functions.shares import rank_in_row, snap_to_zero
from termtide.model import (
    DEFAULT_TERMS,
    FINAL_SCHEMA,
    RANK_GROUP,
    SERIES_KEY,
    Term,
    Terms,
)
from termtide.operators.reshape import (
    Fields,
    aggregate_variants,
    aggregate_per_term,
    explode_variants,
    explode_per_term,
    record,
)

_TERM_WEEK_KEY = ("country", "search_term", "start_date")


def weekly_change(series: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Return each share and rank with its change from the immediately preceding seven-day window.

    Windows may start on any weekday; each start weekday is treated as a separate series.
    """
    ranks = record({term.column: rank_in_row(term, terms) for term in terms})
    current = record(
        {"day": "start_date", "shares": F.struct(*terms.columns), "ranks": ranks}
    )
    weeks = series.withColumns(
        {"end_date": F.date_add("start_date", 7), "_now": current}
    )
    weekday_window = Window.partitionBy("country", F.dayofweek("start_date")).orderBy(
        "start_date"
    )
    weeks = weeks.withColumn("_before", F.lag("_now").over(weekday_window))

    def delta(field: str) -> Column:
        is_consecutive = "datediff(start_date, _before.day) = 7"
        return F.expr(f"IF({is_consecutive}, _now.{field} - _before.{field}, NULL)")

    def change_fields(term: Term) -> Fields:
        return {
            "search_term_interest": f"_now.shares.{term.column}",
            "rank": f"_now.ranks.{term.column}",
            "interest_delta": delta(f"shares.`{term.column}`"),
            "rank_delta": delta(f"ranks.`{term.column}`"),
        }

    changes = explode_per_term(weeks, RANK_GROUP, terms, change_fields)
    return changes.select(*FINAL_SCHEMA.names, "interest_delta", "rank_delta")


def compute_rolling_means(series: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Return each share with its trailing means over 4 and 13 calendar weeks, including its own."""
    window_4w = week_range_window(-3, 0)
    window_13w = week_range_window(-12, 0)

    def rolling_fields(term: Term) -> Fields:
        return {
            "search_term_interest": term.column,
            "mean_4w": F.avg(term.column).over(window_4w),
            "mean_13w": F.avg(term.column).over(window_13w),
            "weeks_13w": F.count(term.column).over(window_13w),
        }

    return _reorder_columns(
        explode_per_term(with_week_number(series), SERIES_KEY, terms, rolling_fields)
    )


def detect_spikes(
    series: DataFrame,
    terms: Terms = DEFAULT_TERMS,
    *,
    history_weeks: int = 12,
    min_history: int = 8,
    min_deviation: float = 15,
) -> DataFrame:
    """Find weeks whose share is at least ``min_deviation`` from ``baseline``, the prior weeks' median."""
    history_window = week_range_window(-history_weeks, -1)

    def history_fields(term: Term) -> Fields:
        return {
            "search_term_interest": term.column,
            "_history": F.collect_list(term.column).over(history_window),
        }

    share = F.col("search_term_interest").cast("double")
    history_size = F.size("_history")
    # The median lies between the min and max, so this bound filters out most weeks before sorting.
    deviation_bound = F.greatest(
        share - F.array_min("_history"), F.array_max("_history") - share
    )
    long_df = explode_per_term(
        with_week_number(series), SERIES_KEY, terms, history_fields
    )
    candidates = long_df.filter(
        (history_size >= min_history) & (deviation_bound >= min_deviation)
    )

    middle_sum = (
        "double(_history[(size(_history) - 1) div 2]) + _history[size(_history) div 2]"
    )
    deviations = candidates.withColumn("_history", F.sort_array("_history")).selectExpr(
        *_TERM_WEEK_KEY,
        "search_term_interest",
        f"({middle_sum}) / 2 AS baseline",
        f"search_term_interest - ({middle_sum}) / 2 AS deviation",
        "bigint(size(_history)) AS history_weeks",
    )
    return deviations.filter(F.abs("deviation") >= min_deviation)


def compare_year_over_year(
    series: DataFrame, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Compare each month's mean share with the same month of the previous year."""
    monthly = series.groupBy(
        "country", F.trunc("start_date", "month").alias("month_start")
    ).agg(
        *[
            record({"weeks": F.count(c), "mean": F.avg(c)}).alias(c)
            for c in terms.columns
        ]
    )
    monthly = monthly.withColumn("_month", month_number("month_start"))
    prior_year_window = (
        Window.partitionBy("country").orderBy("_month").rangeBetween(-12, -12)
    )

    def comparison_fields(term: Term) -> Fields:
        return {
            "weeks": f"{term.column}.weeks",
            "mean_share": f"{term.column}.mean",
            "prior_mean_share": F.max(f"{term.column}.mean").over(prior_year_window),
        }

    comparisons = explode_per_term(
        monthly, ["country", "month_start"], terms, comparison_fields
    )
    return _reorder_columns(comparisons.filter("weeks > 0"))


def compute_trend_slopes(series: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Compute mean share, standard deviation and weekly least-squares slope per country and term."""

    def summary_aggs(term: Term) -> Fields:
        return {
            "weeks": F.count(term.column),
            "mean_share": F.avg(term.column),
            "share_stddev": F.stddev_samp(term.column),
            "slope_per_week": F.regr_slope(term.column, "week_no"),
        }

    summaries = aggregate_per_term(
        with_week_number(series), ["country"], terms, summary_aggs
    )
    metric_cols = ("mean_share", "share_stddev", "slope_per_week")
    return summaries.filter("weeks > 0").withColumns(
        {c: snap_to_zero(F.col(c)) for c in metric_cols}
    )


def compute_lagged_correlations(
    series: DataFrame,
    terms: Terms = DEFAULT_TERMS,
    *,
    lags: Sequence[int] = (0, 1, 2),
    min_pairs: int = 3,
) -> DataFrame:
    """Correlate the demoted term's share with each other term's lagged share, per country.

    Lags are in weeks. The Pearson ``correlation`` is null when either series is constant.
    """
    demoted_col = terms.demoted.column

    def lag_fields(lag: int) -> Fields:
        lagged_shares = F.first(F.struct(*terms.columns)).over(
            week_range_window(-lag, -lag)
        )
        return {"lag_weeks": F.lit(lag).cast("long"), "_earlier": lagged_shares}

    def correlation_aggs(other_term: Term) -> Fields:
        other_col = f"_earlier.{other_term.column}"
        # Spark's built-in `corr` raises an error in ANSI mode when either series is constant.
        denominator = F.sqrt(
            F.regr_sxx(demoted_col, other_col) * F.regr_syy(demoted_col, other_col)
        )
        return {
            "other_term": F.lit(other_term.label),
            "pairs": F.regr_count(demoted_col, other_col),
            "correlation": F.try_divide(
                F.regr_sxy(demoted_col, other_col), denominator
            ),
        }

    lagged = explode_variants(
        with_week_number(series), ["country", demoted_col], map(lag_fields, lags)
    )
    correlations = aggregate_variants(
        lagged, ["country", "lag_weeks"], map(correlation_aggs, terms.rivals)
    )
    correlation = snap_to_zero(F.col("correlation")).alias("correlation")
    filtered = correlations.filter(F.col("pairs") >= min_pairs)
    return filtered.select("country", "other_term", "lag_weeks", "pairs", correlation)


def forward_fill_gaps(series: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Forward-fill missing weeks and nulls per country and term, adding each share's age in weeks.

    Existing rows are forward-filled first, then each is exploded over the missing weeks that
    follow it, so the generated rows are never shuffled or sorted.
    """
    fill_window = country_week_window().rowsBetween(UNBOUNDED_PRECEDING, 0)

    def last_non_null(term: Term) -> Column:
        dated_share = record({"share": term.column, "day": "start_date"})
        observed_share = F.when(F.isnotnull(term.column), dated_share)
        return (
            F.last(observed_share, ignorenulls=True)
            .over(fill_window)
            .alias(term.column)
        )

    fill_end = F.coalesce(
        F.date_sub(F.lead("start_date").over(country_week_window()), 7), "start_date"
    )
    filled = with_week_number(series).select(
        *SERIES_KEY, fill_end.alias("_until"), *map(last_non_null, terms)
    )
    weeks = filled.withColumn(
        "start_date", F.explode(sundays_between("start_date", "_until"))
    )

    def fill_fields(term: Term) -> Fields:
        return {
            "filled_share": f"{term.column}.share",
            "age_weeks": F.expr(f"datediff(start_date, `{term.column}`.day) div 7"),
        }

    return _reorder_columns(explode_per_term(weeks, SERIES_KEY, terms, fill_fields))


def apply_exponential_smoothing(
    series: DataFrame, terms: Terms = DEFAULT_TERMS, alpha: float = 0.3
) -> DataFrame:
    """Apply exponential smoothing over the full history; gaps and null shares cause no decay.

    The recurrence is a fold over each country's array of weeks, whose size is bounded by the date range.
    """
    week = F.struct("start_date", *terms.columns)
    country_history = series.groupBy("country").agg(
        F.sort_array(F.collect_list(week)).alias("_weeks")
    )

    def non_null_fields(term: Term) -> Fields:
        weeks = F.filter("_weeks", lambda week: week[term.column].isNotNull())
        return {
            "start_date": weeks["start_date"],
            "search_term_interest": weeks[term.column],
        }

    def append_level(acc: Column, share: Column) -> Column:
        level = alpha * share + (1 - alpha) * F.try_element_at(acc, F.lit(-1))
        return F.concat(acc, F.array(F.coalesce(level, share)))

    levels = F.aggregate(
        "search_term_interest", F.array().cast("array<double>"), append_level
    )
    term_arrays = explode_per_term(
        country_history, ["country"], terms, non_null_fields
    ).withColumn("smoothed_share", levels)
    exploded_weeks = F.inline(
        F.arrays_zip("start_date", "search_term_interest", "smoothed_share")
    )
    smoothed = term_arrays.select("country", "search_term", exploded_weeks)
    return smoothed.withColumn("smoothed_share", snap_to_zero(F.col("smoothed_share")))


def _reorder_columns(long_df: DataFrame) -> DataFrame:
    other_cols = [
        name for name in long_df.columns if name not in ("country", "search_term")
    ]
    return long_df.select("country", "search_term", *other_cols)
