"""Window functions over per-country weekly series. Offsets use calendar weeks to preserve gaps.

All windows share the same ordering, so Spark evaluates any number of them with a single sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from termtide.functions.dates import week_number

UNBOUNDED_PRECEDING = Window.unboundedPreceding


def with_week_number(df: DataFrame) -> DataFrame:
    """Add the ``week_no`` column used to order the windows in this module."""
    return df.withColumn("week_no", week_number())


def country_week_window() -> WindowSpec:
    return Window.partitionBy("country").orderBy("week_no")


def week_range_window(start: int, end: int) -> WindowSpec:
    """Return a range window from ``start`` to ``end`` calendar weeks relative to the current row."""
    return country_week_window().rangeBetween(start, end)


def rolling_sum(value: Column, start: int, end: int) -> Column:
    """Sum a column of small integers over :func:`week_range_window`; 0 if the frame is empty.

    Spark recomputes a sliding frame for every row. Subtracting two cumulative sums takes constant
    time per row, regardless of the frame size.
    """

    def cumulative_sum(week_offset: int) -> Column:
        return F.coalesce(
            F.sum(value).over(week_range_window(UNBOUNDED_PRECEDING, week_offset)),
            F.lit(0),
        )

    return (
        cumulative_sum(end)
        if start == UNBOUNDED_PRECEDING
        else cumulative_sum(end) - cumulative_sum(start - 1)
    )


def lag_one_week(value: Column | str) -> Column:
    """Return the value from the previous calendar week, or null if that week is missing."""
    return _value_at_week_offset(value, -1)


def lead_one_week(value: Column | str) -> Column:
    """Return the value from the next calendar week, or null if that week is missing."""
    return _value_at_week_offset(value, 1)


def _value_at_week_offset(value: Column | str, offset: int) -> Column:
    window = country_week_window()
    week_exists = F.lead("week_no", offset).over(window) == F.col("week_no") + offset
    return F.when(week_exists, F.lead(value, offset).over(window))
