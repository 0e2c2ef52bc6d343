"""Date and calendar week utilities. Weeks start on Sunday."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-string match for year-month-day with optional zero padding. Year 0 is invalid.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# 1970-01-04, in days since the epoch.
_FIRST_SUNDAY = 3


@dataclass(frozen=True)
class DateRange:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the range ends on {self.end}, before it starts on {self.start}"
            )

    def __contains__(self, day: date) -> bool:
        return self.start <= day < self.end

    def holds(self, column: str) -> Column:
        """Return a range predicate on a date or timestamp column that supports scan pruning."""
        # Use a SQL string because PySpark cannot pass a date before the year 1000 as a literal.
        return F.expr(
            f"{column} >= DATE '{self.start}' AND {column} < DATE '{self.end}'"
        )

    def whole_weeks(self) -> DateRange:
        """Return the range trimmed to complete calendar weeks. The result may be empty."""
        start = sunday_on_or_after(self.start)
        return DateRange(start, max(start, sunday_on_or_before(self.end)))


def in_scope(scope: DateRange | None) -> Column:
    """Check whether ``start_date`` is within ``scope``. Matches all rows if ``scope`` is None."""
    return F.lit(True) if scope is None else scope.holds("start_date")


def sunday_on_or_after(day: date) -> date:
    return day + timedelta(days=-day.isoweekday() % 7)


def sunday_on_or_before(day: date) -> date:
    return day - timedelta(days=day.isoweekday() % 7)


def parse_date(text: Column) -> Column:
    """Parse a year-month-day string, returning null for malformed input or invalid dates."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def format_timeframe(start: Column | str, end: Column | str) -> Column:
    """Format a window for the source as two space-separated ISO dates; null if either is null."""
    iso_format = "yyyy-MM-dd"
    return F.concat(
        F.date_format(start, iso_format), F.lit(" "), F.date_format(end, iso_format)
    )


def week_start(date_col: Column | str) -> Column:
    """Return the latest Sunday on or before a date or timestamp."""
    return F.next_day(F.date_sub(F.to_date(date_col), 7), "Sunday")


def week_number(day: Column | str = "start_date") -> Column:
    """Return a sequential calendar week index, for range frames and week differences."""
    return F.floor((F.unix_date(day) - _FIRST_SUNDAY) / 7)


def month_number(day: Column | str) -> Column:
    """Return a sequential calendar month index."""
    return F.year(day) * 12 + F.month(day)


def is_seven_day_window() -> Column:
    """Check whether a row's window spans seven days, starting on any day of the week."""
    return F.datediff("end_date", "start_date") == 7


def is_calendar_week() -> Column:
    """Check whether a row's window is a calendar week."""
    return (F.dayofweek("start_date") == 1) & is_seven_day_window()


def sundays_between(start: Column | str, end: Column | str) -> Column:
    """Return an array of Sundays from ``start`` to ``end``, or null if ``end`` is earlier."""
    span_days = F.datediff(end, start)
    offsets = F.sequence(F.lit(0), span_days, F.lit(7))
    return F.when(
        span_days >= 0, F.transform(offsets, lambda days: F.date_add(start, days))
    )
