"""Tests for week boundaries and term shares computed from the search log."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from termtide.functions.dates import DateRange, sunday_on_or_after, sunday_on_or_before
from termtide.operators.searches import interest_by_region
from tests.support import assert_same_rows, make_df, week

MONDAY = datetime(2023, 1, 2)


def create_search_log(spark, searches: list[tuple[datetime, str]]):
    rows = [
        (n, event_time, event_time, "Alpha", n, text)
        for n, (event_time, text) in enumerate(searches)
    ]
    return make_df(spark, rows * 2, "search_log")


def test_week_starts_at_midnight_on_sunday(spark):
    log = create_search_log(
        spark,
        [(datetime(2023, 1, 7, 23, 59, 59), "vpn"), (datetime(2023, 1, 8), "hack")],
    )
    assert_same_rows(
        interest_by_region(log),
        [
            ("Alpha", 100, 0, 0, 0, 0, *week(0), 1),
            ("Alpha", 0, 100, 0, 0, 0, *week(1), 1),
        ],
    )


@pytest.mark.parametrize(
    ("texts", "min_volume", "shares", "volume"),
    [
        (["vpn", " HACK ", "Cyber"], 3, (33, 33, 33, 0, 0), 3),
        (["vpn", *["wifi"] * 7], 0, (13, 0, 0, 0, 88), 8),
        (["vpn", "hack", "free vpn"], 3, (0, 0, 0, 0, 0), 2),
        (["vpn\t", None], 0, (0, 0, 0, 0, 0), 0),
    ],
)
def test_computes_shares_and_volume(spark, texts, min_volume, shares, volume):
    log = create_search_log(spark, [(MONDAY, text) for text in texts])
    snapshots = interest_by_region(log, min_volume=min_volume)
    assert_same_rows(snapshots, [("Alpha", *shares, *week(0), volume)])


def test_sunday_on_or_before_and_after():
    wednesday = date(2020, 1, 1)
    sunday = date(2020, 1, 5)
    assert sunday_on_or_before(wednesday) == date(2019, 12, 29)
    assert sunday_on_or_after(wednesday) == sunday
    assert sunday_on_or_after(sunday) == sunday_on_or_before(sunday) == sunday


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError):
        DateRange(date(2023, 1, 8), date(2023, 1, 1))
