"""Tests for ranking in wide and long format, and for deduplicating pulls by key."""

from __future__ import annotations

from itertools import product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termtide import DEFAULT_TERMS, Terms
from termtide.functions.shares import leader
from termtide.model import STAGING_SCHEMA, raw_schema
from termtide.operators.keys import find_new_rows
from termtide.operators.pulls import get_first_pulls, get_latest_pulls
from termtide.operators.ranking import rank_pulls, rank_terms
from termtide.operators.reshape import unpivot_terms
from termtide.operators.versions import rank_versions, ranking_as_of
from termtide.quality.audits import audit_ranks, tie_break_differences
from termtide.session import overriding
from tests.support import assert_same_rows, make_df, make_pull, to_tuples, sunday, week


def compute_expected_ranking(
    staged_rows: list[tuple], demoted: str = "vpn"
) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        _, term, share, *_ = row
        return share is None, -(share or 0), term == demoted, term

    ranked, last_rank = [], {}
    for row in sorted(staged_rows, key=sort_key):
        group_key = (row[0], *row[3:])
        last_rank[group_key] = last_rank.get(group_key, 0) + 1
        ranked.append((*row, last_rank[group_key]))
    return ranked


@pytest.mark.parametrize(
    ("shares", "order"),
    [
        ((40, 5, 10, 15, 30), "vpn wifi security cyber hack"),
        ((20, 20, 20, 20, 20), "cyber hack security wifi vpn"),
        ((30, 10, 10, 20, 30), "wifi vpn security cyber hack"),
        ((None, 50, None, 25, 25), "hack security wifi cyber vpn"),
        ((-1, None, None, None, None), "vpn cyber hack security wifi"),
    ],
)
def test_rank_order(spark, shares, order):
    ranked = rank_pulls(
        make_df(spark, [make_pull("Alpha", shares)], "raw_interest")
    ).orderBy("rank")
    assert [row.search_term for row in ranked.collect()] == order.split()


def test_wide_and_long_rankings_match_for_all_tie_and_null_patterns(spark):
    patterns = product([None, -1, 0, 7], repeat=5)
    raw = make_df(
        spark, [make_pull(str(shares), shares) for shares in patterns], "raw_interest"
    )
    expected = compute_expected_ranking(to_tuples(unpivot_terms(raw)))
    assert_same_rows(rank_pulls(raw), expected)
    assert_same_rows(rank_terms(unpivot_terms(raw)), expected)
    leaders = [row[:2] for row in expected if row[-1] == 1]
    assert_same_rows(raw.select("geoname", leader(DEFAULT_TERMS)), leaders)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    labels=st.lists(
        st.sampled_from(
            ["vpn", "select", "null", "country", "rank", "a.b", "it's", "`", "\\", "😀"]
        )
        | st.text(
            st.characters(codec="utf-8", exclude_characters=" "), min_size=1, max_size=5
        ),
        min_size=1,
        max_size=7,
        unique_by=str.lower,
    )
)
def test_ties_break_by_code_point_with_demoted_term_last(spark, labels):
    terms = Terms(labels, demoted=labels[0])
    raw = make_df(spark, [make_pull("Alpha", [20] * len(labels))], raw_schema(terms))
    expected = compute_expected_ranking(
        [("Alpha", label, 20, *week(0)) for label in labels], labels[0]
    )
    assert_same_rows(rank_pulls(get_latest_pulls(raw, terms), terms), expected)
    assert_same_rows(rank_terms(unpivot_terms(raw, terms), terms), expected)


@pytest.mark.parametrize(
    ("labels", "demoted"),
    [([], "vpn"), (["vpn", " VPN"], "vpn"), (["a", " "], "a"), (["a"], "b")],
)
def test_rejects_invalid_term_lists(labels, demoted):
    with pytest.raises(ValueError):
        Terms(labels, demoted)


def test_deduplication_keeps_whole_rows_and_breaks_same_day_ties_by_shares(spark):
    rows = [
        make_pull("Alpha", (10, 90, 0, 0, 0)),
        make_pull("Alpha", (40, None, 0, 0, 0)),
        make_pull("Alpha", (None, 99, 1, 0, 0), days_late=3),
        make_pull("Alpha", (5, None, 1, 0, 0), days_late=3),
    ]
    for input_rows in (rows, rows[::-1]):
        raw = make_df(spark, input_rows, "raw_interest")
        assert to_tuples(get_latest_pulls(raw)) == [rows[3]]
        assert to_tuples(get_first_pulls(raw)) == [rows[1]]


def test_null_join_key_never_matches(spark):
    df = make_df(
        spark,
        [(None, "vpn", 1, *week(0)), ("Alpha", "vpn", 1, *week(0))],
        STAGING_SCHEMA,
    )
    assert to_tuples(find_new_rows(df, df, ["country"])) == [(None, "vpn", 1, *week(0))]


def test_version_history_returns_point_in_time_ranking(sandbox):
    raw = sandbox.read("raw_interest")
    for as_of_date in (sunday(0), sunday(500)):
        expected = rank_pulls(
            get_latest_pulls(raw.filter(F.col("batch_date") <= as_of_date))
        )
        assert_same_rows(ranking_as_of(rank_versions(raw), as_of_date), expected)


@pytest.fixture(scope="module")
def lopsided() -> list[tuple]:
    """Return skewed staging rows: a third duplicate one row, a third are one group's distinct terms."""
    rng = Random(1)
    duplicates = [("Copied", "hack", 5, *week(0))] * 900 + [
        ("Copied", "vpn", 5, *week(0))
    ] * 3
    large_group = [
        (
            None,
            rng.choice([f"wifi {n}", f"é{n}", f"vpn {n}"]),
            rng.choice([0, 0, 1, None]),
        )
        for n in range(900)
    ]
    small_groups = [(f"Region {n // 5}", f"term {n % 4}", n % 3) for n in range(900)]
    return [*duplicates, *[(*row, *week(1)) for row in large_group + small_groups]]


def test_skewed_groups_are_split_across_partitions_without_changing_ranks(
    spark, lopsided
):
    ranked = rank_terms(make_df(spark, lopsided, STAGING_SCHEMA), rows_per_task=100)
    assert_same_rows(ranked, compute_expected_ranking(lopsided))
    skewed_group = ranked.withColumn("task", F.spark_partition_id()).filter(
        "country = 'Copied'"
    )
    assert skewed_group.select("task").distinct().count() > 4


@pytest.mark.parametrize("by_date", [False, True])
def test_skewed_groups_are_ranked_before_excluding_existing_keys(
    spark, lopsided, by_date
):
    existing_rows = [lopsided[0], lopsided[-1]]
    ranked = rank_terms(
        make_df(spark, lopsided, STAGING_SCHEMA),
        absent_from=make_df(spark, existing_rows, STAGING_SCHEMA),
        by_date=by_date,
        rows_per_task=100,
    )
    existing_keys = {row[:2] for row in existing_rows}
    assert_same_rows(
        ranked,
        [
            row
            for row in compute_expected_ranking(lopsided)
            if row[:2] not in existing_keys
        ],
    )


def test_splitting_skewed_groups_preserves_tie_break_differences(spark, lopsided):
    staging = make_df(spark, lopsided, STAGING_SCHEMA)
    expected = to_tuples(tie_break_differences(staging))
    assert expected
    assert_same_rows(tie_break_differences(staging, rows_per_task=100), expected)


def test_rank_audit_is_independent_of_ranks_per_task(sandbox):
    rank = F.pmod(F.xxhash64("search_term", "start_date"), F.lit(9)) + 1
    final = sandbox.read("staged_interest").withColumn("rank", rank)
    groups: dict[tuple, list[tuple]] = {}
    for country, term, share, start, end, row_rank in to_tuples(final):
        value = float("-inf") if share is None else share
        groups.setdefault((country, start, end), []).append((row_rank, term, value))

    expected = []
    for group_key, rows in groups.items():
        ranks, terms, _ = map(set, zip(*rows))
        misranked_count = sum(
            any(r > rank and v > value for r, _, v in rows) for rank, _, value in rows
        )
        violation_counts = (
            len(rows) - len(ranks),
            len(rows) - len(terms),
            misranked_count,
        )
        if any(violation_counts):
            expected.append((*group_key, len(rows), *violation_counts))
    for ranks_per_task in (2, 1_000):
        assert_same_rows(audit_ranks(final, ranks_per_task), expected)


def test_ranking_by_date_limits_dates_per_partition_and_splits_skewed_date(spark):
    uniform_rows = [(f"Region {n % 20}", "vpn", n, *week(n // 20)) for n in range(800)]
    skewed_rows = [
        (f"Region {n // 2}", f"term {n % 2}", n, *week(5)) for n in range(800)
    ]
    staged = make_df(spark, uniform_rows + skewed_rows, STAGING_SCHEMA)
    ranked = rank_terms(staged, by_date=True, rows_per_task=100)
    assert_same_rows(ranked, compute_expected_ranking(uniform_rows + skewed_rows))
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        date_partition_pairs = to_tuples(
            ranked.select("start_date", F.spark_partition_id()).distinct()
        )
    assert len(date_partition_pairs) < 40 + 8
    assert sum(day == sunday(5) for day, _ in date_partition_pairs) >= 4
