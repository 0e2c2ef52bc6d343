"""Tests for the anomaly model using series with known incidents. All incidents are synthetic."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from termtide import DEFAULT_TERMS
from termtide.functions.shares import has_valid_shares
from termtide.models import anomalies, queries
from termtide.operators.pulls import weekly_series
from termtide.sources.datasets import read_dataset
from tests.support import assert_same_rows, make_df, make_pull, fetch_sql_rows, sunday


def sampled_shares(
    rng: np.random.Generator, weights: np.ndarray, volume: int
) -> list[int]:
    counts = rng.multinomial(volume, weights / weights.sum())
    return [int(100 * count / max(volume, 1) + 0.5) for count in counts]


def get_region_weeks_by_verdict(
    spark, rows: list[tuple]
) -> dict[str, set[tuple[str, int]]]:
    """Score the rows and return their (region, week number) pairs grouped by verdict."""
    scored_rows = anomalies.score_weeks(
        weekly_series(make_df(spark, rows, "raw_interest"))
    ).collect()
    assert len(scored_rows) == len(rows)
    verdicts = defaultdict(set)
    for row in scored_rows:
        verdicts[row.verdict].add((row.country, (row.start_date - sunday(0)).days // 7))
    return verdicts


def test_detects_injected_incidents_and_faults_but_ignores_seasonality_and_global_events(
    spark,
):
    rng = np.random.default_rng(0)
    incidents = {(f"Region {n}", 10 + 3 * n) for n in range(0, 40, 4)}
    faults = {
        ("Region 1", 20): (0, 0, 0, 0, 0),
        ("Region 2", 30): (None, 20, 10, 20, 30),
        ("Region 3", 40): (20, 20, 10, 20, 60),
        ("Region 5", 50): (101, -1, 0, 0, 0),
    }
    rows = [
        make_pull("Newcomer", (20, 20, 20, 20, 20), week_num) for week_num in range(3)
    ]
    rows += [make_pull("Hamlet", (0, 0, 0, 0, 0), week_num) for week_num in range(20)]
    for n in range(40):
        region = f"Region {n}"
        base_weights = rng.dirichlet([12] * 5)
        volume = rng.choice([400, 5_000])
        for week_num in range(156):
            weights = base_weights.copy()
            weights[4] *= 1 + (0.4 if n % 4 else -0.4) * np.sin(
                2 * np.pi * week_num / 52.18
            )
            weights[1] += 0.2 * (week_num == 77)
            weights[0] += 0.5 * ((region, week_num) in incidents)
            shares = sampled_shares(rng, weights, volume)
            rows.append(
                make_pull(region, faults.get((region, week_num), shares), week_num)
            )

    verdicts = get_region_weeks_by_verdict(spark, rows)
    assert verdicts["faulty_pull"] == faults.keys()
    assert incidents <= verdicts["local_incident"]
    assert len(verdicts["local_incident"] - incidents) <= 0.001 * len(rows)
    assert {country for country, _ in verdicts["low_volume"]} == {"Hamlet"}
    assert {country for country, _ in verdicts["short_history"]} == {"Newcomer"}


def test_noisy_shares_in_low_volume_regions_are_not_incidents(spark):
    rng = np.random.default_rng(1)
    weights = np.array([45, 30, 5, 10, 10])
    rows = [
        make_pull(
            f"Village {n}",
            sampled_shares(rng, weights, rng.poisson(1 + n % 4)),
            week_num,
        )
        for n in range(20)
        for week_num in range(150)
    ]
    assert get_region_weeks_by_verdict(spark, rows).keys() == {"normal", "low_volume"}


def test_flags_multi_week_incident_but_not_level_shift(spark):
    rng = np.random.default_rng(2)
    elevated_weeks = {"Shifted": range(60, 120), "Shaken": range(60, 63)}
    rows = []
    for region in [*elevated_weeks, *[f"Region {n}" for n in range(20)]]:
        for week_num in range(120):
            weights = np.array(
                [3 if week_num in elevated_weeks.get(region, ()) else 1, 1, 1, 1, 1]
            )
            rows.append(
                make_pull(region, sampled_shares(rng, weights, 2_000), week_num)
            )

    verdicts = get_region_weeks_by_verdict(spark, rows)
    assert verdicts["local_incident"] == {
        ("Shaken", week_num) for week_num in elevated_weeks["Shaken"]
    }
    assert verdicts.keys() == {"local_incident", "normal"}


def test_detects_incidents_injected_into_sample_data(spark, sample_folder):
    series_df = weekly_series(read_dataset(spark, sample_folder, "raw_interest"))
    valid_df = series_df.filter(has_valid_shares(DEFAULT_TERMS))
    stability_df = valid_df.groupBy("country").agg(
        F.expr("stddev(wifi) < 6 AND count(*) > 26").alias("calm")
    )
    sampled_df = valid_df.join(stability_df, "country").filter(
        "calm AND pmod(hash(country, start_date), 50) = 0"
    )
    incidents_df = sampled_df.select(
        "country", "start_date", F.lit(True).alias("planted")
    )

    # Inject each incident by quadrupling that week's wifi searches and renormalizing the shares.
    boosted_shares = {
        column: F.expr(f"bigint(round(100 * {weight} * {column} / (100 + 3 * wifi)))")
        for column, weight in zip(DEFAULT_TERMS.columns, (1, 1, 1, 1, 4))
    }
    injected_df = series_df.join(
        incidents_df, ["country", "start_date"], "left"
    ).withColumns(
        {
            c: F.when(F.col("planted"), share).otherwise(F.col(c))
            for c, share in boosted_shares.items()
        }
    )
    scored_df = anomalies.score_weeks(injected_df.drop("planted"))
    incident_rows = scored_df.join(incidents_df, ["country", "start_date"]).collect()
    detected = [
        row
        for row in incident_rows
        if (row.verdict, row.search_term) == ("local_incident", "wifi")
    ]
    assert len(detected) >= 0.9 * len(incident_rows) >= 50


def test_edge_case_weeks_all_have_verdicts_and_no_infinite_scores(
    spark, awkward_folder
):
    scored_rows = queries.unusual_region_weeks(spark, awkward_folder).collect()
    expected_keys = fetch_sql_rows(
        awkward_folder, "SELECT DISTINCT country, start_date FROM weekly"
    )
    assert_same_rows([row[:2] for row in scored_rows], expected_keys)
    for row in scored_rows:
        if row.verdict in ("low_volume", "short_history"):
            assert row.score is None
        else:
            assert 0 <= row.score < np.inf
