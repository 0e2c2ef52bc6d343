"""Term rankings within regions and comparisons across regions.

Every function takes the wide weekly series from :func:`termtide.operators.pulls.weekly_series`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtide.functions.series import (
    UNBOUNDED_PRECEDING,
    lag_one_week,
    week_range_window,
    with_week_number,
)
from termtide.functions.shares import (
    is_tied,
    leader,
    rank_in_row,
    snap_to_zero,
    sorted_shares,
)
from termtide.model import DEFAULT_TERMS, SERIES_KEY, Term, Terms
from termtide.operators.reshape import (
    Fields,
    aggregate_variants,
    explode_per_term,
    record,
)
from termtide.workspace import materialize

# Number of hash buckets per requested rank in the top-N prefilter.
_BUCKETS_PER_RANK = 4


def compare_head_to_head(series: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Compare the demoted term with each other term per country. Tied weeks are tie-break losses."""

    def comparison_aggs(other_term: Term) -> Fields:
        demoted_col = f"`{terms.demoted.column}`"
        other_col = f"`{other_term.column}`"
        return {
            "other_term": F.lit(other_term.label),
            "weeks_ahead": F.expr(f"count_if({demoted_col} > {other_col})"),
            "weeks_behind": F.expr(f"count_if({demoted_col} < {other_col})"),
            "weeks_tied": F.expr(f"count_if({demoted_col} = {other_col})"),
            "weeks_unknown": F.expr(
                f"count_if({demoted_col} IS NULL OR {other_col} IS NULL)"
            ),
            "mean_margin": F.expr(f"avg(double({demoted_col}) - {other_col})"),
        }

    comparisons = aggregate_variants(
        series, ["country"], map(comparison_aggs, terms.rivals)
    )
    return comparisons.withColumn("mean_margin", snap_to_zero(F.col("mean_margin")))


def get_latest_leaderboard(
    series: DataFrame, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return each country's latest week, with the terms pivoted into one column per rank."""
    latest = series.groupBy("country").agg(
        F.max(F.struct("start_date", *terms.columns)).alias("_week")
    )
    ranks = F.array(*[rank_in_row(term, terms) for term in terms])
    labels_by_rank = F.map_from_arrays(ranks, F.array(*map(F.lit, terms.labels)))
    ranked = latest.select("country", "_week.*").withColumn("_by_rank", labels_by_rank)
    shares = sorted_shares(terms)
    return ranked.select(
        *SERIES_KEY,
        *[
            F.expr(f"_by_rank[{rank}] AS term_{rank}")
            for rank in range(1, len(terms) + 1)
        ],
        rank_in_row(terms.demoted, terms).alias(f"{terms.demoted.column}_rank"),
        (F.get(shares, 0) - F.get(shares, 1)).alias("lead_margin"),
    )


def compute_rank_distribution(
    series: DataFrame, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Count the regions where each term holds each rank per week, and how many of those are ties."""

    def rank_fields(term: Term) -> Fields:
        return {"_rank": rank_in_row(term, terms), "_tied": is_tied(term, terms)}

    def region_count_aggs(rank: int) -> Fields:
        return {
            "rank": F.expr(f"{rank}L"),
            "regions": F.expr(f"count_if(_rank = {rank})"),
            "tied_regions": F.expr(f"count_if(_rank = {rank} AND _tied)"),
            "region_fraction": F.expr(f"count_if(_rank = {rank}) / count(*)"),
        }

    ranked = explode_per_term(series, ["start_date"], terms, rank_fields)
    ranks = range(1, len(terms) + 1)
    return aggregate_variants(
        ranked, ["start_date", "search_term"], map(region_count_aggs, ranks)
    )


def leader_spells(series: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Find runs of consecutive weeks in which one term led a country. A missing week ends a run."""
    leaders = with_week_number(
        series.select(*SERIES_KEY, leader(terms).alias("search_term"))
    )
    leaders = leaders.withColumn("_before", lag_one_week("search_term"))
    leader_changed = ~F.equal_null("_before", "search_term")
    spell_start = F.max(F.when(leader_changed, F.col("start_date"))).over(
        week_range_window(UNBOUNDED_PRECEDING, 0)
    )
    return (
        leaders.withColumn("spell_start", spell_start)
        .groupBy("country", "search_term", "spell_start")
        .agg(
            F.date_add(F.max("start_date"), 7).alias("spell_end"),
            F.count("*").alias("weeks"),
            F.min_by("_before", "start_date").alias("previous_leader"),
        )
    )


def compute_rank_transitions(
    series: DataFrame, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Compute each term's rank transition counts and probabilities between consecutive weeks."""
    ranks = record({term.column: rank_in_row(term, terms) for term in terms})
    ranked = with_week_number(series).select("country", "week_no", ranks.alias("_to"))
    rank_pairs = ranked.select(lag_one_week("_to").alias("_from"), "_to").filter(
        "_from IS NOT NULL"
    )

    def transition_fields(term: Term) -> Fields:
        return {"from_rank": f"_from.{term.column}", "to_rank": f"_to.{term.column}"}

    transitions = explode_per_term(rank_pairs, [], terms, transition_fields).groupBy(
        "search_term", "from_rank", "to_rank"
    )
    from_rank_total = F.sum("moves").over(
        Window.partitionBy("search_term", "from_rank")
    )
    transition_counts = transitions.agg(F.count("*").alias("moves"))
    return transition_counts.withColumn("probability", F.col("moves") / from_rank_total)


def top_regions(
    series: DataFrame, terms: Terms = DEFAULT_TERMS, places: int = 10
) -> DataFrame:
    """Return the top ``places`` regions by share for each week and term."""
    series = materialize(series.select(*SERIES_KEY, *terms.columns))
    shares = explode_per_term(
        series, SERIES_KEY, terms, lambda term: {"search_term_interest": term.column}
    )
    non_null_shares = shares.filter("search_term_interest IS NOT NULL")
    return _top_n_per_group(
        non_null_shares,
        ["start_date", "search_term"],
        F.col("search_term_interest"),
        places,
    )


def biggest_movers(
    series: DataFrame, terms: Terms = DEFAULT_TERMS, places: int = 5
) -> DataFrame:
    """Return the regions with the largest share changes, ``up`` and ``down``, per week and term."""
    lagged = with_week_number(series).withColumn(
        "_before", lag_one_week(F.struct(*terms.columns))
    )
    lagged = materialize(lagged.select(*SERIES_KEY, *terms.columns, "_before"))

    def change_fields(term: Term) -> Fields:
        delta = F.expr(f"`{term.column}` - _before.`{term.column}`")
        return {"search_term_interest": term.column, "interest_delta": delta}

    changes = explode_per_term(lagged, SERIES_KEY, terms, change_fields).filter(
        "interest_delta != 0"
    )
    changes = changes.withColumn(
        "direction", F.expr("IF(interest_delta > 0, 'up', 'down')")
    )
    return _top_n_per_group(
        changes,
        ["start_date", "search_term", "direction"],
        F.abs("interest_delta"),
        places,
    )


def rank_terms_by_quarter(series: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Rank terms by mean weekly share per country and calendar quarter."""
    quarter = F.trunc("start_date", "quarter").alias("quarter_start")
    means = series.groupBy("country", quarter).agg(
        record({column: F.count(column) for column in terms.columns}).alias("_weeks"),
        *[F.avg(column).alias(column) for column in terms.columns],
    )

    def rank_fields(term: Term) -> Fields:
        return {
            "weeks": f"_weeks.{term.column}",
            "mean_share": term.column,
            "rank": rank_in_row(term, terms),
        }

    return explode_per_term(means, ["country", "quarter_start"], terms, rank_fields)


def _top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], metric: Column, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group by ``metric``, breaking ties by country ascending.

    Spark also applies the ``row_number`` limit before the shuffle, so a group's task receives
    ``n`` rows per map task instead of one per region. That requires a sort, so
    :func:`_prefilter_top_n` reduces the input first. The input is scanned twice.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(metric.desc(), "country")
    )
    candidates = _prefilter_top_n(df, group_cols, metric, n)
    top_n = candidates.withColumn("place", row_number).filter(F.col("place") <= n)
    other_cols = [name for name in df.columns if name not in group_cols]
    return top_n.select(*group_cols, F.col("place").cast("long"), *other_cols)


def _prefilter_top_n(
    df: DataFrame, group_cols: Sequence[str], metric: Column, n: int
) -> DataFrame:
    """Prune rows that cannot be in their group's top ``n``, without sorting the input.

    Regions are hashed into a few buckets. A row below the ``n``-th largest bucket maximum cannot
    be in the top ``n``. All rows equal to that threshold are kept.
    """
    bucket = F.pmod(F.hash("country"), F.lit(max(1, _BUCKETS_PER_RANK * n)))
    bucketed = df.withColumn("_lot", bucket)
    bucket_key = [*group_cols, "_lot"]
    bucket_maxima = bucketed.groupBy(*bucket_key).agg(F.max(metric).alias("_greatest"))
    group_maxima = F.collect_list("_greatest").over(Window.partitionBy(*group_cols))
    threshold = F.get(F.sort_array(group_maxima, asc=False), n - 1)
    # Materialize the thresholds so Spark can tell they are small enough to broadcast.
    thresholds = materialize(
        bucket_maxima.select(*bucket_key, threshold.alias("_floor"))
    )
    meets_threshold = F.isnull("_floor") | (metric >= F.col("_floor"))
    return (
        bucketed.join(thresholds, bucket_key, "left")
        .filter(meets_threshold)
        .select(*df.columns)
    )
