"""Approximate metrics from sketches and samples, and significance tests for low search volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtide.functions.dates import week_number
from termtide.functions.shares import leader, row_total, sorted_shares
from termtide.functions.text import normalize_query, term_label_at
from termtide.model import DEFAULT_TERMS, Term, Terms
from termtide.operators.reshape import Fields, aggregate_per_term, explode_per_term
from termtide.operators.searches import (
    count_terms,
    deduplicate_searches,
    tag_searches,
    weekly_counts,
)

_HASH_BUCKETS = 1 << 30


def estimate_distinct_searchers(
    search_log: DataFrame, terms: Terms = DEFAULT_TERMS, precision: int = 13
) -> DataFrame:
    """Estimate distinct searchers per term, weekly and over a trailing four-week window.

    Each week uses one HyperLogLog sketch with 2^``precision`` registers (about 1% standard error by
    default); the four-week estimate unions the weekly sketches. Sketches ignore duplicates, so the
    log needs no deduplication and only sketches are shuffled.
    """
    valid_searches = search_log.filter(
        "searcher_id IS NOT NULL AND searched_at IS NOT NULL"
    )
    by_term_week = tag_searches(valid_searches, terms, listed_only=True).groupBy(
        "term_position", "start_date"
    )
    sketches = by_term_week.agg(
        F.hll_sketch_agg("searcher_id", precision).alias("_sketch")
    )
    window_4w = (
        Window.partitionBy("term_position").orderBy(week_number()).rangeBetween(-3, 0)
    )
    return sketches.select(
        term_label_at("term_position", terms).alias("search_term"),
        "start_date",
        F.hll_sketch_estimate("_sketch").alias("searchers"),
        F.hll_sketch_estimate(F.hll_union_agg("_sketch").over(window_4w)).alias(
            "searchers_4w"
        ),
    )


def estimate_share_quantiles(
    series: DataFrame, terms: Terms = DEFAULT_TERMS, accuracy: int = 1_000
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of each term's weekly share across regions.

    Each percentile is an observed share, with a relative rank error of at most ``1 / accuracy``.
    """

    def quantile_aggs(term: Term) -> Fields:
        quantiles_sql = (
            f"percentile_approx(`{term.column}`, array(0.1, 0.5, 0.9), {accuracy:d})"
        )
        return {"regions": F.count(term.column), "_at": F.expr(quantiles_sql)}

    quantiles = aggregate_per_term(series, ["start_date"], terms, quantile_aggs).filter(
        "regions > 0"
    )
    return quantiles.selectExpr(
        "start_date",
        "search_term",
        "regions",
        "_at[0] AS p10",
        "_at[1] AS p50",
        "_at[2] AS p90",
    )


def find_candidate_terms(
    search_log: DataFrame, terms: Terms = DEFAULT_TERMS, min_fraction: float = 0.004
) -> DataFrame:
    """Return untracked queries that account for at least ``min_fraction`` of untracked searches.

    Counts are exact. A frequent-items sketch would count redelivered events as new searches, and
    after deduplication an exact count costs little more than the sketch would.
    """
    tracked = [term.query_text for term in terms]
    normalized = search_log.withColumn("candidate", normalize_query("query_text"))
    untracked = deduplicate_searches(
        normalized.filter(~F.col("candidate").isin("", *tracked)), "candidate"
    )
    counts = untracked.groupBy("candidate").agg(F.count("*").alias("searches"))
    total = counts.agg(F.sum("searches")).scalar()
    return counts.filter(F.col("searches") >= total * min_fraction)


def estimate_shares_from_sample(
    search_log: DataFrame,
    terms: Terms = DEFAULT_TERMS,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate each term's worldwide weekly share, in percent, from a sample of searches.

    Sampling hashes the search id, so it is deterministic across runs and across duplicate
    deliveries of a search. The sample is taken before the first shuffle.
    """
    hash_bucket = F.pmod(F.xxhash64("search_id", F.lit(seed)), F.lit(_HASH_BUCKETS))
    sample = search_log.filter("searched_at IS NOT NULL").filter(
        hash_bucket < fraction * _HASH_BUCKETS
    )
    counts = count_terms(
        tag_searches(sample, terms, listed_only=True), ["start_date"], terms
    )
    sample_size = row_total(terms)

    def estimate_fields(term: Term) -> Fields:
        return {
            "sample_size": sample_size,
            "estimated_share": F.col(term.column) * 100 / sample_size,
        }

    return explode_per_term(counts, ["start_date"], terms, estimate_fields)


def compute_lead_significance(
    search_log: DataFrame, terms: Terms = DEFAULT_TERMS, min_z_score: float = 1.96
) -> DataFrame:
    """Find the most searched term per region and week, and test whether its lead is significant.

    Most regions have low weekly search volume, which a ranking alone hides. ``lead_score`` is the
    sign-test z-score under the null hypothesis that the leader and runner-up are equally popular.
    The default ``min_z_score`` marks a lead as ``decisive`` at about the 5% significance level.
    """
    sorted_counts = sorted_shares(terms)
    leaders = weekly_counts(search_log, terms, listed_only=True).select(
        "geoname",
        "start_date",
        row_total(terms).alias("volume"),
        leader(terms).alias("leader"),
        F.get(sorted_counts, 0).alias("leader_searches"),
        F.zeroifnull(F.get(sorted_counts, 1)).alias("runner_up_searches"),
    )
    leader_count = F.col("leader_searches")
    runner_up_count = F.col("runner_up_searches")
    z_score = (leader_count - runner_up_count) / F.sqrt(leader_count + runner_up_count)
    return leaders.withColumns(
        {"lead_score": z_score, "decisive": z_score >= min_z_score}
    )
