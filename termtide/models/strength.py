"""Rank aggregation across regions into one consensus strength per term and week."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtide.functions.shares import outranks
from termtide.model import DEFAULT_TERMS, Term, Terms
from termtide.models.kernels import fit_bradley_terry


def term_strengths(series: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Compute the pairwise ``wins`` and Bradley-Terry ``strength`` for each week and term.

    In each region a term wins once against every term ranked below it. Add-one smoothing of every
    pair keeps all strengths positive and finite; they sum to 1 per week. Spark aggregates each
    week's regions into one small win matrix, and only that is passed to Python.
    """
    num_terms = len(terms)

    @F.arrow_udf("array<double>")
    def fit_strengths(flat_wins: pa.Array) -> pa.Array:
        wins = flat_wins.flatten().to_numpy().reshape(-1, num_terms, num_terms)
        return pa.array(
            list(fit_bradley_terry(wins + 1 - np.eye(num_terms))),
            pa.list_(pa.float64()),
        )

    def count_wins(term: Term) -> Column:
        win_conditions = [outranks(term, other, terms) for other in terms]
        return F.array(*map(F.count_if, win_conditions))

    weekly_wins = series.groupBy("start_date").agg(
        F.array(*map(count_wins, terms)).alias("_wins")
    )
    weekly_arrays = weekly_wins.select(
        "start_date",
        F.array(*map(F.lit, terms.labels)).alias("search_term"),
        F.expr(
            "transform(_wins, row -> aggregate(row, 0L, (sum, wins) -> sum + wins)) AS wins"
        ),
        fit_strengths(F.flatten("_wins")).alias("strength"),
    )
    return weekly_arrays.select(
        "start_date", F.inline(F.arrays_zip("search_term", "wins", "strength"))
    )
