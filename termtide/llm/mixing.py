"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Documents are aggregated into cells, one per combination of levels. Iterative proportional fitting
(raking; Deming and Stephan, 1940) then adjusts the cell weights one dimension at a time until every
marginal matches its target. A cell's weight, capped at one, is its documents' sampling probability.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtide.llm.columns import (
    fingerprint,
    unique_column_name,
    text_or_empty,
    deterministic_uniform,
    with_derived_columns,
    split_words,
)
from termtide.llm.joins import BROADCAST_ROWS, salted_join
from termtide.workspace import materialize

_CONTENT_WORD_PATTERN = r"\p{L}{6,}"

# Cap the per-step scale factor and the weight itself so that weights stay finite when the
# targets are infeasible.
_MAX_STEP = 16.0
_MAX_WEIGHT = 1e9

# Fitting a marginal reads the cells twice, doubling the plan. Truncate lineage after this many.
_MARGINALS_PER_PLAN = 3


@dataclass(frozen=True)
class TemperedTarget:
    """Target shares proportional to each level's token count raised to ``exponent``: 1 preserves
    the corpus distribution, and 0 makes it uniform."""

    exponent: float = 0.5


Target = TemperedTarget | Mapping[object, float]

DEFAULT_TARGETS: Mapping[str, Target] = {
    "source": TemperedTarget(),
    "lang": TemperedTarget(),
    "topic": TemperedTarget(),
}


@dataclass(frozen=True)
class _Marginal:
    """The marginal of one target column. ``levels`` is materialized and holds each level's hash
    (in the column named by ``key``), target token count (``goal``) and cell ``count``.
    """

    key: str
    levels: DataFrame
    is_small: bool

    def joined(self, cells: DataFrame, level_values: DataFrame) -> DataFrame:
        """Join per-level values to the cells, which may be heavily skewed towards one level."""
        if self.is_small:
            return cells.join(F.broadcast(level_values), self.key)
        return salted_join(
            cells, level_values, self.key, spread_by="levels", sizes=self.levels
        )


def with_tokens_and_topic(
    docs: DataFrame, text: str = "text", topics: int = 8
) -> DataFrame:
    """Add ``n_tokens`` (word count) and ``topic`` to a corpus without token counts or labels.

    The topic is a bucketed MinHash of the words with six or more letters, so texts that share more
    of that vocabulary are more likely to share a topic. It is null if the text has no such word.
    Prefer real topic labels when they are available.
    """
    content_words = F.regexp_extract_all(
        text_or_empty(text), F.lit(_CONTENT_WORD_PATTERN), 0
    )
    min_hash = F.array_min(F.transform(content_words, lambda word: F.xxhash64(word)))
    derived = F.array(
        F.size(split_words(text)).cast("long"), F.pmod(min_hash, F.lit(topics))
    )
    return with_derived_columns(
        docs, derived, lambda arr: {"n_tokens": arr[0], "topic": arr[1]}
    )


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target] = DEFAULT_TARGETS,
    token_fraction: float = 0.5,
    *,
    tokens: str = "n_tokens",
    doc_id: str = "doc_id",
    seed: int = 0,
    max_broadcast_cells: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return sampled documents with their ``probability`` from :func:`rake_sampling_probabilities`.

    Sampling depends only on the seed, id and cell, so it is deterministic across runs and task
    retries, and duplicate rows are kept or dropped together. With at most ``max_broadcast_cells``
    cells, a broadcast join avoids shuffling the text; above that, skewed cells are salted.
    """
    cells = rake_sampling_probabilities(
        docs,
        targets,
        token_fraction,
        tokens=tokens,
        max_broadcast_levels=max_broadcast_cells,
    )
    cell_col = unique_column_name(docs, "cell")
    prob_col = unique_column_name(docs, "chance")
    levels = [F.col(name) for name in targets]
    keyed = docs.withColumn(cell_col, fingerprint(*levels))
    lookup = cells.select(
        fingerprint(*[F.col("levels")[name] for name in targets]).alias(cell_col),
        F.col("probability").alias(prob_col),
        F.col("documents").alias("count"),
    )
    if cells.count() <= max_broadcast_cells:
        joined = keyed.join(F.broadcast(lookup.drop("count")), cell_col)
    else:
        joined = salted_join(
            keyed, lookup.drop("count"), cell_col, spread_by=doc_id, sizes=lookup
        )
    sampled = joined.filter(
        deterministic_uniform(F.lit(seed), F.col(doc_id), F.col(cell_col))
        < F.col(prob_col)
    )
    return sampled.withColumn("probability", F.col(prob_col)).drop(cell_col, prob_col)


def rake_sampling_probabilities(
    docs: DataFrame,
    targets: Mapping[str, Target] = DEFAULT_TARGETS,
    token_fraction: float = 0.5,
    *,
    tokens: str = "n_tokens",
    tolerance: float = 1e-3,
    max_sweeps: int = 200,
    max_broadcast_levels: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return a row per cell: ``levels`` (a struct), ``documents``, ``tokens`` and ``probability``.

    The token budget is ``token_fraction`` of all tokens. ``targets`` splits it across each column's
    levels, using either a :class:`TemperedTarget` or per-level weights normalised over the levels
    that have tokens. A level without a weight gets no tokens, and null is treated as its own level.
    Null and negative token counts are treated as zero; a cell without tokens has probability zero.

    Sampling is without replacement, so a level is limited to the tokens it has. If targets
    conflict, the last column takes precedence. Raking converges when a sweep reallocates at most
    ``tolerance`` of the budget, and raises ``RuntimeError`` if that takes more than ``max_sweeps``.

    Columns with at most ``max_broadcast_levels`` levels use a broadcast join to avoid shuffling the
    cells. For higher-cardinality columns, skewed levels are salted.
    """
    if not targets or not 0 < token_fraction <= 1:
        raise ValueError(
            "mixing needs a target and a token fraction above 0 and up to 1"
        )
    keys = [f"level_{i}" for i in range(len(targets))]
    cells = materialize(
        docs.select(F.struct(*targets), F.greatest(F.col(tokens), F.lit(0)))
        .toDF("levels", "tokens")
        .groupBy("levels")
        .agg(F.count("*").alias("documents"), F.sum("tokens").alias("tokens"))
        .withColumns(
            {key: F.xxhash64(F.col("levels")[name]) for key, name in zip(keys, targets)}
        )
    )
    n_cells, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
    budget = token_fraction * (total_tokens or 0)

    raked = cells.withColumn(
        "weight", F.when(F.col("tokens") > 0, token_fraction).otherwise(0.0)
    )
    marginals = []
    for key, (name, target) in zip(keys, targets.items()):
        levels = _compute_level_targets(
            cells, key, F.col("levels")[name], target, budget
        )
        can_broadcast = (
            n_cells <= max_broadcast_levels or levels.count() <= max_broadcast_levels
        )
        marginals.append(marginal := _Marginal(key, levels, can_broadcast))
        raked = marginal.joined(
            raked, levels.select(key, F.col("goal").alias(f"goal_{key}"))
        )

    raked = materialize(raked)
    for _ in range(max_sweeps):
        raked, token_delta = _run_raking_sweep(raked, marginals)
        if token_delta <= tolerance * budget:
            probability = _sampling_probability().alias("probability")
            return raked.select("levels", "documents", "tokens", probability)
    raise RuntimeError(f"raking did not settle within {max_sweeps} sweeps")


def _sampling_probability() -> Column:
    return F.least(F.col("weight"), F.lit(1.0))


def _total(df: DataFrame, value: Column) -> float:
    return df.agg(F.sum(value)).first()[0] or 0


def _compute_level_targets(
    cells: DataFrame, key: str, level: Column, target: Target, budget: float
) -> DataFrame:
    """Return each level's target token count (``goal``) and number of cells (``count``)."""
    if isinstance(target, TemperedTarget):
        weight = F.pow(F.sum("tokens"), F.lit(target.exponent))
    elif any(share < 0 for share in target.values()):
        raise ValueError("target weights cannot be negative")
    else:
        share_exprs = [
            F.when(level.eqNullSafe(name), share) for name, share in target.items()
        ]
        weight = F.max(F.coalesce(*share_exprs, F.lit(0.0)))
    weight = F.when(F.sum("tokens") > 0, weight).otherwise(0.0).alias("weight")
    levels = materialize(cells.groupBy(key).agg(weight, F.count("*").alias("count")))
    scale = budget / (_total(levels, F.col("weight")) or 1)
    return levels.select(key, (F.col("weight") * scale).alias("goal"), "count")


def _run_raking_sweep(
    cells: DataFrame, marginals: Sequence[_Marginal]
) -> tuple[DataFrame, float]:
    """Fit each marginal once. Return the materialized cells and the number of tokens reallocated."""
    cells = cells.withColumn("before", _sampling_probability())
    for start in range(0, len(marginals), _MARGINALS_PER_PLAN):
        batch = marginals[start : start + _MARGINALS_PER_PLAN]
        cells = materialize(reduce(_fit_marginal, batch, cells))
    return cells, _total(
        cells, F.col("tokens") * F.abs(_sampling_probability() - F.col("before"))
    )


def _fit_marginal(cells: DataFrame, marginal: _Marginal) -> DataFrame:
    """Rescale each level's weights so that its uncapped cells close the gap to the target."""
    expected = F.col("tokens") * _sampling_probability()
    is_capped = F.col("weight") >= 1
    level_stats = cells.groupBy(marginal.key).agg(
        F.max(f"goal_{marginal.key}").alias("goal"),
        F.sum(expected).alias("expected"),
        F.sum(F.when(~is_capped, expected)).alias("free"),
        F.min(F.when(is_capped, F.col("weight"))).alias("lowest_capped"),
    )
    target = F.col("goal")
    total = F.col("expected")
    uncapped_total = F.col("free")
    uncapped_step = 1 + F.try_divide(target - total, uncapped_total)
    # If the capped cells alone exceed the target, some of them must be scaled below the cap.
    below_cap_step = F.try_divide(
        target, total * F.coalesce("lowest_capped", F.lit(1.0))
    )
    step = F.when(uncapped_step > 0, F.least(uncapped_step, F.lit(_MAX_STEP)))
    step = step.when(target < total, below_cap_step).otherwise(1.0)
    joined = marginal.joined(
        cells, level_stats.select(marginal.key, step.alias("step"))
    )
    weight = F.least(F.col("weight") * F.col("step"), F.lit(_MAX_WEIGHT))
    return joined.withColumn("weight", weight).drop("step")
