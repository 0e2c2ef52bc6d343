"""Tests for raking to target marginals and sampling with the resulting probabilities."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from termtide.llm import mixing, queries
from termtide.llm.mixing import TemperedTarget
from termtide.session import overriding
from tests.llm.support import (
    assert_clashing_columns_survive,
    assert_native_plan,
    documents,
    make_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows

SCHEMA = "doc_id bigint, source string, lang string, topic int, n_tokens bigint"
TARGETS = {
    "source": {"a": 2, "b": 1, "c": 1},
    "lang": {"en": 0.5, "de": 0.3, None: 0.2},
    "topic": {0: 1, 1: 1},
}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(4)

    def make_row(doc_id: int) -> tuple:
        source = rng.choices("abc", [7, 2, 1])[0]
        lang = rng.choices(
            ["en", "de", None], [6, 2, 2] if source == "a" else [2, 5, 3]
        )[0]
        return doc_id, source, lang, int(rng.random() < 0.3), rng.randrange(50, 150)

    return [make_row(doc_id) for doc_id in range(30_000)]


def test_raking_matches_reference_iterative_proportional_fitting(spark, rows):
    levels = [list(target) for target in TARGETS.values()]
    tokens = np.zeros([len(names) for names in levels])
    for _, *cell, count in rows:
        tokens[tuple(map(list.index, levels, cell))] += count
    fitted = tokens.copy()
    for _ in range(100):
        for axis, target in enumerate(TARGETS.values()):
            shares = np.array(list(target.values())) / sum(target.values())
            by_level = np.moveaxis(fitted, axis, -1)
            by_level *= 0.05 * tokens.sum() * shares / by_level.sum(axis=(0, 1))

    cells = mixing.rake_sampling_probabilities(
        table(spark, rows, SCHEMA), TARGETS, 0.05, tolerance=1e-5
    ).collect()
    assert len(cells) == tokens.size
    for cell in cells:
        index = tuple(map(list.index, levels, cell.levels))
        assert cell.probability == pytest.approx(
            fitted[index] / tokens[index], rel=1e-4
        )


def test_sample_matches_target_marginals_with_capped_probabilities(spark, rows):
    sample = mixing.mix_to_targets(table(spark, rows, SCHEMA), TARGETS, 0.33).collect()
    total_tokens = sum(row.n_tokens for row in sample)
    assert max(row.probability for row in sample) == 1
    assert total_tokens == pytest.approx(0.33 * sum(row[-1] for row in rows), rel=0.02)
    for column, target in TARGETS.items():
        shares = Counter()
        for row in sample:
            shares[row[column]] += row.n_tokens / total_tokens
        expected = {
            level: weight / sum(target.values()) for level, weight in target.items()
        }
        assert shares == pytest.approx(expected, abs=0.015)


def test_salted_and_broadcast_joins_produce_same_sample(spark, rows):
    docs = table(spark, rows, SCHEMA)
    targets = {"source": TemperedTarget()}
    salted = mixing.mix_to_targets(docs.repartition(5), targets, max_broadcast_cells=0)
    assert_same_rows(salted, mixing.mix_to_targets(docs, targets))


def test_raking_distributes_skewed_level_across_tasks(spark, beyond_broadcast):
    docs = spark.range(8_000).selectExpr(
        "id AS source", "IF(id % 10 = 0, 'de', 'en') AS lang", "100L AS n_tokens"
    )
    targets = {"source": TemperedTarget(1), "lang": {"en": 4, "de": 1}}
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        cells = mixing.rake_sampling_probabilities(
            docs, targets, 0.25, max_broadcast_levels=0
        )
    probabilities = dict(
        cells.select("levels.lang", "probability").distinct().collect()
    )
    assert probabilities == pytest.approx({"en": 0.2 / 0.9, "de": 0.5})
    assert (
        max(size for _, size in cells.groupBy(F.input_file_name()).count().collect())
        < 2_800
    )


def test_raking_supports_many_columns(spark):
    bit_columns = {f"bit_{n}": F.bit_get("id", F.lit(n)) for n in range(12)}
    docs = spark.range(2**12).withColumns({**bit_columns, "n_tokens": F.lit(10)})
    cells = mixing.rake_sampling_probabilities(
        docs, dict.fromkeys(bit_columns, {0: 0.45, 1: 0.55}), 0.1
    ).collect()
    assert len(cells) == 2**12
    for cell in cells:
        bit_count = sum(cell.levels)
        assert cell.probability == pytest.approx(
            0.1 * 1.1**bit_count * 0.9 ** (12 - bit_count)
        )


def test_rare_level_is_fully_sampled_and_unlisted_level_is_excluded(spark):
    rows = [(0, "a", None, 0, 900), (1, "b", None, 0, 10), (2, "c", None, 0, 90)]
    cells = mixing.rake_sampling_probabilities(
        table(spark, rows, SCHEMA), {"source": {"a": 1, "b": 1, "absent": 5}}
    )
    assert_same_rows(
        cells.select("levels.source", "probability"),
        [("a", 250 / 900), ("b", 1.0), ("c", 0.0)],
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    valid_rows = [
        (None, None, None, None, 5),
        (1, "a", "en", 0, 5),
        (1, "a", "en", 0, 5),
    ]
    zero_weight_rows = [(2, "b", "en", 0, None), (3, "b", "en", 0, -4)]
    docs = with_clashing_columns(table(spark, valid_rows + zero_weight_rows, SCHEMA))
    sample = mixing.mix_to_targets(
        docs, dict.fromkeys(TARGETS, TemperedTarget(1)), token_fraction=1
    )
    assert_same_rows(sample.select(*docs.columns[:5]), valid_rows)
    assert_clashing_columns_survive(sample)
    assert mixing.mix_to_targets(table(spark, [], SCHEMA)).collect() == []


def test_raises_when_raking_does_not_converge(spark, rows):
    with pytest.raises(RuntimeError, match="did not settle"):
        mixing.rake_sampling_probabilities(
            table(spark, rows, SCHEMA), TARGETS, max_sweeps=1
        )


def test_texts_with_same_vocabulary_get_same_topic(spark):
    long_text = make_text(100_000, 0)
    texts = [
        long_text,
        " ".join(sorted(long_text.split())) + " of it",
        "too few",
        "",
        None,
    ]
    tagged = sorted(mixing.with_tokens_and_topic(documents(spark, texts)).collect())
    assert [row.n_tokens for row in tagged] == [100_000, 100_002, 2, 0, 0]
    assert tagged[0].topic in range(8)
    assert [row.topic for row in tagged[1:]] == [tagged[0].topic, None, None, None]


def test_query_uses_native_plan_without_shuffling_text(spark, sample_folder):
    sample = queries.mixed_sample(spark, sample_folder)
    assert_native_plan(sample)
    assert (
        "Exchange hashpartitioning"
        not in sample._jdf.queryExecution().executedPlan().toString()
    )
    assert 0.3 < sample.filter("lang = 'en'").count() / sample.count() < 0.55
