"""Tests for the corpus pipeline. The documents and the email address are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from termtide.llm import bpe
from termtide.llm.queries import load_default_vocabulary
from termtide.workspace import materialize
from tests.llm.support import (
    documents,
    make_text,
    write_dataset,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows

STAGES = dict(corpus_pipeline.PIPELINE_STAGES)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    bodies = [make_text(100, n) for n in range(200)]
    bodies[0] += " jo@example.org"
    texts_to_drop = ["too short", "again " * 80, None, bodies[1], f"{bodies[2]} indeed"]
    docs = documents(
        spark, [*[f"{body}\nRead our newsletter" for body in bodies], *texts_to_drop]
    )
    results, df = {}, docs
    for name, stage in STAGES.items():
        results[name] = df = materialize(stage(spark, df, str(tmp_path)))
    *filtered, encoded = results.values()
    assert all(result.dtypes == docs.dtypes for result in filtered)

    def collect_texts(stage_name: str) -> dict[int, str]:
        rows = results[stage_name].collect()
        assert all(row.n_chars == len(row.text) for row in rows)
        return {row.doc_id: row.text for row in rows}

    clean_texts = dict(enumerate(bodies))
    assert collect_texts("quality_rules") == clean_texts | {
        203: texts_to_drop[3],
        204: texts_to_drop[4],
    }
    assert collect_texts("near_dedup") == clean_texts
    assert collect_texts("pii") == clean_texts | {0: f"{make_text(100, 0)} [EMAIL]"}
    assert (
        75 < len(collect_texts("mixing")) < 125
        and collect_texts("mixing").items() <= collect_texts("pii").items()
    )
    expected = bpe.encode(results["mixing"], load_default_vocabulary())
    assert sorted(encoded.select("doc_id", "token_ids").collect()) == sorted(
        expected.select("doc_id", "token_ids").collect()
    )
    pipeline_output = corpus_pipeline.run(spark, write_dataset(docs, tmp_path))
    assert_same_rows(pipeline_output.drop("token_ids"), encoded.drop("token_ids"))


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, name):
    duplicate_row = (1, make_text(60, 1), "en", "a", 0)
    rows = [
        (None,) * 5,
        (2, "", None, "a", 0),
        duplicate_row,
        duplicate_row,
        (None, make_text(50_000, 0), *[None] * 3),
    ]
    docs = table(spark, rows, "documents")
    result = STAGES[name](spark, with_clashing_columns(docs), str(tmp_path))
    expected_counts = {"quality_rules": {3}, "near_dedup": {3}, "mixing": {2, 3}}
    assert result.count() in expected_counts.get(name, {5})
    assert name == "bpe" or result.dtypes == docs.dtypes
    assert STAGES[name](spark, documents(spark, []), str(tmp_path)).collect() == []
