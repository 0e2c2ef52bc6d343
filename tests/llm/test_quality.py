"""Tests for text statistics and frequent-line removal."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from termtide.llm import queries
from termtide.llm.line_frequency import (
    LineFrequencyThresholds,
    apply_quality_rules,
    remove_frequent_lines,
)
from termtide.llm.text_statistics import STATISTICS, with_text_statistics
from termtide.session import overriding
from tests.llm.support import (
    assert_clashing_columns_survive,
    assert_native_plan,
    run_reference_sql,
    documents,
    make_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows

TWO_DOCUMENT_LIMITS = LineFrequencyThresholds(least_documents=2, host_share=0)


def reference_statistics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, t in enumerate(trigrams)
        if trigram_counts[t] > 1
        for offset in range(3)
    }
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    counts = (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 50 or 2 * len(repeated_positions) > len(words)


def make_source_documents(spark, rows: list[tuple]):
    return table(spark, rows, "doc_id bigint, source string, text string")


def test_statistics_match_brute_force(spark):
    rng = Random(2)
    fragments = [
        "a",
        "b",
        "é🙂",
        "#<",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\v",
        "\xa0",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(300)]
    texts += [
        None,
        "",
        " \n ",
        "a",
        "a a",
        "a a a",
        "a a a a",
        make_text(49, 0),
        make_text(50, 0),
    ]
    texts += [f"{make_text(150_000, 1)} {make_text(10, 1)}", "again " * 50_000]
    actual = with_text_statistics(documents(spark, texts))
    expected = [(n, *reference_statistics(text or "")) for n, text in enumerate(texts)]
    assert_same_rows(actual.select("doc_id", *STATISTICS, "base_failed"), expected)


def test_removes_line_only_on_hosts_where_frequency_exceeds_threshold(spark):
    footers = ["© 2021 Some Firm.", "(2022) some firm", "SOME  FIRM!"]
    rows = [
        (n, "a", f"{make_text(9, n)}\n\n{footer}\n{n}")
        for n, footer in enumerate(footers)
    ]
    rows += [(n, "b", f"{make_text(9, n)}\nSome firm\nSome firm") for n in (3, 4)]
    rows += [(n, None, f"---\n{make_text(9, n)}\n---") for n in (5, 6, 7)]
    cleaned = remove_frequent_lines(
        make_source_documents(spark, rows), TWO_DOCUMENT_LIMITS
    )
    assert_same_rows(
        cleaned.select("clean_text", "n_removed_lines", "removed_chars", "depleted"),
        [
            *[
                (f"{make_text(9, n)}\n\n{n}", 1, len(footers[n]), False)
                for n in range(3)
            ],
            *[(text, 0, 0, False) for _, _, text in rows[3:5]],
            *[(make_text(9, n), 2, 6, False) for n in (5, 6, 7)],
        ],
    )


def test_threshold_scales_with_host_size_up_to_maximum(spark):
    texts = [
        f"{make_text(9, n)}\n{'often' if n < 11 else 'seldom' if n < 21 else n}"
        for n in range(100)
    ]

    def count_modified_docs(max_documents: int) -> int:
        thresholds = LineFrequencyThresholds(
            least_documents=2, host_share=0.1, most_documents=max_documents
        )
        return (
            remove_frequent_lines(documents(spark, texts), thresholds)
            .filter("n_removed_lines > 0")
            .count()
        )

    assert (count_modified_docs(1_000), count_modified_docs(9)) == (11, 21)


def test_rejects_document_when_over_half_of_text_is_removed(spark):
    menu = make_text(60, "menu")
    bodies = [make_text(61, 0), make_text(60, 1)[:-1], make_text(59, 2)]
    result = apply_quality_rules(
        documents(spark, [f"{menu}\n{text}" for text in bodies]), TWO_DOCUMENT_LIMITS
    )
    assert_same_rows(
        result.select("doc_id", "base_failed", "kept"),
        [(0, False, True), (1, False, True), (2, False, False)],
    )


def test_duplicates_and_nulls_do_not_trigger_line_removal(spark):
    text = make_text(60, 0)
    rows = [
        *[(n, "a", text) for n in (1, 2, 3, 3, None)],
        (4, "a", None),
        (5, None, ""),
    ]
    result = apply_quality_rules(
        with_clashing_columns(make_source_documents(spark, rows)), TWO_DOCUMENT_LIMITS
    )
    expected = [(doc_id, doc_text, bool(doc_text)) for doc_id, _, doc_text in rows]
    assert_same_rows(result.select("doc_id", "clean_text", "kept"), expected)
    assert_clashing_columns_survive(result)
    assert_same_rows(apply_quality_rules(result, TWO_DOCUMENT_LIMITS), result)


@pytest.mark.parametrize(
    ("copied", "cleaned"),
    [("a copy\nfooter", "a copy"), ("a copy", "a copy"), (None, None)],
)
def test_large_duplicate_group_does_not_skew_partitions(
    spark, beyond_broadcast, copied, cleaned
):
    unique_texts = [make_text(3, n) for n in range(1_000)]
    docs = documents(
        spark, [copied] * 3_000 + [f"{text}\nfooter" for text in unique_texts]
    )
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows = (
            remove_frequent_lines(docs)
            .select("clean_text", F.spark_partition_id())
            .collect()
        )
    text_counts, partition_sizes = map(Counter, zip(*rows))
    assert text_counts == Counter([cleaned] * 3_000 + unique_texts)
    assert max(partition_sizes.values()) < 0.35 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_query_uses_native_plan_and_matches_reference_sql(spark, sample_folder):
    actual = queries.quality_verdicts(spark, sample_folder)
    assert_same_rows(
        actual, run_reference_sql(queries.quality_verdicts, sample_folder, "documents")
    )
    assert_native_plan(actual)
