"""Tests for incremental secret scanning and the scan ledger. All credentials are fake."""

from __future__ import annotations

import hashlib
import re
from dataclasses import replace
from random import Random

import pytest

from termtide.llm import queries
from termtide.llm.secret_rules import (
    BASE_RULES,
    DEFAULT_RULES,
    FORMAT_RULES,
    SecretRule,
)
from termtide.llm.secret_scans import read_ledger, scan_versions
from tests.llm.support import (
    assert_native_plan,
    documents,
    write_dataset,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows

SCHEMA = "path string, version int, content string"
LEAK = "🙂 password = 'hunter22'"
CLEAN = "nothing here"
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


@pytest.fixture
def ledger(tmp_path) -> str:
    return str(tmp_path / "ledger")


def collect_findings(scan) -> list[tuple]:
    return [
        (row.path, row.version, tuple(map(tuple, row.secrets)))
        for row in scan.findings.collect()
    ]


def test_blob_is_scanned_once_and_reported_for_every_occurrence(spark, ledger):
    history = [("a", 1, LEAK), ("a", 2, CLEAN), ("copy", 1, LEAK)]
    first = scan_versions(table(spark, history, SCHEMA), ledger)
    assert (first.scanned_blobs, first.scanned_pairs) == (2, 2 * len(DEFAULT_RULES))

    updated_history = table(spark, [*history, ("a", 3, LEAK), ("b", 1, "new")], SCHEMA)
    second = scan_versions(updated_history, ledger)
    third = scan_versions(updated_history, ledger)
    assert (second.scanned_blobs, third.scanned_blobs) == (1, 0)
    spans = (("assign", 2, 22),)
    expected = [
        ("a", 1, spans),
        ("a", 2, ()),
        ("copy", 1, spans),
        ("a", 3, spans),
        ("b", 1, ()),
    ]
    assert_same_rows(collect_findings(third), expected)
    assert "hunter22" not in str(read_ledger(spark, ledger).collect())


def test_reruns_only_changed_rules_and_excludes_stale_findings(spark, ledger):
    versions = table(spark, [("a", 1, LEAK), ("a", 2, CLEAN)], SCHEMA)
    scan_versions(versions, ledger, BASE_RULES)
    new_rules = [
        replace(BASE_RULES[0], min_length=9),
        *BASE_RULES[1:],
        SecretRule("word", "here"),
    ]
    scan = scan_versions(versions, ledger, new_rules)
    assert (scan.scanned_blobs, scan.scanned_pairs) == (2, 4)
    assert_same_rows(
        collect_findings(scan), [("a", 1, ()), ("a", 2, (("word", 8, 12),))]
    )
    assert scan_versions(versions, ledger, BASE_RULES).scanned_pairs == 0


def test_duplicate_ledger_entries_are_reported_once(spark, ledger):
    versions = table(spark, [("a", 1, LEAK)], SCHEMA)
    before = collect_findings(scan_versions(versions, ledger))
    read_ledger(spark, ledger).write.mode("append").parquet(ledger)
    assert collect_findings(scan_versions(versions, ledger)) == before


def test_each_format_rule_matches_full_secret(spark, ledger):
    filler = "Xy7Z" * 9
    secrets = {
        "private_key": f"-----BEGIN RSA PRIVATE KEY-----\n{filler}\n-----END RSA PRIVATE KEY-----",
        "jwt": f"eyJ{filler}.eyJ{filler}.{filler}",
        "github_token": f"ghp_{filler}",
        "slack_token": f"xoxb-{filler}",
        "google_key": f"AIza{filler[:35]}",
        "stripe_key": f"sk_live_{filler}",
        "bearer": f"Bearer {filler}",
        "url_password": "://jo:opensesame@",
    }
    assert list(secrets) == [rule.kind for rule in FORMAT_RULES]
    versions = table(
        spark, [(kind, 1, f"a {text} b") for kind, text in secrets.items()], SCHEMA
    )
    expected = [
        (kind, 1, ((kind, 2, 2 + len(text)),)) for kind, text in secrets.items()
    ]
    assert_same_rows(collect_findings(scan_versions(versions, ledger)), expected)


def test_handles_edge_case_rows_and_text_with_many_secrets(spark, ledger):
    hex_text = f"{'ab' * 12} " * 30_000
    rows = [
        (None, None, None),
        ("a", 1, ""),
        ("b", 1, LEAK),
        ("b", 1, LEAK),
        ("b", 1, hex_text),
    ]
    scan = scan_versions(with_clashing_columns(table(spark, rows, SCHEMA)), ledger)
    hex_spans = tuple(
        ("hex", start, start + 24) for start in range(0, len(hex_text), 25)
    )
    leaks = [("b", 1, (("assign", 2, 22),))] * 2
    assert_same_rows(
        collect_findings(scan),
        [(None, None, ()), ("a", 1, ()), *leaks, ("b", 1, hex_spans)],
    )
    assert scan.scanned_blobs == 3


def test_empty_input_scans_no_blobs(spark, ledger):
    scan = scan_versions(table(spark, [], SCHEMA), ledger)
    assert (collect_findings(scan), scan.scanned_blobs, scan.scanned_pairs) == (
        [],
        0,
        0,
    )


def test_query_uses_native_plan_and_matches_brute_force(spark, tmp_path):
    rng = Random(5)
    fragments = [
        *"=: \"'\n🙂éK",
        "Token",
        "API_key",
        "ſecret",
        "abc123",
        "0f" * 11,
        "AKIA",
        "Z9" * 4,
    ]
    texts = [None, "", *["".join(rng.choices(fragments, k=80)) for _ in range(400)]]
    result = queries.secret_spans(
        spark, write_dataset(documents(spark, texts), tmp_path)
    )
    for text, row in zip(texts, sorted(result.collect()), strict=True):
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        serialized = ",".join(
            f"{k}:{start}:{end}" for k, start, end in sorted(spans, key=lambda s: s[1])
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )
    assert_native_plan(result)
