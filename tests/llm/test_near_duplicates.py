"""Tests for BagMinHash signatures and near-duplicate clustering."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from termtide.llm import bag_minhash, queries
from termtide.llm.components import connected_components
from termtide.llm.corpus import read_corpus
from termtide.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from termtide.llm.prefix_filter import merge_similar_components
from tests.llm.support import (
    assert_clashing_columns_survive,
    documents,
    make_text,
    table,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, to_tuples


def shingle_counts(text: str) -> Counter:
    tokens = text.lower().split()
    return Counter(
        tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return intersection / (left.total() + right.total() - intersection)


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    bags = {
        n: Counter({hash(k): v for k, v in shingle_counts(text).items()})
        for n, text in texts.items()
    }
    sizes = {n: bag.total() for n, bag in bags.items()}
    candidates = [
        (a, b) for a, b in combinations(bags, 2) if 0.79 < sizes[a] / sizes[b] < 1.26
    ]
    return reference_components(
        bags,
        [(a, b) for a, b in candidates if weighted_jaccard(bags[a], bags[b]) >= 0.8],
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 1}, {1: 3}),
        ({1: 5, 2: 1}, {1: 6, 2: 2}),
        ({1: 700, 2: 3}, {1: 1_000, 3: 90}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1_000), 1)),
        ({n: 1 + n % 7 for n in range(50)}, {n: 1 + n % 5 for n in range(50)}),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other):
    def make_bags(weights: dict) -> list[np.ndarray]:
        elements = np.repeat(list(weights), list(weights.values())).astype(np.uint64)
        return [
            np.sort(bag_minhash.splitmix64(elements + np.uint64(10_000 * trial)))
            for trial in range(300)
        ]

    matches = bag_minhash.compute_signatures(
        make_bags(one), 128
    ) == bag_minhash.compute_signatures(make_bags(other), 128)
    expected = weighted_jaccard(Counter(one), Counter(other))
    variance = expected * (1 - expected)
    assert matches.mean() == pytest.approx(
        expected, abs=4 * (variance / matches.size) ** 0.5
    )
    assert matches.mean(axis=1).var() == pytest.approx(variance / 128, rel=0.3)


def test_signatures_are_batch_independent_and_shingle_sets_preserve_similarity():
    texts = [
        "a b",
        " A\tb\n",
        "",
        "x " * 90,
        "x " * 70 + make_text(9, 0),
        make_text(3_000, 0),
    ]
    bags = bag_minhash.build_shingle_bags(pa.array(texts), 5)
    batched = bag_minhash.compute_signatures(bags, 64)
    for text, signature in zip(texts, batched):
        unbatched = bag_minhash.compute_signatures(
            bag_minhash.build_shingle_bags(pa.array([text]), 5), 64
        )
        assert (unbatched[0] == signature).all()
    for a, b in combinations(range(len(texts)), 2):
        left, right = (set(bag_minhash.as_set(bags[n])) for n in (a, b))
        expected = weighted_jaccard(shingle_counts(texts[a]), shingle_counts(texts[b]))
        assert len(left & right) / len(left | right) == expected


@pytest.mark.parametrize("edges_per_task", [100, 1_000_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = Random(8)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *[(999, leaf) for leaf in range(500, 999)], (7, 7)]
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(170)]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        table(spark, edges, "one bigint, other bigint"), edges_per_task
    )
    assert_same_rows(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )


def test_prefix_filter_preserves_components_and_limits_comparisons_in_large_clusters(
    spark,
):
    rng = Random(9)
    sets = [set(rng.sample(range(16), rng.randint(7, 12))) for _ in range(60)]
    sets += [
        {*range(100, 170), *range(1_000 * n, 1_000 * n + 12)} for n in range(1, 200)
    ]

    def make_variant(base: range, num_edits: int) -> set[int]:
        replaced = rng.sample(base, num_edits)
        return {
            rng.getrandbits(60) if shingle in replaced else shingle for shingle in base
        }

    sets += [
        make_variant(range(200, 220), rng.choice([1, 2, 2, 2])) for _ in range(400)
    ]
    base_index = len(sets)
    sets += [
        set(range(300, 400)),
        *[make_variant(range(300, 400), 10) for _ in range(800)],
    ]
    compared_pairs = []

    def filter_similar_pairs(pairs) -> list[tuple]:
        return [
            (a, b)
            for a, b in pairs
            if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
        ]

    def verify_pairs(pairs):
        compared_pairs.extend(candidates := to_tuples(pairs))
        return table(
            spark, filter_similar_pairs(candidates), "one bigint, other bigint"
        )

    nodes = table(
        spark, enumerate(map(sorted, sets)), "node bigint, shingles array<bigint>"
    )
    actual = merge_similar_components(
        nodes, table(spark, [], "node bigint, root bigint"), 0.8, verify_pairs
    )
    expected = reference_components(
        range(len(sets)), filter_similar_pairs(combinations(range(len(sets)), 2))
    )
    assert_same_rows(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )
    # The last cluster has 320,000 pairs the filter cannot prune, but is connected via its base set.
    assert sum(min(pair) >= base_index for pair in compared_pairs) < 20 * 800


@pytest.mark.usefixtures("beyond_broadcast")
@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(bands=12, band_rows=1)]
)
def test_clusters_match_brute_force_near_similarity_threshold(spark, similarity):
    rng, texts = Random(10), []
    for group_id in range(6):
        for _ in range(40):
            edited = words(120, group_id)
            for _ in range(rng.randrange(1, 5)):
                edited[rng.randrange(0, 120, 12)] = rng.choice(["red", "green"])
            texts.append(" ".join(edited))
    texts += [
        f"{make_text(100, 'passage')} {make_text(30, n)}" for n in range(100, 200)
    ]
    texts += [
        make_text(104, "edge"),
        make_text(84, "edge"),
        make_text(104, "below"),
        make_text(83, "below"),
    ]
    texts += ["ha " * 100, "ha " * 90, "ha " * 50]
    actual = cluster_near_duplicates(documents(spark, texts), similarity)
    expected = brute_force_clusters(dict(enumerate(texts)))
    sizes = Counter(expected.values())
    assert_same_rows(
        actual, [(n, root, sizes[root], n == root) for n, root in expected.items()]
    )


def test_deduplication_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    long_text = make_text(150_000, 0)
    rows = [
        (4, None),
        (3, ""),
        (5, " "),
        (6, "Two words"),
        (6, "Two words"),
        (None, "two  WORDS"),
    ]
    rows += [
        (None, "alone"),
        (7, "one"),
        (7, "other"),
        (9, long_text),
        (8, f"{long_text} and more"),
    ]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(table(spark, rows, "doc_id bigint, text string"))
    )
    assert_same_rows(
        deduplicated.select("doc_id", "text"), [rows[n] for n in (1, 2, 3, 6, 7, 8, 10)]
    )
    assert_clashing_columns_survive(deduplicated)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_folder):
    texts = dict(to_tuples(read_corpus(spark, sample_folder).select("doc_id", "text")))
    actual = queries.duplicate_classes(spark, sample_folder).select(
        "doc_id", "class_id"
    )
    assert_same_rows(actual, brute_force_clusters(texts).items())
