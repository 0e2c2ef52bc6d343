"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

1. Compute a BagMinHash signature for each text map-side, and collapse exact duplicates to one node.
2. Bucket the nodes by LSH band. Compare each node only with its bucket's hub (the smallest node id)
   using exact multiset overlap, then compute connected components over the verified edges.
3. Skip buckets whose nodes are all in one component. Run an exact prefix filter on the nodes of the
   unresolved buckets to find every remaining edge between components.

This avoids both capping bucket sizes and generating all pairs within a bucket.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtide.llm import bag_minhash
from termtide.llm.batches import lengths_to_offsets, chunked_udf
from termtide.llm.columns import fingerprint, unique_column_name, text_or_empty
from termtide.llm.components import connected_components, with_roots
from termtide.llm.joins import broadcast_if_small, join_key_summary, salted_join
from termtide.llm.prefix_filter import ROUNDING_TOLERANCE, merge_similar_components
from termtide.workspace import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and LSH banding parameters.

    A pair with similarity s shares no bucket with probability ``(1 - s ** band_rows) ** bands``.
    The default false negative rate is 3 in a million at the threshold and 7 in a billion at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document: its id, ``class_id``, ``class_size`` and ``is_representative``.

    A cluster is a connected component of similar texts. Its representative has the smallest id,
    which becomes the ``class_id``; null ids sort last, and ties are broken by a hash of the text.
    Duplicate rows count as one document. Texts without words match only their exact duplicates, and
    null text is treated as empty.
    """
    clusters = _build_clusters(docs, similarity, doc_id, text)
    return clusters.select(
        F.col("id").alias(doc_id), "class_id", "class_size", "is_representative"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate ``docs`` to one representative row per :func:`cluster_near_duplicates` cluster."""
    clusters = _build_clusters(docs, similarity, doc_id, text)
    duplicates = clusters.filter(~F.col("is_representative") | (F.col("rows") > 1))
    key_col = unique_column_name(docs, "key")
    duplicates = materialize(
        duplicates.select(F.col("key").alias(key_col), "is_representative")
    )

    keyed = docs.withColumn(key_col, _key(F.col(doc_id), _content_hash(text)))
    deduplicated = keyed.join(
        broadcast_if_small(duplicates.select(key_col)), key_col, "left_anti"
    )
    representative_keys = duplicates.filter("is_representative").select(key_col)
    if not representative_keys.isEmpty():
        representative_rows = keyed.join(
            broadcast_if_small(representative_keys), key_col, "left_semi"
        )
        deduplicated = deduplicated.union(representative_rows.dropDuplicates([key_col]))
    return deduplicated.drop(key_col)


def _content_hash(text: str) -> Column:
    return fingerprint(text_or_empty(text))


def _key(doc_id: Column, content_hash: Column) -> Column:
    return fingerprint(doc_id, F.hex(content_hash))


def _build_clusters(
    docs: DataFrame, similarity: SimilarityConfig, doc_id: str, text: str
) -> DataFrame:
    texts = docs.select(
        F.col(doc_id).alias("id"),
        _content_hash(text).alias("content"),
        F.make_valid_utf8(text_or_empty(text)).alias("text"),
    ).withColumn("key", _key(F.col("id"), F.col("content")))
    bands_udf = chunked_udf(
        lambda chunk: _compute_band_arrays(chunk, similarity), "array<bigint>"
    )
    signatures = materialize(
        texts.withColumn("bands", bands_udf(F.col("text"))).drop("text")
    )

    # Materialize the nodes so that their generated ids stay stable even if executors are lost.
    distinct_texts = signatures.groupBy("content").agg(
        F.min("key").alias("key"),
        F.first("bands").alias("bands"),
        F.count("*").alias("count"),
    )
    nodes = materialize(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )
    roots = _find_components(texts, nodes, similarity)

    content_roots = with_roots(nodes, roots).select("content", "root")
    documents = signatures.groupBy("key", "id", "content").agg(
        F.count("*").alias("rows")
    )
    members = materialize(
        salted_join(documents, content_roots, "content", spread_by="key", sizes=nodes)
    )
    representative = F.min(F.struct(F.isnull("id"), "id", "key"))
    clusters = members.groupBy("root").agg(
        representative.alias("first"), F.count("*").alias("class_size")
    )
    return salted_join(members, clusters, "root", spread_by="key").select(
        "key",
        "id",
        "rows",
        F.col("first.id").alias("class_id"),
        "class_size",
        (F.col("key") == F.col("first.key")).alias("is_representative"),
    )


def _find_components(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    members = materialize(_find_bucket_members(nodes))
    sets = materialize(_build_shingle_sets(texts, nodes, members, similarity))
    candidate_pairs = members.filter("node != hub").select("node", "hub").distinct()
    verify = partial(_verify_candidate_pairs, sets=sets, threshold=similarity.threshold)
    roots = connected_components(verify(candidate_pairs))

    unresolved = materialize(_find_unresolved_nodes(members, roots))
    if unresolved.isEmpty():
        return roots
    unresolved_sets = sets.join(broadcast_if_small(unresolved), "node", "left_semi")
    return merge_similar_components(
        unresolved_sets, roots, similarity.threshold, verify
    )


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-node bucket, with its ``count`` and minimum node, ``hub``."""
    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("count")
    )
    shared_buckets = materialize(buckets.filter(F.col("count") > 1))
    return join_key_summary(entries, shared_buckets, "bucket", spread_by="node")


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute shingle sets for the nodes that share a bucket. This scans the texts again."""
    candidates = nodes.join(
        broadcast_if_small(members.select("node")), "node", "left_semi"
    )
    candidate_texts = texts.join(
        broadcast_if_small(materialize(candidates.select("key", "node"))), "key"
    )
    shingles_udf = chunked_udf(
        lambda chunk: _compute_shingle_arrays(chunk, similarity), "array<bigint>"
    )
    deduplicated = candidate_texts.select("node", "text").dropDuplicates(["node"])
    return deduplicated.select("node", shingles_udf(F.col("text")).alias("shingles"))


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the node pairs whose exact Jaccard similarity is at least ``threshold``."""
    joined = pairs = materialize(pairs.toDF("one", "other"))
    endpoints = pairs.select(F.explode(F.array("one", "other")).alias("node"))
    degrees = materialize(endpoints.groupBy("node").count())
    sets = sets.join(broadcast_if_small(degrees), "node", "left_semi")
    for join_key, salt_col in (("one", "other"), ("other", "one")):
        lookup = sets.toDF(join_key, f"{join_key}_set")
        sizes = degrees.toDF(join_key, "count")
        joined = salted_join(joined, lookup, join_key, spread_by=salt_col, sizes=sizes)
    # For intersection size s, s / (total - s) >= t is equivalent to s * (1 + t) >= t * total.
    min_overlap = (F.size("one_set") + F.size("other_set")) * threshold / (
        1 + threshold
    ) - ROUNDING_TOLERANCE
    matches = joined.filter(
        F.size(F.array_intersect("one_set", "other_set")) >= min_overlap
    )
    return matches.select("one", "other")


def _find_unresolved_nodes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the non-hub nodes of buckets with a pair that is neither compared nor connected."""
    non_hubs = members.filter((F.col("node") != F.col("hub")) & (F.col("count") > 2))
    member_roots = materialize(with_roots(non_hubs.select("bucket", "node"), roots))
    unresolved_buckets = materialize(
        member_roots.groupBy("bucket")
        .agg(
            (F.min("root") != F.max("root")).alias("divided"),
            F.count("*").alias("count"),
        )
        .filter("divided")
    )
    return join_key_summary(
        member_roots, unresolved_buckets, "bucket", spread_by="node"
    ).select("node")


def _compute_band_arrays(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    bags = bag_minhash.build_shingle_bags(texts, similarity.shingle_words)
    signatures = bag_minhash.compute_signatures(
        bags, similarity.bands * similarity.band_rows
    )
    non_empty = np.array([len(bag) > 0 for bag in bags])
    keys = bag_minhash.compute_band_keys(signatures[non_empty], similarity.bands)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(non_empty * similarity.bands), keys.ravel()
    )


def _compute_shingle_arrays(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    sets = list(
        map(
            bag_minhash.as_set,
            bag_minhash.build_shingle_bags(texts, similarity.shingle_words),
        )
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(shingles) for shingles in sets]), np.concatenate(sets)
    )
