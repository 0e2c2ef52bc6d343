"""Queries that run the corpus operators with default settings on the tables in a data directory."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide.llm import bpe, licenses, mixing, pii, search, warc
from termtide.llm.bpe_vocabulary import Vocabulary
from termtide.llm.corpus import read_corpus
from termtide.llm.line_frequency import apply_quality_rules
from termtide.llm.near_duplicates import cluster_near_duplicates
from termtide.llm.pii_candidates import BASE_KINDS
from termtide.llm.pii_examples import generate_labelled_examples
from termtide.llm.secret_rules import BASE_RULES
from termtide.llm.secret_scans import scan_versions
from termtide.llm.text_statistics import STATISTICS
from termtide.workspace import fresh_folder


def load_default_vocabulary(folder: str | None = None) -> Vocabulary:
    """``word_bpe_49k.json`` from a folder, by default the one that ``TOKENIZER_DIR`` names."""
    return Vocabulary.load(
        Path(folder or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, frequent-line removal counts and quality flags."""
    return apply_quality_rules(read_corpus(spark, sf_dir)).select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "removed_chars",
        "depleted",
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, from both strict format matches and the model."""
    model = pii.fit_pii_model(generate_labelled_examples(spark))
    redacted = pii.redact_pii(read_corpus(spark, sf_dir), model)
    base_spans = F.filter("pii", lambda span: span["base"])
    return redacted.select(
        "doc_id", *_span_report_columns(F.col("pii"), base_spans, BASE_KINDS)
    )


def mixed_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing across sources, languages and topics."""
    return mixing.mix_to_targets(
        mixing.with_tokens_and_topic(read_corpus(spark, sf_dir))
    )


def secret_spans(
    spark: SparkSession, sf_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Return each document's secret spans, creating a new scan ledger if none is given."""
    ledger_path = ledger_path or fresh_folder(spark, "secrets")
    scan = scan_versions(
        read_corpus(spark, sf_dir), ledger_path, place=["doc_id"], content="text"
    )
    kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("secrets", lambda span: span["kind"].isin(kinds))
    return scan.findings.select(
        "doc_id", *_span_report_columns(F.col("secrets"), base_spans, kinds)
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each id divisible by 50."""
    vectors = search.quantize(read_corpus(spark, sf_dir, "embeddings"))
    return search.top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = load_default_vocabulary()
    encoded = bpe.encode(read_corpus(spark, sf_dir), vocabulary)
    serialized_ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's declared license where a template match confirms the classifier."""
    matches = licenses.scan_licenses(
        read_corpus(spark, sf_dir), licenses.fit_license_model(spark)
    )
    return matches.withColumn("families", F.concat_ws(",", "families"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to deduplicated WARC archives in working storage and read their records back."""
    pages = read_corpus(spark, sf_dir, "pages")
    manifest = warc.write_archives(pages, fresh_folder(spark, "warc"))
    resolved = warc.resolve_revisits(warc.read_archives(manifest, with_payloads=False))
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near-duplicates."""
    return cluster_near_duplicates(read_corpus(spark, sf_dir))


def _span_report_columns(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    def serialize_spans(array: Column) -> Column:
        formatted = F.transform(
            array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", formatted)

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return [
        *[count_base_spans(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]
