"""Pipeline from raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last return the ``documents`` schema, recomputing ``n_chars`` wherever the text changes. Extra
input columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide.llm import bpe, mixing, pii
from termtide.llm.corpus import read_corpus
from termtide.llm.line_frequency import apply_quality_rules
from termtide.llm.near_duplicates import drop_near_duplicates
from termtide.llm.pii_examples import generate_labelled_examples
from termtide.llm.queries import load_default_vocabulary
from termtide.workspace import materialize

_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's frequent lines; drop null, short, repetitive or heavily stripped texts."""
    return _replace_text(apply_quality_rules(docs).filter("kept"), "clean_text")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs.select(*_COLUMNS))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags. No rows are dropped."""
    model = pii.fit_pii_model(generate_labelled_examples(spark))
    return _replace_text(pii.redact_pii(docs, model), "redacted")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, balancing source, language and topic; null is its own category."""
    return mixing.mix_to_targets(mixing.with_tokens_and_topic(docs)).select(*_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``token_ids`` and ``n_tokens``; null text yields no tokens."""
    encoded = bpe.encode(docs, load_default_vocabulary())
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", n_tokens, "token_ids")


PIPELINE_STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("pii", redact),
    ("mixing", mix),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output for the next."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _replace_text(docs: DataFrame, column: str) -> DataFrame:
    unchanged = F.col(column).eqNullSafe(F.col("text"))
    n_chars = F.when(unchanged, F.col("n_chars")).otherwise(F.length(column))
    return docs.withColumns({"text": F.col(column), "n_chars": n_chars}).select(
        *_COLUMNS
    )
