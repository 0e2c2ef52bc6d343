"""Remove boilerplate lines, such as menus and footers, that repeat across a host's documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtide.llm.columns import (
    WORD_PATTERN,
    select_before_explode,
    fingerprint,
    bind_once,
    text_or_empty,
)
from termtide.llm.joins import with_lookup_columns, salted_join
from termtide.llm.text_statistics import with_text_statistics
from termtide.workspace import materialize


@dataclass(frozen=True)
class LineFrequencyThresholds:
    """Thresholds for removing frequent lines and flagging documents that lose too much text.

    A line's maximum document frequency is ``host_share`` of its host's documents, clamped between
    ``least_documents`` and ``most_documents``. A document is flagged as ``depleted`` if the removed
    lines account for more than ``removed_share`` of its characters.
    """

    least_documents: int = 5
    host_share: float = 0.005
    most_documents: int = 1_000
    removed_share: float = 0.5

    def for_host(self, doc_count: Column) -> Column:
        """Return a line's maximum document frequency on a host with ``doc_count`` documents."""
        uncapped_limit = F.greatest(
            doc_count * self.host_share, F.lit(self.least_documents)
        )
        return F.least(uncapped_limit, F.lit(self.most_documents))


def apply_quality_rules(
    docs_df: DataFrame,
    thresholds: LineFrequencyThresholds = LineFrequencyThresholds(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Add text statistics, line removal results and a ``kept`` flag for rows that pass both."""
    lines_df = materialize(_hash_lines(docs_df, text, host))
    flagged_df = _apply_line_removal(
        with_text_statistics(docs_df, text), lines_df, thresholds, doc_id, text, host
    )
    return flagged_df.withColumn("kept", ~(F.col("base_failed") | F.col("depleted")))


def remove_frequent_lines(
    docs_df: DataFrame,
    thresholds: LineFrequencyThresholds = LineFrequencyThresholds(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Add ``clean_text``, ``n_removed_lines``, ``removed_chars`` and ``depleted`` to every row.

    Lines are normalized to lowercase letters, so footers match even if dates, counters or
    punctuation differ. Lines without letters are compared verbatim. Rows with the same text and
    host count as one document regardless of id, so duplicates do not inflate line frequencies and
    all get the same result. Blank lines and lines exactly at the threshold are kept. Null hosts are
    grouped as one host. Null or empty text is returned unchanged and is not flagged as depleted.

    Only hashes are shuffled for counting. Text is shuffled once, and only if the caller selects it.
    Large groups of duplicates are salted by id to avoid skew in that shuffle.
    """
    lines_df = materialize(_hash_lines(docs_df, text, host))
    return _apply_line_removal(docs_df, lines_df, thresholds, doc_id, text, host)


def _document_key(text: str, host: str) -> Column:
    return fingerprint(F.col(host), text_or_empty(text))


def _summarize_removed_lines(
    lines_df: DataFrame, thresholds: LineFrequencyThresholds
) -> DataFrame:
    """Return the removed line ``numbers`` and total ``chars`` per affected document ``key``."""
    frequent_df = materialize(_find_frequent_lines(lines_df, thresholds))
    matched_df = salted_join(
        lines_df, frequent_df.select("line"), "line", spread_by="row", sizes=frequent_df
    )
    return (
        matched_df.select("key", "number", "chars")
        .distinct()
        .groupBy("key")
        .agg(F.collect_list("number").alias("numbers"), F.sum("chars").alias("chars"))
    )


def _apply_line_removal(
    docs_df: DataFrame,
    lines_df: DataFrame,
    thresholds: LineFrequencyThresholds,
    doc_id: str,
    text: str,
    host: str,
) -> DataFrame:
    def build_outputs(removed: Column) -> dict[str, Column]:
        clean_text = _remove_lines(F.col(text), removed["numbers"])
        return {
            "clean_text": F.when(removed.isNull(), F.col(text)).otherwise(clean_text),
            "n_removed_lines": F.coalesce(
                F.array_size(removed["numbers"]), F.lit(0)
            ).cast("long"),
            "removed_chars": F.coalesce(removed["chars"], F.lit(0)),
            "depleted": F.coalesce(removed["chars"] > F.col("depleted"), F.lit(False)),
        }

    removals_df = _summarize_removed_lines(
        lines_df.filter(F.col("line").isNotNull()), thresholds
    )
    key_counts_df = lines_df.filter("number = 0").groupBy("key").count()
    # Compute the removed-character limit before the join to avoid shuffling the text just for it.
    with_limit_df = docs_df.withColumn(
        "depleted", F.length(text) * thresholds.removed_share
    )
    return with_lookup_columns(
        with_limit_df,
        _document_key(text, host),
        removals_df,
        build_outputs,
        spread_by=doc_id,
        sizes=key_counts_df,
    )


def _hash_lines(docs_df: DataFrame, text: str, host: str) -> DataFrame:
    """Hash each non-blank line. Always include each row's first line, with a null hash if blank."""
    lines_df = select_before_explode(
        docs_df,
        key=_document_key(text, host),
        host=F.xxhash64(host),
        lines=F.split(text_or_empty(text), "\n"),
    ).select("key", "host", F.posexplode("lines").alias("number", "text"))
    letters = F.lower(F.regexp_replace("text", r"[^\p{L}\p{M}]+", ""))
    normalized = bind_once(
        letters, lambda x: F.when(x != "", x).otherwise(F.col("text"))
    )
    has_word = F.col("text").rlike(WORD_PATTERN)
    return lines_df.filter((F.col("number") == 0) | has_word).select(
        "key",
        F.monotonically_increasing_id().alias("row"),
        "host",
        "number",
        F.when(has_word, F.xxhash64("host", normalized)).alias("line"),
        F.length("text").alias("chars"),
    )


def _find_frequent_lines(
    lines_df: DataFrame, thresholds: LineFrequencyThresholds
) -> DataFrame:
    """Return the hash and occurrence ``count`` of each line that exceeds its host's threshold."""
    doc_count = F.count_distinct("key")
    candidates_df = (
        lines_df.groupBy("host", "line")
        .agg(doc_count.alias("documents"), F.count("*").alias("count"))
        .filter(
            F.col("documents")
            > min(thresholds.least_documents, thresholds.most_documents)
        )
    )
    host_limits_df = lines_df.groupBy("host").agg(
        thresholds.for_host(doc_count).alias("limit")
    )
    joined_df = salted_join(
        materialize(candidates_df), host_limits_df, "host", spread_by="line"
    )
    return joined_df.filter(F.col("documents") > F.col("limit")).select("line", "count")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def concat_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.concat_ws("\n", F.transform(remaining_indices, lambda i: lines[i]))

    return bind_once(F.split(text, "\n"), concat_remaining_lines)
