"""Exact per-document text statistics and two basic quality rules, computed without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtide.llm.columns import (
    WORD_PATTERN,
    fields,
    bind_once,
    text_or_empty,
    with_derived_columns,
    split_words,
)

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NGRAM_SIZE = 3
_POSITION_BITS = 32


def with_text_statistics(
    docs: DataFrame,
    text_col: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add :data:`STATISTICS` and ``base_failed``, which flags short or repetitive texts.

    ``word_chars`` counts the code points in words and ``n_symbols`` counts the characters
    ``#*$%&|<>``. ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by repeated trigrams. Null or empty text gets zero
    counts and fails. Each row is evaluated independently, in O(n log n) time for n words.
    """
    text = text_or_empty(text_col)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_stats(words: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            bind_once(
                lines, lambda array: F.size(array) - F.size(F.array_distinct(array))
            ),
            _count_covered_words(_find_repeated_ngram_starts(words)),
        )
        return F.struct(
            *[n.cast("long").alias(name) for n, name in zip(counts, STATISTICS)]
        )

    with_stats = with_derived_columns(
        docs, bind_once(split_words(text_col), compute_stats), fields(*STATISTICS)
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    return with_stats.withColumn("base_failed", failed)


def _find_repeated_ngram_starts(words: Column) -> Column:
    """Return the start positions of repeated n-grams in ascending order.

    Sorting integers that pack each n-gram's hash and position rules out most n-grams cheaply. The
    remaining candidates are compared as text, so hash collisions cannot affect the result.
    """

    def pack_ngram(word: Column, start: Column) -> Column:
        next_words = [F.get(words, start + offset) for offset in range(1, _NGRAM_SIZE)]
        return F.shiftleft(F.xxhash64(word, *next_words), _POSITION_BITS).bitwiseOR(
            start
        )

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        ngram = F.concat_ws(
            " ", *[F.get(words, start + offset) for offset in range(_NGRAM_SIZE)]
        )
        return F.struct(ngram.alias("window"), start.alias("start"))

    # The last two n-grams are truncated. Each has a unique word count, so they never repeat.
    candidates = _find_duplicates(
        F.transform(words, pack_ngram), lambda n: F.shiftright(n, _POSITION_BITS)
    )
    repeated = _find_duplicates(
        F.transform(candidates, unpack_ngram), lambda item: item["window"]
    )
    return F.sort_array(repeated["start"])


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with duplicate keys. Sorting the items must also order them by key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i + 1)))
            | (key(item) == key(F.get(sorted_items, i - 1))),
        )

    return bind_once(F.sort_array(items), keep_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(positions: Column) -> Column:
        return F.transform(
            positions,
            lambda start, i: F.least(
                start - F.get(positions, i - 1), F.lit(_NGRAM_SIZE)
            ),
        )

    return F.aggregate(
        bind_once(starts, count_newly_covered), F.lit(0), lambda acc, x: acc + x
    )
