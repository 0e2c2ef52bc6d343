"""Tests for byte-pair encoding and decoding, using the tokenizers library as the reference."""

from __future__ import annotations

import hashlib
import json
import os
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termtide.llm import bpe, queries
from termtide.llm.bpe_merging import SHORT_WORD_BYTES, MergeTable, merge_words
from termtide.llm.bpe_vocabulary import Vocabulary
from termtide.llm.corpus import read_corpus
from tests.llm.support import (
    assert_clashing_columns_survive,
    documents,
    make_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 ​﻿\0?!.'_-07٣½",
    *[
        "'s",
        "'LL",
        "the",
        "aaaa",
        "Straße",
        "İ",
        "ΟΔΟΣ",
        "é",
        "́",
        "ǅ",
        "한국",
        "漢字",
    ],
    *["🙂", "\U0001fae0", "ࢗ", "Ᲊ", "\U00011f00"],
    *["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "</w>"],
]
# Merge rules for base tokens 0 and 1, as (left, right, merged) in priority order.
MERGES = [(0, 0, 2), (0, 1, 3), (2, 2, 4), (1, 3, 5), (2, 0, 6)]


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 2 * SHORT_WORD_BYTES), st.randoms()), max_size=5)
)
def test_merge_words_matches_reference_for_short_and_long_words(word_specs):
    def apply_merges(word: list[int]) -> list[int]:
        for left, right, token in MERGES:
            for i in range(len(word) - 1):
                if word[i : i + 2] == [left, right]:
                    return apply_merges([*word[:i], token, *word[i + 2 :]])
        return word

    words = [
        Random(rng.random()).choices([0, 0, 1], k=length) for length, rng in word_specs
    ]
    lengths = np.array([len(word) for word in words], np.int64)
    merge_table = MergeTable(np.array(MERGES, np.int32))
    tokens, counts = merge_words(
        np.array(sum(words, []), np.int32), lengths, merge_table
    )
    assert tokens.tolist() == sum(map(apply_merges, words), [])
    assert counts.tolist() == [len(apply_merges(word)) for word in words]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    rng = Random(7)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(3_000)
    ]
    characters = map(chr, (*range(0xD800), *range(0xE000, 0x20000)))
    texts += [f"a{character}b é{character}̣" for character in characters]
    texts += [
        None,
        "",
        "a" * 100_000,
        make_text(3_000, 0).replace(" ", ""),
        make_text(300_000, 1),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    vocabulary = Vocabulary.load(tokenizer_file(name))
    result = bpe.decode(
        bpe.encode(documents(spark, texts), vocabulary), vocabulary
    ).toArrow()
    result = result.sort_by("doc_id").to_pydict()

    non_null_texts = [text or "" for text in texts]
    expected_ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch(non_null_texts, add_special_tokens=False)
    ]
    assert [
        t
        for t, actual, expected in zip(
            texts, result["token_ids"], expected_ids, strict=True
        )
        if actual != expected
    ] == []
    assert result["decoded"] == tokenizer.decode_batch(
        expected_ids, skip_special_tokens=False
    )
    if vocabulary.decodes_bytes:
        assert result["decoded"] == non_null_texts


def test_handles_null_empty_and_invalid_input(spark):
    vocabulary = Vocabulary.load(tokenizer_file("byte_bpe_50k.json"))
    rows = [(None,), ([],), ([64, None, -1, 10**6, 65],), ([64, 127],), ([64, 127],)]
    decoded_df = bpe.decode(
        with_clashing_columns(table(spark, rows, "token_ids array<int>")), vocabulary
    )
    assert_same_rows(
        decoded_df.select("decoded"), [("",), ("",), ("ab",), ("a�",), ("a�",)]
    )
    assert_clashing_columns_survive(bpe.encode(decoded_df, vocabulary, text="decoded"))

    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    assert (
        bpe.decode(bpe.encode(invalid_utf8_df, vocabulary), vocabulary).first().decoded
        == "a�"
    )
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_load_rejects_unsupported_normalizer(tmp_path):
    spec = json.loads(
        Path(tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="unsupported normaliser"):
        Vocabulary.load(tmp_path / "other.json")


def test_token_digests_match_reference_tokenizer(spark, sample_folder):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    expected = []
    for row in read_corpus(spark, sample_folder).collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        texts = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *[hashlib.sha256(t.encode()).hexdigest() for t in texts],
            )
        )
    assert_same_rows(queries.token_digests(spark, sample_folder), expected)
