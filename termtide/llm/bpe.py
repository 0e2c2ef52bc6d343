"""Byte-pair encoding and decoding of a column. Rows are processed independently, with no shuffle."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtide.llm.batches import lengths_to_offsets, chunked_udf, concat_ranges
from termtide.llm.bpe_merging import MergeTable, merge_words
from termtide.llm.bpe_vocabulary import Vocabulary, byte_symbols
from termtide.llm.columns import text_or_empty, with_derived_columns


def encode(
    df: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add a column of token IDs, without truncation. Null or empty text yields an empty array.

    No special tokens are inserted, but any that appear in the text are mapped to their IDs. Invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    merge_table = MergeTable(vocabulary.merges)
    encode_udf = chunked_udf(
        lambda texts: _encode(texts, vocabulary, merge_table), "array<int>"
    )
    return with_derived_columns(
        df,
        encode_udf(F.make_valid_utf8(text_or_empty(text))),
        lambda ids: {output_col: ids},
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column of text decoded from token ID arrays, including special tokens.

    If the vocabulary has a byte-level decoder, the original text is restored; otherwise tokens are
    joined with spaces. Null and unknown IDs are skipped, and a null array is treated as empty.
    """
    token_bytes = _spellings(vocabulary)
    separator = b"" if vocabulary.decodes_bytes else b" "
    decode_udf = chunked_udf(
        lambda id_lists: _decode(id_lists, token_bytes, separator), "string"
    )
    id_lists = F.coalesce(ids_col, F.array())
    return with_derived_columns(
        df, decode_udf(id_lists), lambda decoded: {output_col: decoded}
    )


def _encode(
    texts: pa.Array, vocabulary: Vocabulary, merge_table: MergeTable
) -> pa.Array:
    """Encode a batch of texts, applying BPE merges once per distinct word."""
    words_by_text = [vocabulary.words(text) for text in texts.to_pylist()]
    words = pa.array(
        list(chain.from_iterable(words_by_text)), pa.string()
    ).dictionary_encode()
    tokens, token_counts = merge_words(
        *_words_to_symbols(words.dictionary, vocabulary), merge_table
    )

    word_indices = words.indices.to_numpy()
    ids = tokens[
        concat_ranges(
            lengths_to_offsets(token_counts)[word_indices], token_counts[word_indices]
        )
    ]
    word_offsets = lengths_to_offsets(
        np.array([len(text_words) for text_words in words_by_text])
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(token_counts[word_indices])[word_offsets], ids
    )


def _words_to_symbols(
    words: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return one symbol ID per byte and each word's length. A special token is a single symbol."""
    special_indices = pc.index_in(words, pa.array(vocabulary.special_ids, pa.string()))
    is_special = special_indices.is_valid()
    masked_words = pc.if_else(is_special, "?", words)
    lengths = pc.binary_length(masked_words).to_numpy()
    last_indices = lengths_to_offsets(lengths)[1:] - 1

    word_bytes = np.frombuffer(
        masked_words.buffers()[2] or b"", np.uint8, lengths.sum()
    )
    symbols = vocabulary.inner_ids[word_bytes]
    symbols[last_indices] = vocabulary.final_ids[word_bytes[last_indices]]
    special_ids = np.array(list(vocabulary.special_ids.values()), np.int32)
    symbols[last_indices[np.asarray(is_special)]] = special_ids[
        special_indices.drop_null().to_numpy()
    ]
    return symbols, lengths


def _spellings(vocabulary: Vocabulary) -> pa.Array:
    symbol_to_byte = {symbol: byte for byte, symbol in enumerate(byte_symbols())}

    def token_to_bytes(token: str) -> bytes:
        if vocabulary.decodes_bytes and symbol_to_byte.keys() >= set(token):
            return bytes(map(symbol_to_byte.get, token))
        return token.encode()

    return pa.array(
        [token_to_bytes(token) or None for token in vocabulary.tokens], pa.binary()
    )


def _decode(id_lists: pa.Array, token_bytes: pa.Array, separator: bytes) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = token_bytes.take(pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes))))
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
    valid_offsets = lengths_to_offsets(np.asarray(tokens.is_valid()))
    valid_tokens = pa.ListArray.from_arrays(valid_offsets[offsets], tokens.drop_null())
    joined = pc.binary_join(valid_tokens, separator).to_pylist()
    return pa.array([data.decode(errors="replace") for data in joined], pa.string())
