"""Load a BPE vocabulary from a ``tokenizer.json`` file and pre-tokenize text into words."""

from __future__ import annotations

import json
import unicodedata
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import regex
from tokenizers import Tokenizer

# Default pre-tokenization pattern for byte-level tokenizers that do not specify their own.
_BYTE_LEVEL_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The only supported normalizer sequence: apply NFC, collapse whitespace, then lowercase.
_SUPPORTED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

_NON_LATIN_PATTERN = regex.compile("[^\x00-\u021f]")
_IRREGULAR_WHITESPACE_PATTERN = regex.compile(r"\s{2,}|[^\S ]")


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens indexed by id, with merges as (left, right, merged) id rows in rank order.

    ``inner_ids`` and ``final_ids`` map each byte to its non-final and word-final token id.
    """

    tokens: list[str]
    merges: np.ndarray
    inner_ids: np.ndarray
    final_ids: np.ndarray
    special_ids: dict[str, int]
    word_pattern: regex.Pattern
    decodes_bytes: bool
    normalizer: object
    pre_tokenizer: object

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a local tokenizer file. Raise ``ValueError`` if it uses unsupported features."""
        raw_json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(raw_json)
        hf_tokenizer = Tokenizer.from_str(raw_json)
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ids = model["vocab"] | special_ids
        tokens = [""] * (max(ids.values()) + 1)
        for token, token_id in ids.items():
            tokens[token_id] = token
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        suffix = model.get("end_of_word_suffix") or ""
        return cls(
            tokens=tokens,
            merges=np.array(merges, np.int32).reshape(-1, 3),
            inner_ids=np.array([ids[symbol] for symbol in byte_symbols()], np.int32),
            final_ids=np.array(
                [ids[symbol + suffix] for symbol in byte_symbols()], np.int32
            ),
            special_ids=special_ids,
            word_pattern=regex.compile(_word_pattern(spec["pre_tokenizer"])),
            decodes_bytes=spec["decoder"] is not None,
            normalizer=hf_tokenizer.normalizer,
            pre_tokenizer=hf_tokenizer.pre_tokenizer,
        )

    def words(self, text: str) -> list[str]:
        """Split text into normalized words, keeping each special token verbatim as one word."""
        if not any(token in text for token in self.special_ids):
            return self._ordinary_words(text)
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        segments = regex.split(f"({'|'.join(map(regex.escape, longest_first))})", text)
        return [
            word
            for i, segment in enumerate(segments)
            for word in ([segment] if i % 2 else self._ordinary_words(segment))
        ]

    def _ordinary_words(self, text: str) -> list[str]:
        if _has_post_unicode_3_2_chars(text):
            # These characters vary by Unicode version, so use the slower Hugging Face components.
            text = self.normalizer.normalize_str(text) if self.normalizer else text
            pre_tokens = self.pre_tokenizer.pre_tokenize_str(text)
            return [text[start:end] for _, (start, end) in pre_tokens]
        if self.normalizer:
            # Match per-character lowercasing, which never produces the word-final sigma.
            lowercased = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            text = (
                _IRREGULAR_WHITESPACE_PATTERN.sub(" ", lowercased)
                if self.word_pattern.search(" ")
                else lowercased
            )
        return self.word_pattern.findall(text)


def byte_symbols() -> list[str]:
    """Return the byte-to-character table. Visible bytes map to themselves, others to U+0100 on."""
    fallback_code_points = iter(range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return [
        chr(byte if is_visible[byte] else next(fallback_code_points))
        for byte in range(256)
    ]


def _has_post_unicode_3_2_chars(text: str) -> bool:
    return not text.isascii() and any(
        unicodedata.ucd_3_2_0.category(character) == "Cn"
        and not unicodedata.category(character).startswith("S")
        for character in set(_NON_LATIN_PATTERN.findall(text))
    )


def _word_pattern(pre_tokenizer: dict | None) -> str:
    match pre_tokenizer:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return _BYTE_LEVEL_WORD_PATTERN
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            return pattern
    raise ValueError("the tokenizer has an unsupported pre-tokenizer")


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    normalizer = spec["normalizer"]
    decoder = spec["decoder"]
    options = ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    checks = {
        "model": model["type"] == "BPE" and not any(map(model.get, options)),
        "normaliser": normalizer is None
        or normalizer.get("normalizers") == _SUPPORTED_NORMALIZERS,
        "decoder": decoder is None or decoder["type"] == "ByteLevel",
        "added token": not any(
            token[flag] for token in spec["added_tokens"] for flag in flags
        ),
    }
    for component, is_supported in checks.items():
        if not is_supported:
            raise ValueError(f"the tokenizer has an unsupported {component}")
