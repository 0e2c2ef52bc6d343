"""Vectorized byte-pair encoding (BPE) merges over batches of words, using contiguous rank arrays."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd

from termtide.llm.batches import lengths_to_offsets

# Scanning for the minimum rank is quadratic in word length, so longer words use a heap.
SHORT_WORD_BYTES = 96

_DELETED = -1


class MergeTable:
    """Lookup table from a token pair to its merge rank and merged token id."""

    def __init__(self, merges: np.ndarray):
        self.unranked = len(merges)
        self.merged = merges[:, 2]
        self._pairs = pd.Index(self._key(merges[:, 0], merges[:, 1]))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair. Pairs with no merge rule rank last."""
        indices = self._pairs.get_indexer(self._key(left, right).ravel()).astype(
            np.int32
        )
        return np.where(indices < 0, self.unranked, indices).reshape(left.shape)

    def rank(self, left: int, right: int) -> int:
        key = left << 32 | right
        return self._pairs.get_loc(key) if key in self._pairs else self.unranked

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


def merge_words(
    symbols: np.ndarray, lengths: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to concatenated words and return the token ids and per-word token counts.

    ``symbols`` holds one token id per byte. Short words with the same number of subwords are
    stacked in a matrix, with a second matrix holding the rank of each adjacent pair. Each step
    merges the lowest-ranked pair in every row (leftmost on ties) and recomputes the two adjacent
    ranks. The rows are then one column narrower and are batched with the words of that length.
    """
    offsets = lengths_to_offsets(lengths)
    tokens = np.full(len(symbols), _DELETED, np.int32)
    for word_idx in np.flatnonzero(lengths > SHORT_WORD_BYTES):
        merged = _merge_long_word(
            symbols[offsets[word_idx] : offsets[word_idx + 1]], table
        )
        tokens[offsets[word_idx] : offsets[word_idx] + len(merged)] = merged

    max_width = int(lengths[lengths <= SHORT_WORD_BYTES].max(initial=1))
    starts = np.empty(0, np.int64)
    subwords = np.empty((0, max_width), np.int32)
    ranks = np.empty((0, max_width - 1), np.int32)
    for width in range(max_width, 0, -1):
        new_starts = offsets[:-1][lengths == width]
        unmerged = symbols[new_starts[:, None] + np.arange(width)]
        starts = np.concatenate([starts, new_starts])
        subwords = np.concatenate([subwords, unmerged])
        ranks = np.concatenate([ranks, table.ranks(unmerged[:, :-1], unmerged[:, 1:])])

        done = ranks.min(axis=1, initial=table.unranked) == table.unranked
        tokens[starts[done, None] + np.arange(width)] = subwords[done]
        if width > 1:
            starts = starts[~done]
            subwords, ranks = _merge_lowest_rank_pair(
                subwords[~done], ranks[~done], table
            )

    valid_mask = tokens != _DELETED
    return tokens[valid_mask], np.diff(lengths_to_offsets(valid_mask)[offsets])


def _merge_lowest_rank_pair(
    subwords: np.ndarray, ranks: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    rows = np.arange(len(subwords))
    merge_pos = ranks.argmin(axis=1)
    before_merge = np.arange(ranks.shape[1]) < merge_pos[:, None]
    subwords = np.where(before_merge, subwords[:, :-1], subwords[:, 1:])
    subwords[rows, merge_pos] = table.merged[ranks[rows, merge_pos]]
    ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
    for adjacent_pos in (merge_pos - 1, merge_pos):
        in_bounds = (adjacent_pos >= 0) & (adjacent_pos < ranks.shape[1])
        row = rows[in_bounds]
        col = adjacent_pos[in_bounds]
        ranks[row, col] = table.ranks(subwords[row, col], subwords[row, col + 1])
    return subwords, ranks


def _merge_long_word(symbols: np.ndarray, table: MergeTable) -> list[int]:
    """Merge one word using a heap and a linked list, in the same order as the vectorized path."""
    length = len(symbols)
    subwords = [*symbols.tolist(), _DELETED]
    prev_pos = list(range(-1, length))
    next_pos = list(range(1, length + 1))
    ranks = [*table.ranks(symbols[:-1], symbols[1:]).tolist(), table.unranked]
    heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank != table.unranked]
    heapq.heapify(heap)
    while heap:
        rank, pos = heapq.heappop(heap)
        if ranks[pos] != rank:
            continue
        right = next_pos[pos]
        subwords[pos], subwords[right], ranks[right] = (
            int(table.merged[rank]),
            _DELETED,
            table.unranked,
        )
        next_pos[pos] = next_pos[right]
        prev_pos[next_pos[pos]] = pos
        for left in (prev_pos[pos], pos) if prev_pos[pos] >= 0 else (pos,):
            ranks[left] = table.rank(subwords[left], subwords[next_pos[left]])
            if ranks[left] != table.unranked:
                heapq.heappush(heap, (ranks[left], left))
    return [subword for subword in subwords if subword != _DELETED]
