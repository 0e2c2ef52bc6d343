"""Bags (multisets) of word shingles and their BagMinHash signatures (Ertl, 2018)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from termtide.llm.batches import lengths_to_offsets, concat_ranges

_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Arrival times are stored as integer ticks so that they do not depend on summation order.
_TIME_SCALE = 2.0**42
_MAX_TIME = np.iinfo(np.int64).max


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's lowercased word shingles, including duplicates.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    vocabulary = pc.utf8_lower(words.dictionary).cast(pa.binary())
    word_indices = words.indices.to_numpy()
    is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[word_indices]
    hashes = pd.util.hash_array(np.asarray(vocabulary, object), categorize=False)[
        word_indices[is_word]
    ]
    word_counts = np.diff(
        lengths_to_offsets(is_word)[
            lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        ]
    )

    # Zero-pad each text so that a short text still fills one shingle.
    offsets = lengths_to_offsets(word_counts + shingle_size)
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = hashes
    shingles = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_size):
        shingles = splitmix64(shingles + padded[shift : shift + len(shingles)])
    bag_sizes = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return [
        np.sort(shingles[start : start + size])
        for start, size in zip(offsets, bag_sizes)
    ]


def as_set(bag: np.ndarray) -> np.ndarray:
    """Convert a sorted bag to a set by giving each duplicate a distinct hash. The Jaccard
    similarity of two such sets equals the weighted Jaccard similarity of their bags."""
    occurrence_indices = np.arange(len(bag)) - np.searchsorted(bag, bag)
    return np.sort(
        (bag + occurrence_indices.astype(np.uint64) * _SPLITMIX_GAMMA).view(np.int64)
    )


@dataclass
class _PoissonProcesses:
    """Vectorized Poisson process state. Each process spans ``width`` weight levels of one element,
    of which the first ``reached`` are covered by the element's weight."""

    bag: np.ndarray
    seed: np.ndarray
    width: np.ndarray
    reached: np.ndarray
    time: np.ndarray

    def only(self, indices: np.ndarray) -> _PoissonProcesses:
        return _PoissonProcesses(*[values[indices] for values in vars(self).values()])


def compute_signatures(bags: list[np.ndarray], num_slots: int) -> np.ndarray:
    """Compute a signature of ``num_slots`` slots per sorted bag. Two signatures match in each slot
    independently, with probability equal to the weighted Jaccard similarity of their bags.

    Each weight level (1, 2, 3, ...) of each element has a unit-rate Poisson process whose points
    are assigned to random slots. A slot stores the earliest arrival time among the levels covered
    by the weights. To avoid iterating over every level, levels are grouped into dyadic ranges
    (1, 2, 3-4, 5-8, ...). Each range has a single process with the combined rate of its levels, and
    random bits bisect the range to assign each point to a level, so a weight w needs O(log w)
    processes. Points are generated in time order, so a process stops once it passes the maximum
    value in its bag's signature.
    """
    signatures = np.full((len(bags), num_slots), _MAX_TIME)
    active = _init_poisson_processes(bags)
    num_drawn = 0
    while len(active.bag):
        # Most processes stop after one point. Those of small bags run longer, so grow the batch.
        batch_size = 1 + num_drawn // 2
        counters = np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)
        time_bits = splitmix64(active.seed[:, None] + counters * _SPLITMIX_GAMMA)
        assignment_bits = splitmix64(time_bits + _SPLITMIX_GAMMA)
        uniform = ((time_bits >> np.uint64(11)) + 0.5) / 2.0**53
        interarrival_times = -np.log(uniform) * (_TIME_SCALE / active.width[:, None])
        arrival_times = active.time[:, None] + interarrival_times.astype(
            np.int64
        ).cumsum(axis=1)

        level = assignment_bits.view(np.int64) & (active.width[:, None] - 1)
        slot = (
            (assignment_bits >> np.uint64(32)) * np.uint64(num_slots) >> np.uint64(32)
        ).view(np.int64)
        accepted_times = np.where(
            level < active.reached[:, None], arrival_times, _MAX_TIME
        )
        np.minimum.at(
            signatures.ravel(),
            (active.bag[:, None] * num_slots + slot).ravel(),
            accepted_times.ravel(),
        )

        active.time, num_drawn = arrival_times[:, -1], num_drawn + batch_size
        active = active.only(
            np.flatnonzero(active.time < signatures.max(axis=1)[active.bag])
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, including the band index in the hash."""
    banded = signatures.view(np.uint64).reshape(
        len(signatures), num_bands, signatures.shape[1] // num_bands
    )
    keys = splitmix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(banded.shape[2]):
        keys = splitmix64(keys + banded[:, :, row])
    return keys.view(np.int64)


def _init_poisson_processes(bags: list[np.ndarray]) -> _PoissonProcesses:
    bag_sizes = np.array([len(bag) for bag in bags], np.int64)
    bag_indices = np.repeat(np.arange(len(bags)), bag_sizes)
    hashes = np.concatenate(bags)
    is_boundary = (np.diff(hashes) != 0) | (np.diff(bag_indices) != 0)
    run_starts = np.flatnonzero(np.concatenate([[len(hashes) > 0], is_boundary]))
    weights = np.diff(run_starts, append=len(hashes))

    # A weight w overlaps bit_length(w - 1) + 1 dyadic ranges.
    num_ranges = np.frexp(weights - 1)[1] + 1
    element_indices = np.repeat(np.arange(len(run_starts)), num_ranges)
    range_indices = concat_ranges(np.zeros(len(run_starts), np.int64), num_ranges)
    lower_bounds = (1 << range_indices) >> 1
    return _PoissonProcesses(
        bag=bag_indices[run_starts][element_indices],
        seed=splitmix64(
            hashes[run_starts][element_indices]
            ^ (range_indices.astype(np.uint64) * _SPLITMIX_GAMMA)
        ),
        width=np.maximum(lower_bounds, 1),
        reached=weights[element_indices] - lower_bounds,
        time=np.zeros(len(element_indices), np.int64),
    )
