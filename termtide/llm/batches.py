"""Utilities for applying a function to an Arrow column in chunks of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1_000_000


def iter_chunk_slices(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of consecutive rows whose total size, excluding the last, is below ``limit``."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to a string or array column with no nulls.

    ``func`` receives chunks of about 1 MB, split on row boundaries, which bounds its memory usage
    regardless of the session's Arrow batch size.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(_byte_sizes(batch)):
                yield func(batch[chunk_slice])

    return F.arrow_udf(apply, return_type)


def _byte_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_nested(values.type):
        return (
            pc.list_value_length(values).to_numpy() * values.type.value_type.byte_width
        )
    return pc.binary_length(values).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
