"""Arrow and NumPy helpers used inside executor tasks."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target slice size, which limits the memory used by arrays with one element per input byte.
_SLICE_BYTES = 1 << 20


def slice_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about 1 MB without splitting any text. Texts must not be null."""
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = lengths_to_offsets(sizes)[:-1] // _SLICE_BYTES
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(texts)]
    for start, stop in itertools.pairwise(bounds):
        yield texts[start:stop]


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace, returning the words in order and their parent indices."""
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    parent_indices = pc.list_parent_indices(token_lists).filter(is_nonempty)
    return words.filter(is_nonempty).dictionary_encode(), parent_indices.to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` between consecutive ``offsets`` into one binary value."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(
    packed: pa.ChunkedArray, dtype: type[np.generic]
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into values and offsets. Inverse of ``pack``."""
    values = np.frombuffer(b"".join(packed.to_numpy()), dtype)
    return (
        values,
        lengths_to_offsets(pc.binary_length(packed).to_numpy()) // values.itemsize,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit values."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed
