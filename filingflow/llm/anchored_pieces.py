"""Minimizer-based text splitting that groups identical byte windows regardless of position.

A window's anchor is the start of its minimum-hash n-gram (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). It depends only on the window's content, so identical windows have the same
anchor at the same offset. Consecutive windows usually share an anchor; each such run is a piece.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from filingflow.llm.arrays import mix64
from filingflow.llm.suffix_sort import sort_suffixes, symbol_matrix

# Process long texts in chunks of this many windows to bound memory usage.
_CHUNK_SIZE = 1 << 16
_OFFSET_BITS = np.uint64(32)


class Pieces(NamedTuple):
    """Piece bounds, anchor offsets within each piece (``leads``) and anchor hashes."""

    begins: np.ndarray
    ends: np.ndarray
    leads: np.ndarray
    anchors: np.ndarray


def find_pieces(text: bytes, window_size: int) -> Iterator[Pieces]:
    """Split text into pieces so that each window of ``window_size`` bytes is in exactly one."""
    ngram_size = 1 << (max(window_size // 3, 1).bit_length() - 1)
    for offset in range(0, len(text) - window_size + 1, _CHUNK_SIZE):
        hashes = _gram_hashes(
            text[offset : offset + _CHUNK_SIZE + window_size - 1], ngram_size
        )
        anchor_positions = _minimizer_positions(hashes, window_size - ngram_size + 1)
        starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
        ends = np.append(starts[1:], len(anchor_positions)) + window_size - 1
        anchor_hashes = hashes[anchor_positions[starts]].view(np.int64)
        yield Pieces(
            starts + offset,
            ends + offset,
            anchor_positions[starts] - starts,
            anchor_hashes,
        )


def split_piece(
    piece: bytes, anchor_offset: int, window_size: int, band_width: int
) -> Iterator[tuple[int, bytes, int, bytes]]:
    """Partition a piece's windows by anchor offset into bands of ``band_width`` offsets.

    Yields each part's offset in the piece, its bytes, its anchor offset, and a grouping key built
    from the substring common to all windows in its band. Narrower bands give longer common
    substrings; at width 1 it is the entire window.
    """
    min_offset = anchor_offset - (len(piece) - window_size)
    for low in range(
        min_offset - min_offset % band_width, anchor_offset + 1, band_width
    ):
        high = low + band_width - 1
        start = anchor_offset - min(high, anchor_offset)
        end = anchor_offset - max(low, min_offset) + window_size
        common_bytes = piece[
            anchor_offset - low : max(anchor_offset - high + window_size, 0)
        ]
        yield start, piece[start:end], anchor_offset - start, b"%d:%b" % (
            low,
            common_bytes,
        )


def find_shared_spans(
    pieces: Sequence[bytes],
    anchor_offsets: np.ndarray,
    group_ids: np.ndarray,
    window_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's byte span covered by windows shared with another piece in its group.

    Sorts the suffixes starting at the anchors and the reversed prefixes before them. Two windows
    with the same anchor offset are equal if their pieces match far enough in both directions,
    i.e. they fall in the same longest common prefix (LCP) interval in both sort orders. All
    windows in a piece overlap, so the shared ones form a single span, which is empty if there are
    none. ``group_ids`` must be sorted in ascending order.
    """
    suffixes = symbol_matrix(
        [piece[anchor:] for piece, anchor in zip(pieces, anchor_offsets)]
    )
    reversed_prefixes = symbol_matrix(
        [piece[:anchor][::-1] for piece, anchor in zip(pieces, anchor_offsets)]
    )
    suffix_order, suffix_lcp = sort_suffixes(suffixes, group_ids)
    prefix_order, prefix_lcp = sort_suffixes(reversed_prefixes, group_ids)
    suffix_ranks = np.argsort(suffix_order)
    prefix_ranks = np.argsort(prefix_order)
    min_offsets = window_size - np.count_nonzero(suffixes, axis=1)
    starts = np.zeros(len(pieces), np.int64)
    ends = np.zeros(len(pieces), np.int64)
    for offset in range(anchor_offsets.max(initial=-1) + 1):
        candidates = np.flatnonzero(
            (min_offsets <= offset) & (offset <= anchor_offsets)
        )
        suffix_intervals = np.cumsum(suffix_lcp < window_size - offset)[
            suffix_ranks[candidates]
        ]
        prefix_intervals = np.cumsum(prefix_lcp < offset)[prefix_ranks[candidates]]
        window_keys = suffix_intervals * (len(pieces) + 1) + prefix_intervals
        _, window_ids, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        matches = candidates[counts[window_ids] > 1]
        starts[matches] = anchor_offsets[matches] - offset
        ends[matches] = np.maximum(ends[matches], starts[matches] + window_size)
    return starts, ends


def _gram_hashes(text: bytes, ngram_size: int) -> np.ndarray:
    """Hash the byte n-gram at each position. ``ngram_size`` must be a power of two."""
    span = min(ngram_size, 8)
    words = np.ndarray(len(text) - span + 1, f"<u{span}", text, strides=(1,))
    hashes = mix64(words.astype(np.uint64))
    while span < ngram_size:
        hashes = mix64(hashes[:-span]) + hashes[span:]
        span *= 2
    return hashes


def _minimizer_positions(hashes: np.ndarray, hashes_per_window: int) -> np.ndarray:
    """Return the sliding-window argmin of the hashes' high bits, taking the leftmost on ties."""
    keys = hashes >> _OFFSET_BITS << _OFFSET_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    while span < hashes_per_window:
        step = min(span, hashes_per_window - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    return keys.astype(np.uint32).astype(np.int64)
