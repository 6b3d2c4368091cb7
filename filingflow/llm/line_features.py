"""Structural line features for the quality model, with no language-specific vocabulary."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filingflow.llm.arrays import split_words

# ASCII character classes. All other bytes fall into one additional class.
_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".",
    ",;:'\"()-",
    "!?",
    "|",
    "#$%&*+/<=>@[\\]^_`{}~",
)
_UPPER, _FULL_STOP, _OTHER = 1, 4, len(_KINDS)
_KIND_OF_BYTE = np.array(
    [
        next((k for k, chars in enumerate(_KINDS) if chr(b) in chars), _OTHER)
        for b in range(256)
    ],
    np.uint8,
)
_SHORT_WORD_BYTES = 3

FEATURE_COUNT = _OTHER + 9


class Lines(NamedTuple):
    """Features of the non-blank lines in a batch of texts, in input order."""

    owners: np.ndarray
    """Index of the text that each line belongs to."""
    lengths: np.ndarray
    """Line lengths in code points, excluding leading and trailing whitespace."""
    features: np.ndarray
    """Feature matrix with one row per line and ``FEATURE_COUNT`` columns."""


def extract_line_features(texts: pa.Array) -> Lines:
    """Split texts on line feeds and compute features per non-blank line. Texts must be non-null."""
    split_texts = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(split_texts.flatten())
    is_non_blank = pc.greater(pc.binary_length(lines), 0)
    lines = lines.filter(is_non_blank)
    text_indices = pc.list_parent_indices(split_texts).filter(is_non_blank).to_numpy()
    lengths = pc.utf8_length(lines).to_numpy()
    if not len(lines):
        return Lines(text_indices, lengths, np.zeros((0, FEATURE_COUNT)))
    features = [
        np.log(lengths),
        _repeated_line_mask(lines, text_indices),
        *_character_features(lines),
        *_word_features(lines),
    ]
    return Lines(text_indices, lengths, np.column_stack(features))


def first_line_mask(text_indices: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first line of each text."""
    return np.diff(text_indices, prepend=-1) != 0


def with_neighbour_features(
    features: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Append the previous and next lines' features and a bias term to each line's features.

    At text boundaries, the line's own features replace those of the missing neighbour.
    """
    index = np.arange(len(text_indices))
    is_first = first_line_mask(text_indices)
    previous_index = index - ~is_first
    next_index = index + ~np.roll(is_first, -1)
    return np.column_stack(
        [
            features,
            features[previous_index],
            features[next_index],
            np.ones(len(text_indices)),
        ]
    )


def _repeated_line_mask(lines: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking lines that occur more than once in the same text."""
    line_keys = text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    _, inverse, counts = np.unique(line_keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _character_features(lines: pa.Array) -> list[np.ndarray]:
    """Compute the square root of each character class's byte fraction per line.

    Also flags lines that start with an uppercase letter and lines that end with a full stop.
    """
    byte_lengths = pc.binary_length(lines).to_numpy()
    end_offsets = np.cumsum(byte_lengths)
    char_classes = _KIND_OF_BYTE[
        np.frombuffer(lines.buffers()[2], np.uint8, end_offsets[-1])
    ]
    n_classes = _OTHER + 1
    bin_indices = (
        np.repeat(np.arange(len(lines)) * n_classes, byte_lengths) + char_classes
    )
    counts = np.bincount(bin_indices, minlength=len(lines) * n_classes).reshape(
        -1, n_classes
    )
    starts_with_upper = char_classes[end_offsets - byte_lengths] == _UPPER
    ends_with_full_stop = char_classes[end_offsets - 1] == _FULL_STOP
    return [
        np.sqrt(counts / byte_lengths[:, None]),
        starts_with_upper,
        ends_with_full_stop,
    ]


def _word_features(lines: pa.Array) -> list[np.ndarray]:
    """Compute log mean word length and ratios of short, distinct and immediately repeated words."""
    words, line_indices = split_words(lines)
    word_ids = words.indices.to_numpy()
    byte_lengths = pc.binary_length(words.dictionary).to_numpy()[word_ids]
    word_keys = line_indices * len(words.dictionary) + word_ids
    word_counts = np.bincount(line_indices)
    is_distinct = np.diff(np.sort(word_keys), prepend=-1) != 0
    repeats_previous = np.diff(word_keys, prepend=-1) == 0
    mean_length, *ratios = (
        np.bincount(line_indices, values) / word_counts
        for values in (
            byte_lengths,
            byte_lengths <= _SHORT_WORD_BYTES,
            is_distinct,
            repeats_previous,
        )
    )
    return [np.log(mean_length), *ratios]
