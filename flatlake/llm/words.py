"""Vectorized 64-bit hashing of words and word shingles for batches of texts."""

from __future__ import annotations

import itertools
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from flatlake.llm.arrays import (
    sizes_to_offsets,
    enumerate_lists,
    sum_lists,
    mix64,
    generate_hash_multipliers,
)

SPACE = ord(" ")

# The columns of a 96-bit fingerprint. The collision probability among a trillion distinct values is 1 in 100,000.
FINGERPRINT_COLUMNS = ["print_high", "print_low"]
FINGERPRINT_SCHEMA = "print_high bigint, print_low int"

_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A to Z and maps the ASCII ``separators`` to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


WHITESPACE_SPLIT_TABLE = build_translation_table(string.whitespace)
PUNCTUATION_SPLIT_TABLE = build_translation_table(
    string.whitespace + string.punctuation
)


class Words(NamedTuple):
    """The hashed words of a batch of texts. Byte offsets refer to the texts joined by newlines."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Convert word ranges to text indices and start and end byte offsets within each text.

        A range includes its trailing whitespace, except at the end of its text.
        """
        text_indices = np.searchsorted(self.bounds, starts, "right") - 1
        end_bytes = np.where(
            ends < self.bounds[text_indices + 1],
            np.append(self.starts, 0)[ends],
            self.ends[ends - 1],
        )
        return (
            text_indices,
            self.starts[starts] - self.text_starts[text_indices],
            end_bytes - self.text_starts[text_indices],
        )


def split_words(texts: Sequence[bytes], table: bytes = WHITESPACE_SPLIT_TABLE) -> Words:
    """Normalize the texts with ``table``, split on spaces and hash each word."""
    normalized = b"\n".join(texts).translate(table) + b" " * 8
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != SPACE, prepend=False)
    )
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
    hashes = _hash_runs(normalized, starts, ends - starts)
    return Words(
        hashes, starts, ends, np.searchsorted(starts, text_starts), text_starts
    )


def _hash_runs(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte range in full, in 8-byte chunks."""
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (chunks[positions] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)])
            + mix64(remaining)
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    parent_indices, chunk_indices = enumerate_lists(n_extra_chunks)
    words = long_words[parent_indices]
    offsets = 8 * (chunk_indices + 1)
    hashes[long_words] += sum_lists(
        hash_chunks(starts[words] + offsets, lengths[words] - offsets),
        sizes_to_offsets(n_extra_chunks),
    )
    return hashes


def count_remaining_words(offsets: np.ndarray) -> np.ndarray:
    """Count the words from each word (inclusive) to the end of its text."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def hash_ngrams(hashes: np.ndarray, remaining: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` words starting at each word, truncated to the ``remaining`` words in its text."""
    ngrams = np.zeros(len(hashes), np.uint64)
    for offset, multiplier in enumerate(
        generate_hash_multipliers(width, seed=1)[: len(hashes)]
    ):
        count = len(hashes) - offset
        np.add(
            ngrams[:count],
            hashes[offset:] * multiplier,
            out=ngrams[:count],
            where=remaining[:count] > offset,
        )
    return mix64(ngrams)


def build_shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``width``-word shingle hashes and per-text offsets. A shorter text has one shingle, or none if empty."""
    remaining = count_remaining_words(offsets)
    sizes = np.diff(offsets)
    is_start = remaining >= width
    is_start[offsets[:-1][sizes > 0]] = True
    return hash_ngrams(hashes, remaining, width)[is_start], sizes_to_offsets(
        np.maximum(sizes - width + 1, sizes > 0)
    )


def build_shingle_sets(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes, deduplicated within each text, and per-text offsets."""
    words = split_words(texts)
    shingles, offsets = build_shingles(words.hashes, words.bounds, width)
    for start, end in itertools.pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def compute_fingerprints(
    hashes: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute order-independent ``FINGERPRINT_COLUMNS`` for each list of hashes."""
    return hashes_to_fingerprints(
        sum_lists(hashes, offsets), sum_lists(mix64(hashes), offsets)
    )


def hashes_to_fingerprints(
    hashes: np.ndarray, other_hashes: np.ndarray
) -> dict[str, np.ndarray]:
    """Build the ``FINGERPRINT_COLUMNS`` from two independent 64-bit hashes."""
    parts = (hashes.view(np.int64), (other_hashes >> np.uint64(32)).astype(np.int32))
    return dict(zip(FINGERPRINT_COLUMNS, parts, strict=True))
