"""Numpy and Arrow helpers for work inside tasks.

Many short lists are held as one flat array and ``bounds``: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Work on this much text at once: enough to hide the cost of a numpy call, and little enough to stay in cache.
SLICE_BYTES = 2**20


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of whole rows, each with at most ``max_bytes`` of ``text`` before its last row."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        firsts = find_run_starts(sizes_to_offsets(lengths)[:-1] // max_bytes).tolist()
        for first, end in itertools.pairwise([*firsts, batch.num_rows]):
            yield batch.slice(first, end - first)


def get_text_bytes(batch: pa.RecordBatch) -> list[bytes]:
    """The bytes of each ``text``; none for a null."""
    return batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()


def decode_texts(batch: pa.RecordBatch) -> list[str]:
    """Each ``text`` as a string. A null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return [text.decode(errors="replace") for text in get_text_bytes(batch)]


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """The bounds of consecutive lists with these sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_lists(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive lists with these sizes: the number of its list, and its place in it."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) - sizes_to_offsets(sizes)[owners]


def sum_lists(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each list of unsigned 64-bit numbers, wrapping around. An empty list gives 0."""
    totals = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=totals[1:])
    return np.diff(totals[bounds])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where each run of elements begins that are equal in all ``keys``."""
    begins = np.zeros(len(keys[0]), bool)
    begins[:1] = True
    for key in keys:
        begins[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(begins)


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open spans, as sorted spans that neither overlap nor touch."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Flat values as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The flat values of an Arrow column of lists, and the size of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(
        lists
    ).to_numpy().astype(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one. The constants are those of the SplitMix64 generator."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def generate_hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Fixed, random-looking odd numbers. Multiplying by one permutes the 64-bit numbers."""
    return mix64(np.arange(count) + (seed << 32)) | np.uint64(1)
