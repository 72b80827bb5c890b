"""Detect exact and approximate copies of benchmark items in training documents.

Items are grouped by length. For each length, a window of that size slides over every document one word at a time.
Windows and items are hashed by sampling random-walk embeddings (see ``edit_distance``), and each collision is verified
with the exact edit distance between the full item and the document. The corpus is scanned without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flatlake.frames import create_small_df, ensure_min_partitions
from flatlake.llm.arrays import (
    decode_texts,
    enumerate_lists,
    merge_spans,
    iter_text_slices,
)
from flatlake.llm.documents import select_doc_texts, exclude_documents
from flatlake.llm.edit_distance import PAD, WalkHash, find_closest_match
from flatlake.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    Words,
    hash_ngrams,
    split_words,
    count_remaining_words,
)
from flatlake.llm.workspace import materialize

MATCH_COLUMNS = ("doc_id", "item_id", "item_words", "edit_distance", "end_word")
MATCH_SCHEMA = ", ".join(f"{name} bigint" for name in MATCH_COLUMNS)

# Window widths in words. Longer items are indexed in pieces; at least one has no more than its share of the edits.
WINDOW_WIDTHS = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 18, 22, 27, 33, 40, 48)

# Benchmark characters per corpus scan. The index (about 60 MB) is sent to the tasks; more text needs more scans.
CHARS_PER_SCAN = 4_000_000

WINDOW_BATCH_SIZE = 256

# Non-ASCII punctuation and whitespace from the Latin-1, General Punctuation and CJK Symbols and Punctuation blocks.
PUNCTUATION_BLOCKS = ((0x0080, 0x00BF), (0x2000, 0x206F), (0x3000, 0x303F))
NON_ASCII_PUNCTUATION = re.compile(
    "[" + "".join(f"{chr(low)}-{chr(high)}" for low, high in PUNCTUATION_BLOCKS) + "]"
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for detecting benchmark leakage.

    An item with at least ``min_words`` words has leaked if it matches a document span after inserting, deleting or
    substituting at most ``max_edit_share`` of its words. Matching ignores case and punctuation. Exact copies are always
    found. Copies with the maximum number of edits, at random positions, are found with probability at least ``recall``.
    """

    max_edit_share: float = 0.2
    recall: float = 0.95
    min_words: int = 5

    def __post_init__(self) -> None:
        if not 0 <= self.max_edit_share <= 0.3:
            raise ValueError("The embedding tells edits apart up to a share of 0.3.")

    def max_edits(self, n_words: int) -> int:
        return math.floor(n_words * self.max_edit_share + 1e-9)


def find_leaks(
    docs_df: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    The columns are ``doc_id``, ``item_id``, ``item_words``, the minimum word-level ``edit_distance``, and ``end_word``,
    the exclusive end offset of the closest match in the document, in words. Texts are never truncated.

    On both sides, null and empty texts never match and rows with a null id are dropped. Items are deduplicated, but
    duplicate documents each produce rows. Other columns are ignored. If either input is empty, so is the result.
    """
    texts_df = ensure_min_partitions(select_doc_texts(docs_df))
    leak_dfs = (
        materialize(_scan_for_leaks(texts_df, _ItemIndex(items, rules)), "leaks")
        for items in _iter_benchmark_blocks(benchmark)
    )
    return reduce(
        DataFrame.union,
        leak_dfs,
        create_small_df(docs_df.sparkSession, [], MATCH_SCHEMA),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows of ``docs_df`` whose ``doc_id`` has a detected leak, preserving all columns."""
    return exclude_documents(docs_df, find_leaks(docs_df, benchmark, rules))


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, n_chars = [], 0
    for item_id, text in (
        benchmark.select("item_id", "text").dropna().distinct().toLocalIterator()
    ):
        block.append((item_id, text))
        n_chars += len(text)
        if n_chars >= CHARS_PER_SCAN:
            yield block
            block, n_chars = [], 0
    if block:
        yield block


def _scan_for_leaks(texts_df: DataFrame, index: _ItemIndex) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            if matches := list(
                index.matches(_normalise_and_split(decode_texts(batch)))
            ):
                doc_indices, *columns = np.array(matches, np.int64).T
                yield pa.record_batch(
                    [batch["doc_id"].take(doc_indices), *columns], names=MATCH_COLUMNS
                )

    return texts_df.mapInArrow(scan_batches, MATCH_SCHEMA)


def _normalise_and_split(texts: Sequence[str]) -> Words:
    normalised = [
        text if text.isascii() else NON_ASCII_PUNCTUATION.sub(" ", text.casefold())
        for text in texts
    ]
    return split_words([text.encode() for text in normalised], PUNCTUATION_SPLIT_TABLE)


class _ItemIndex:
    """Word hashes for a block of benchmark items, with one LSH index of their pieces per window width."""

    def __init__(self, items: Sequence[tuple[int, str]], rules: LeakRules):
        words = _normalise_and_split([text for _, text in items])
        self._rules = rules
        self._ids = [item_id for item_id, _ in items]
        self._words = words.hashes
        self._bounds = words.bounds
        pieces = defaultdict(list)
        n_edits = defaultdict(int)
        for item_idx, n_words in enumerate(np.diff(words.bounds).tolist()):
            if n_words >= max(rules.min_words, 1):
                words_per_piece = n_words // math.ceil(n_words / WINDOW_WIDTHS[-1])
                width = max(
                    width for width in WINDOW_WIDTHS if width <= words_per_piece
                )
                offsets = sorted({*range(0, n_words - width, width), n_words - width})
                pieces[width] += [(item_idx, offset) for offset in offsets]
                n_edits[width] = max(
                    n_edits[width], rules.max_edits(n_words) // (n_words // width)
                )
        self._sizes = [
            _PieceIndex(
                words, np.array(pieces[width]), width, n_edits[width], rules.recall
            )
            for width in pieces
        ]

    def matches(self, words: Words) -> Iterator[tuple[int, ...]]:
        """Yield the document's index in the batch and the remaining ``MATCH_COLUMNS`` for each verified match."""
        n_remaining = count_remaining_words(words.bounds)
        bigrams = hash_ngrams(words.hashes, n_remaining, 2)
        candidates = defaultdict(set)
        for lsh_index in self._sizes:
            for starts, item_indices, offsets in lsh_index.collisions(
                words.hashes, n_remaining, bigrams
            ):
                doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
                for doc_idx, item_idx, pos in np.column_stack(
                    [doc_indices, item_indices, starts - offsets]
                ).tolist():
                    candidates[doc_idx, item_idx].add(pos)

        for (doc_idx, item_idx), positions in candidates.items():
            pattern = self._words[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ].tolist()
            doc_start, doc_end = words.bounds[doc_idx : doc_idx + 2].tolist()
            max_edits = self._rules.max_edits(len(pattern))
            # Widen the search: the walks resynchronise, so a window shifted relative to the piece can also collide.
            margin = max_edits + min(len(pattern), WINDOW_WIDTHS[-1])
            spans = merge_spans(
                (
                    max(doc_start, pos - margin),
                    min(doc_end, pos + len(pattern) + margin),
                )
                for pos in positions
            )
            span_matches = []
            for start, stop in spans:
                distance, end_offset = find_closest_match(
                    pattern, words.hashes[start:stop].tolist()
                )
                span_matches.append((distance, start + end_offset - doc_start))
            if min(span_matches)[0] <= max_edits:
                yield doc_idx, self._ids[item_idx], len(pattern), *min(span_matches)


class _PieceIndex:
    """An LSH index of all pieces of one width. A piece is a window of an item, stored as (item index, word offset)."""

    def __init__(
        self, words: Words, pieces: np.ndarray, width: int, n_edits: int, recall: float
    ):
        self._pieces = pieces
        self._hashing = WalkHash.calibrated(width, n_edits, recall)
        positions = (words.bounds[pieces[:, 0]] + pieces[:, 1])[:, None] + np.arange(
            width
        )
        keys = np.concatenate(
            [
                self._hashing.keys(words.hashes[chunk])
                for chunk in _iter_chunks(positions)
            ]
        )
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._key_pieces = (order // keys.shape[1]).astype(np.int32)

        # Each edit changes at most two bigrams.
        self._pairs_needed = width - 1 - 2 * n_edits
        self._shift = np.uint64(64 - min(24, positions.size.bit_length() + 6))
        self._has_pair = np.zeros(2 ** (64 - int(self._shift)), bool)
        self._has_pair[
            hash_ngrams(words.hashes, count_remaining_words(words.bounds), 2)[
                positions[:, :-1]
            ]
            >> self._shift
        ] = True

    def collisions(
        self, hashes: np.ndarray, n_remaining: np.ndarray, bigrams: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield window starts, item indices and piece offsets for the window-piece pairs that share a hash key."""
        offsets = np.arange(self._hashing.width)
        for starts in _iter_chunks(self._possible_starts(n_remaining, bigrams)):
            windows = np.where(
                offsets < n_remaining[starts, None],
                hashes.take(starts[:, None] + offsets, mode="clip"),
                PAD,
            )
            keys = self._hashing.keys(windows)
            bucket_starts = np.searchsorted(self._keys, keys)
            rows, columns = np.nonzero(
                self._keys.take(bucket_starts, mode="clip") == keys
            )
            bucket_starts = bucket_starts[rows, columns]
            hits, bucket_offsets = enumerate_lists(
                np.searchsorted(self._keys, keys[rows, columns], "right")
                - bucket_starts
            )
            pair_ids = np.unique(
                rows[hits] * len(self._pieces)
                + self._key_pieces[bucket_starts[hits] + bucket_offsets]
            )
            yield starts[pair_ids // len(self._pieces)], *self._pieces[
                pair_ids % len(self._pieces)
            ].T

    def _possible_starts(
        self, n_remaining: np.ndarray, bigrams: np.ndarray
    ) -> np.ndarray:
        """Return the starts of windows with enough indexed bigrams to match. This prefilter has no false negatives."""
        span = self._hashing.width - 1
        cum_hits = np.zeros(len(bigrams) + span + 1, np.int32)
        cum_hits[1 : len(bigrams) + 1] = self._has_pair.take(
            (bigrams >> self._shift).view(np.int64)
        )
        np.cumsum(cum_hits, out=cum_hits)
        starts = np.flatnonzero(
            cum_hits[span : span + len(bigrams)] - cum_hits[: len(bigrams)]
            >= self._pairs_needed
        )
        hits_in_doc = (
            cum_hits[starts + np.minimum(span, n_remaining[starts] - 1)]
            - cum_hits[starts]
        )
        return starts[hits_in_doc >= self._pairs_needed]


def _iter_chunks(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + WINDOW_BATCH_SIZE]
        for start in range(0, len(rows), WINDOW_BATCH_SIZE)
    )
