"""Extend runs of matching excerpts to the first and last word of the duplicated passage.

Excerpts start only at selected words, so a run of excerpts may stop short of the passage at either *boundary*. The
words beyond a boundary are its *margin*. Each later occurrence is joined to the margin of the same excerpt in the
original, and the match is extended for as long as the two margins are equal.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatlake.llm.arrays import (
    enumerate_lists,
    flatten_list_array,
    iter_text_slices,
    to_list_array,
    get_text_bytes,
)
from flatlake.llm.documents import join_texts
from flatlake.llm.words import (
    FINGERPRINT_COLUMNS,
    FINGERPRINT_SCHEMA,
    Words,
    split_words,
)
from flatlake.llm.workspace import Workspace, salted_join

# Join key for one boundary of an excerpt. ``direction`` is -1 for the margin before it and 1 for the margin after it.
BOUNDARY_KEYS = [*FINGERPRINT_COLUMNS, "direction"]

# Padding value for margin positions outside the text.
NO_WORD = 0


def find_run_boundaries(
    space: Workspace,
    occurrences: DataFrame,
    texts: DataFrame,
    key_cols: Sequence[str],
    width: int,
) -> DataFrame:
    """Return both boundaries of each run of later occurrences, joined to the original's margin.

    Each output row has ``key_cols`` and a ``loose_end`` struct. ``occurrences`` is a materialized table of every
    occurrence of the duplicated excerpts, with ``start``, ``end`` and ``is_later``. Each margin is read only once,
    regardless of how many duplicates need it.
    """

    def read_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            _, margins = _hash_margins(
                split_words(get_text_bytes(batch)), batch["ends"], width
            )
            columns = {
                name: batch["ends"].flatten().field(name)
                for name in (*BOUNDARY_KEYS, "count")
            }
            yield pa.record_batch(
                columns
                | {
                    "margin": to_list_array(
                        margins.ravel(), np.arange(len(margins) + 1) * width
                    )
                }
            )

    def select_boundaries(
        excerpts: DataFrame, is_run_start: Column, is_run_end: Column
    ) -> DataFrame:
        stacked = F.stack(
            F.lit(2), F.lit(-1), "start", "opens", F.lit(1), "end", "closes"
        )
        flagged = excerpts.withColumns({"opens": is_run_start, "closes": is_run_end})
        return flagged.select(
            *FINGERPRINT_COLUMNS,
            *key_cols,
            stacked.alias("direction", "place", "is_loose"),
        ).filter("is_loose")

    text_window = Window.partitionBy(*key_cols).orderBy("start")
    always_true = F.lit(True)
    run_boundaries = select_boundaries(
        occurrences.filter(F.col("is_later")),
        is_run_start=F.coalesce(F.lag("end").over(text_window), F.lit(0))
        < F.col("start"),
        is_run_end=F.coalesce(
            F.lead("start").over(text_window) > F.col("end"), always_true
        ),
    )
    original_boundaries = space.store(
        select_boundaries(
            occurrences.filter(~F.col("is_later")), always_true, always_true
        )
        .join(run_boundaries.groupBy(*BOUNDARY_KEYS).count(), BOUNDARY_KEYS)
        .groupBy(*BOUNDARY_KEYS, "count")
        .agg(F.min(F.struct(*key_cols, "place")).alias("first"))
        .select(*BOUNDARY_KEYS, "count", "first.*")
        .groupBy(*key_cols)
        .agg(F.collect_list(F.struct(*BOUNDARY_KEYS, "count", "place")).alias("ends"))
    )
    schema = f"{FINGERPRINT_SCHEMA}, direction int, count bigint, margin array<int>"
    margins = space.store(
        join_texts(original_boundaries, texts, key_cols).mapInArrow(
            read_margins, schema
        )
    )
    with_margins = salted_join(
        run_boundaries,
        margins,
        BOUNDARY_KEYS,
        F.xxhash64(*key_cols, "place"),
        count="count",
    )
    return with_margins.select(
        *key_cols, F.struct("direction", "place", "margin").alias("loose_end")
    )


def extend_matches(
    texts: Sequence[bytes], boundaries: pa.ListArray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the words beyond each text's run ``boundaries`` that still match the original, as ``Words.byte_spans``."""
    words = split_words(texts)
    flat_boundaries = boundaries.flatten()
    boundary_indices, margins = _hash_margins(words, boundaries, width)
    is_match = (
        margins
        == flatten_list_array(flat_boundaries.field("margin"))[0].reshape(margins.shape)
    ) & (margins != NO_WORD)
    match_lengths = np.logical_and.accumulate(is_match, axis=1).sum(axis=1)
    extended_indices = (
        boundary_indices + flat_boundaries.field("direction").to_numpy() * match_lengths
    )
    return words.byte_spans(
        *np.sort([boundary_indices, extended_indices], axis=0)[:, match_lengths > 0]
    )


def _hash_margins(
    words: Words, boundaries: pa.ListArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each boundary's word index (at byte offset ``place``) and its margin as 32-bit hashes, nearest first."""
    text_indices, _ = enumerate_lists(
        boundaries.value_lengths().fill_null(0).to_numpy()
    )
    byte_offsets, directions = (
        boundaries.flatten().field(name).to_numpy() for name in ("place", "direction")
    )
    boundary_indices = np.searchsorted(
        words.starts, words.text_starts[text_indices] + byte_offsets
    )
    word_indices = (boundary_indices - (directions < 0))[:, None] + directions[
        :, None
    ] * np.arange(width)
    in_bounds = (word_indices >= words.bounds[text_indices, None]) & (
        word_indices < words.bounds[text_indices + 1, None]
    )
    hashes = (words.hashes.take(word_indices, mode="clip") >> np.uint64(32)).astype(
        np.int32
    ) | 1
    return boundary_indices, np.where(in_bounds, hashes, np.int32(NO_WORD))
