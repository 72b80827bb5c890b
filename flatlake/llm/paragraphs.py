"""Deduplicate paragraphs and passages across a corpus using MinHash LSH banding.

Each line is treated as a paragraph. Exact duplicates are collapsed first. The distinct paragraphs are bucketed by the
bands of their MinHash signatures, and candidate pairs are verified by exact Jaccard similarity. The first paragraph
in each connected component is kept.

Paragraph similarity misses a passage that was copied into the middle of another paragraph. To catch these, short
*excerpts* are also extracted from each text. They start at the minimum hash of each sliding window (winnowing), so
they start at the same words wherever the passage appears. A single changed word puts an excerpt below any useful
similarity threshold, so excerpts must match exactly. The outermost matches are then extended to the passage's first
and last word (see ``margins``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlake.frames import ensure_min_partitions
from flatlake.llm.arrays import (
    sizes_to_offsets,
    merge_spans,
    mix64,
    generate_hash_multipliers,
    find_run_starts,
    iter_text_slices,
    to_list_array,
    get_text_bytes,
)
from flatlake.llm.documents import select_doc_texts, split_by_bloom_filter, join_texts
from flatlake.llm.linking import link_candidates
from flatlake.llm.margins import extend_matches, find_run_boundaries
from flatlake.llm.words import (
    FINGERPRINT_COLUMNS,
    FINGERPRINT_SCHEMA,
    Words,
    hashes_to_fingerprints,
    compute_fingerprints,
    hash_ngrams,
    build_shingle_sets,
    build_shingles,
    split_words,
    count_remaining_words,
)
from flatlake.llm.workspace import Workspace, materialize, salted_join

# Composite row key. The text hash distinguishes rows that share a doc_id.
ROW_KEYS = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class DeduplicationRules:
    """Settings for detecting duplicate paragraphs and passages.

    Paragraphs with at least ``min_words`` words are duplicates if their sets of ``shingle_words``-word shingles have
    a Jaccard similarity of at least ``threshold``. A pair at the threshold is detected with probability ``recall``
    using at most ``n_hashes`` MinHashes; the probability is higher for more similar pairs. A passage of
    ``passage_words`` words that appears verbatim in two documents is always detected.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    min_words: int = 13
    passage_words: int = 50
    recall: float = 0.99
    n_hashes: int = 48

    @property
    def margin_words(self) -> int:
        """The maximum number of words that excerpts can leave uncovered at either end of a duplicate passage."""
        return math.ceil(self.passage_words / 2) - 1

    def banding(self) -> tuple[int, int]:
        """Return ``(n_bands, band_length)`` for the longest bands (fewest false positives) that meet ``recall``."""
        for band_length in range(self.n_hashes, 0, -1):
            miss_prob = 1 - self.threshold**band_length
            n_bands = next(
                (
                    n
                    for n in range(1, self.n_hashes // band_length + 1)
                    if miss_prob**n <= 1 - self.recall
                ),
                None,
            )
            if n_bands:
                return n_bands, band_length
        raise ValueError(
            f"{self.n_hashes} hashes cannot reach a recall of {self.recall}."
        )


def deduplicate_passages(
    docs: DataFrame, rules: DeduplicationRules = DeduplicationRules()
) -> DataFrame:
    """Return each document's ``doc_id``, deduplicated ``text``, ``n_removed`` (span count) and ``removed_chars``.

    Among similar paragraphs, the first one in the document with the lowest id is kept. A duplicate passage is kept
    in the document with the lowest id, and the full matching span is removed from the others. Matching ignores ASCII
    case and the type of whitespace. Texts are never truncated.

    A null text is returned as an empty string, and rows with a null id are dropped. Rows with the same id and text
    get the same result; rows that share only the id are ordered by text hash. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    texts_df = ensure_min_partitions(select_doc_texts(docs)).withColumn(
        "text_hash", F.hash("text")
    )
    with Workspace(docs.sparkSession, "paragraphs") as workspace:
        units_df = workspace.store(
            _extract_units(texts_df, rules).withColumn(
                "set_id", F.monotonically_increasing_id()
            )
        )
        duplicate_paragraphs_df = _find_duplicate_paragraphs(
            workspace, texts_df, units_df.filter(F.col("is_paragraph")), rules
        )
        shared_excerpts_df = _find_shared_excerpts(
            workspace, units_df.filter(~F.col("is_paragraph"))
        )
        removals_df = materialize(
            duplicate_paragraphs_df.union(
                shared_excerpts_df.filter(F.col("is_later")).select(
                    *duplicate_paragraphs_df.columns
                )
            )
            .select(*ROW_KEYS, F.array("start", "end").alias("span"))
            .unionByName(
                find_run_boundaries(
                    workspace,
                    shared_excerpts_df,
                    texts_df,
                    ROW_KEYS,
                    rules.margin_words,
                ),
                allowMissingColumns=True,
            )
            .groupBy(*ROW_KEYS)
            .agg(
                F.collect_list("span").alias("spans"),
                F.collect_list("loose_end").alias("loose_ends"),
            ),
            "repeats",
        )
    candidates_df, unchanged_df = split_by_bloom_filter(texts_df, removals_df)
    deduplicated_df = candidates_df.join(
        removals_df.hint("shuffle_hash"), ROW_KEYS, "left"
    ).mapInArrow(
        lambda batches: _remove_spans(batches, rules),
        "doc_id bigint, text string, n_removed bigint, removed_chars bigint",
    )
    return deduplicated_df.union(
        unchanged_df.select("doc_id", "text", F.lit(0), F.lit(0))
    )


def _extract_units(texts_df: DataFrame, rules: DeduplicationRules) -> DataFrame:
    """Extract all paragraphs and excerpts with their byte spans and fingerprints, plus band keys for paragraphs."""
    n_bands, band_length = rules.banding()

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            texts = get_text_bytes(batch)
            words = split_words(texts)
            for starts, ends, columns in (
                _extract_paragraphs(texts, words, rules, n_bands, band_length),
                _extract_excerpts(words, rules),
            ):
                row_indices, start_bytes, end_bytes = words.byte_spans(starts, ends)
                span_columns = {
                    "start": start_bytes.astype(np.int32),
                    "end": end_bytes.astype(np.int32),
                }
                yield pa.record_batch(
                    {name: batch[name].take(row_indices) for name in ROW_KEYS}
                    | span_columns
                    | columns
                )

    span_schema = "doc_id bigint, text_hash int, start int, end int"
    return texts_df.mapInArrow(
        extract_from_batches,
        f"{span_schema}, {FINGERPRINT_SCHEMA}, is_paragraph boolean, bands array<bigint>",
    )


def _extract_paragraphs(
    texts: Sequence[bytes],
    words: Words,
    rules: DeduplicationRules,
    n_bands: int,
    band_length: int,
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Return the paragraphs' start and exclusive end word indices, and their remaining output columns."""
    newline_offsets = np.flatnonzero(
        np.frombuffer(b"\n".join(texts), np.uint8) == ord("\n")
    )
    line_bounds = np.concatenate(
        [[0], np.searchsorted(words.starts, newline_offsets), [len(words.starts)]]
    )
    word_counts = np.diff(line_bounds)
    is_eligible = word_counts >= max(rules.min_words, 1)
    shingles, offsets = build_shingles(
        words.hashes[np.repeat(is_eligible, word_counts)],
        sizes_to_offsets(word_counts[is_eligible]),
        rules.shingle_words,
    )
    band_keys = np.zeros((len(offsets) - 1, n_bands), np.uint64)
    for hash_index, multiplier in enumerate(
        generate_hash_multipliers(n_bands * band_length, seed=2)
    ):
        band_keys[:, hash_index // band_length] += mix64(
            np.minimum.reduceat(shingles * multiplier, offsets[:-1])
        )
    bands = to_list_array(
        band_keys.ravel().view(np.int64), np.arange(len(offsets)) * n_bands
    )
    columns = compute_fingerprints(shingles, offsets) | {
        "is_paragraph": np.ones(len(band_keys), bool),
        "bands": bands,
    }
    return line_bounds[:-1][is_eligible], line_bounds[1:][is_eligible], columns


def _extract_excerpts(
    words: Words, rules: DeduplicationRules
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Return the excerpts' start and exclusive end word indices, and their remaining output columns.

    Every run of ``passage_words`` words fully contains an excerpt that starts in its first half.
    """
    window_size = rules.margin_words + 1
    excerpt_length = rules.passage_words - window_size + 1
    remaining_words = count_remaining_words(words.bounds)
    ngram_hashes = hash_ngrams(
        words.hashes, remaining_words, min(rules.shingle_words, excerpt_length)
    )
    min_hashes = np.where(
        remaining_words >= rules.passage_words,
        _sliding_extreme(np.minimum, ngram_hashes, window_size),
        np.uint64(0),
    )
    starts = np.flatnonzero(
        (
            _sliding_extreme(np.maximum, min_hashes[::-1], window_size)[::-1]
            == ngram_hashes
        )
        & (remaining_words >= excerpt_length)
    )
    hash_sums = np.zeros((2, len(starts)), np.uint64)
    for offset, multipliers in enumerate(
        generate_hash_multipliers(2 * excerpt_length, seed=3).reshape(
            excerpt_length, 2, 1
        )
    ):
        hash_sums += words.hashes[starts + offset] * multipliers
    fingerprints = hashes_to_fingerprints(*hash_sums)

    # Periodic text produces the same excerpt once per period. Merge each such run into a single span.
    overlap_groups = np.cumsum(np.diff(starts, prepend=0) >= excerpt_length)
    run_starts = find_run_starts(overlap_groups, *fingerprints.values())
    empty_bands = to_list_array(
        np.empty(0, np.int64), np.zeros(len(run_starts) + 1, np.int64)
    )
    columns = {name: values[run_starts] for name, values in fingerprints.items()}
    columns |= {"is_paragraph": np.zeros(len(run_starts), bool), "bands": empty_bands}
    return (
        starts[run_starts],
        np.maximum.reduceat(starts, run_starts) + excerpt_length,
        columns,
    )


def _sliding_extreme(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the minimum or maximum of the window starting at each index, doubling the covered range each pass."""
    result, covered = values.copy(), 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        result[:-step] = reducer(result[:-step], result[step:])
        covered += step
    return result


def _find_duplicate_paragraphs(
    workspace: Workspace,
    texts_df: DataFrame,
    paragraphs_df: DataFrame,
    rules: DeduplicationRules,
) -> DataFrame:
    """Return the spans of all paragraphs except the first in each connected component."""
    n_bands, _ = rules.banding()
    distinct_df = workspace.store(
        paragraphs_df.groupBy(*FINGERPRINT_COLUMNS).agg(
            F.min("set_id").alias("set_id"),
            F.count("*").alias("copies"),
            F.array(*(F.min(F.col("bands")[band]) for band in range(n_bands))).alias(
                "bands"
            ),
        )
    )
    linked_df = link_candidates(
        workspace,
        distinct_df.select(
            F.explode("bands").alias("bucket"), "set_id", F.lit(True).alias("probes")
        ),
        lambda ids_df: _build_paragraph_shingle_sets(
            workspace,
            texts_df,
            paragraphs_df.join(ids_df, "set_id"),
            rules.shingle_words,
        ),
        Fraction(rules.threshold).limit_denominator(10_000),
    )
    roots_df = linked_df.union(
        linked_df.select("root").distinct().select("root", "root")
    ).toDF("set_id", "root")
    clusters_df = workspace.store(
        distinct_df.join(roots_df, "set_id", "left")
        .filter((F.col("copies") > 1) | F.col("root").isNotNull())
        .select(
            *FINGERPRINT_COLUMNS,
            "copies",
            F.coalesce("root", "set_id").alias("cluster"),
        )
    )
    spans_df = paragraphs_df.select(*FINGERPRINT_COLUMNS, *ROW_KEYS, "start", "end")
    clustered_df = salted_join(
        spans_df,
        clusters_df,
        FINGERPRINT_COLUMNS,
        F.xxhash64("doc_id", "start"),
        count="copies",
    )
    duplicates_df = workspace.store(clustered_df.drop(*FINGERPRINT_COLUMNS, "copies"))
    first_occurrences_df = (
        duplicates_df.groupBy("cluster")
        .agg(F.min(F.struct(*ROW_KEYS, "start")).alias("first"))
        .select("first.*")
    )
    return duplicates_df.join(
        first_occurrences_df, [*ROW_KEYS, "start"], "left_anti"
    ).drop("cluster")


def _build_paragraph_shingle_sets(
    workspace: Workspace,
    texts_df: DataFrame,
    paragraphs_df: DataFrame,
    shingle_words: int,
) -> DataFrame:
    """Recompute the given paragraphs' shingle sets from the text, which is cheaper than storing every paragraph's."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            texts_with_spans = zip(
                get_text_bytes(batch), batch["wanted"].to_pylist(), strict=True
            )
            paragraphs_by_id = {
                set_id: text[start:end]
                for text, spans in texts_with_spans
                for set_id, start, end in spans
            }
            tokens, offsets = build_shingle_sets(
                list(paragraphs_by_id.values()), shingle_words
            )
            ids = pa.array(list(paragraphs_by_id), pa.int64())
            yield pa.record_batch(
                {
                    "set_id": ids,
                    "node": ids,
                    "tokens": to_list_array(tokens.view(np.int64), offsets),
                }
            )

    doc_spans_df = paragraphs_df.groupBy(*ROW_KEYS).agg(
        F.collect_list(F.array("set_id", "start", "end")).alias("wanted")
    )
    joined_df = join_texts(workspace.store(doc_spans_df), texts_df, ROW_KEYS)
    return workspace.store(
        joined_df.mapInArrow(
            shingle_batches, "set_id bigint, node bigint, tokens array<bigint>"
        )
    )


def _find_shared_excerpts(workspace: Workspace, excerpts_df: DataFrame) -> DataFrame:
    """Find excerpts that occur in multiple documents. ``is_later`` flags copies outside the lowest-id document."""
    spans_df = excerpts_df.select(*FINGERPRINT_COLUMNS, *ROW_KEYS, "start", "end")
    first_docs_df = workspace.store(
        spans_df.groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            F.min("doc_id").alias("owner"),
            F.max("doc_id").alias("last"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("owner") < F.col("last"))
        .drop("last")
    )
    shared_df = salted_join(
        spans_df,
        first_docs_df,
        FINGERPRINT_COLUMNS,
        F.xxhash64("doc_id", "start"),
        count="copies",
    )
    return workspace.store(
        shared_df.select(
            *spans_df.columns, (F.col("doc_id") > F.col("owner")).alias("is_later")
        )
    )


def _remove_spans(
    batches: Iterator[pa.RecordBatch], rules: DeduplicationRules
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        texts = get_text_bytes(batch)
        removals = [spans or [] for spans in batch["spans"].to_pylist()]
        for row_index, *span in np.column_stack(
            extend_matches(texts, batch["loose_ends"], rules.margin_words)
        ).tolist():
            removals[row_index].append(span)
        cleaned_texts = []
        n_removed = []
        removed_chars = []
        for text, spans in zip(texts, removals, strict=True):
            merged = merge_spans(spans)
            offsets = [0, *(offset for span in merged for offset in span), len(text)]
            cleaned_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip(offsets[0::2], offsets[1::2], strict=True)
                )
            )
            n_removed.append(len(merged))
            removed_chars.append(
                sum(
                    len(text[start:end].decode(errors="replace"))
                    for start, end in merged
                )
            )
        text_array = pa.array(cleaned_texts, pa.binary()).view(pa.string())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": text_array,
                "n_removed": n_removed,
                "removed_chars": removed_chars,
            }
        )
