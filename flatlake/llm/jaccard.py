"""Exact Jaccard similarity self-join of documents on word shingles, using pigeonhole filtering.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015).
Shingles are hash-partitioned into segments, and the segment count depends on the set's size band. The symmetric
difference of two similar sets has a known upper bound, their *tolerance*. Unequal segments contribute at least one
difference, and at least two if they are still unequal after deleting one shingle. A set therefore finds all of its
matches if the total weight of its probes exceeds its tolerance, where probing a segment has weight one and probing
its one-deletion neighbourhood has weight two. Each set chooses the probes with the shortest posting lists, which
avoids probing boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatlake.frames import ensure_min_partitions
from flatlake.llm.arrays import (
    sizes_to_offsets,
    enumerate_lists,
    flatten_list_array,
    mix64,
    iter_text_slices,
    to_list_array,
    get_text_bytes,
)
from flatlake.llm.documents import select_doc_texts, join_on_doc_id, exclude_documents
from flatlake.llm.linking import link_candidates
from flatlake.llm.words import (
    FINGERPRINT_COLUMNS,
    FINGERPRINT_SCHEMA,
    compute_fingerprints,
    build_shingle_sets,
)
from flatlake.llm.workspace import Workspace, materialize, salted_join

# A pair is compared in the smaller set's band, so each set is indexed in its own band and possibly the one below.
BAND_VISITS = ("own", "below")


def cluster_similar_documents(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents by Jaccard similarity.

    Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected
    component.

    Text is split on ASCII whitespace, and A to Z are lowercased. Each document is represented by its distinct
    shingles, compared as 64-bit hashes; a text shorter than one shingle is treated as a single shingle. Two documents
    are linked if their Jaccard similarity is at least ``threshold`` (0.5 to 1). There are no false negatives,
    regardless of text length.

    A null or blank text has an empty set and matches nothing. Rows with a null id are dropped. Rows with a duplicate
    id each get a result and share their links. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0.5 <= threshold <= 1:
        raise ValueError("The threshold must lie between 0.5 and 1.")
    scheme = _PartitionScheme(
        Fraction(threshold).limit_denominator(10_000), shingle_words
    )
    texts = ensure_min_partitions(select_doc_texts(docs))
    with Workspace(docs.sparkSession, "jaccard") as space:
        profiles = _with_representatives(
            space, space.store(_build_profiles(texts, scheme))
        )
        sets = space.store(
            _build_shingle_sets(
                texts, _find_candidates(space, texts, profiles, scheme), scheme
            )
        )
        components = link_candidates(
            space,
            _allocate_probes(space, _build_postings(sets, scheme)),
            lambda _: sets,
            scheme.threshold,
        )
        with_roots = salted_join(
            profiles,
            components.toDF("representative", "root"),
            ["representative"],
            "doc_id",
            "left",
        )
        component_id = F.coalesce("root", "representative").alias("component_id")
        return materialize(
            with_roots.select("doc_id", "n_shingles", component_id), "similar-documents"
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows with the minimum id in each component and the rows with a null id, preserving all columns."""
    clusters = cluster_similar_documents(docs, shingle_words, threshold)
    return exclude_documents(
        docs, clusters.filter(F.col("doc_id") != F.col("component_id"))
    )


@dataclass(frozen=True)
class _PartitionScheme:
    """Size band and segment calculations. Band ``b`` covers set sizes from ``2**(b - 1)`` to ``2**b - 1``."""

    threshold: Fraction
    shingle_words: int

    def bands(self, sizes: np.ndarray, band_offset: int) -> np.ndarray:
        return np.frexp(sizes)[1].astype(np.int64) - band_offset

    def tolerance(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two similar sets of these sizes."""
        max_diff_ratio = (1 - self.threshold) / (1 + self.threshold)
        return (
            (sizes + other_sizes)
            * max_diff_ratio.numerator
            // max_diff_ratio.denominator
        )

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

    def tolerance_on_visit(self, sizes: np.ndarray, band_offset: int) -> np.ndarray:
        """Return each set's maximum tolerance in the band at ``band_offset``, or -1 if no match is possible there."""
        max_match_sizes = (
            2 ** self.bands(sizes, band_offset).clip(0) - 1
            if band_offset
            else self.largest_partner(sizes)
        )
        can_match = (sizes > 0) & (self.largest_partner(max_match_sizes) >= sizes)
        return np.where(can_match, self.tolerance(sizes, max_match_sizes), -1)

    def n_segments(self, bands: np.ndarray) -> np.ndarray:
        """Return a segment count above the band's maximum tolerance, plus an eighth so sets can choose probes."""
        max_sizes = 2**bands - 1
        max_tolerance = self.tolerance(max_sizes, self.largest_partner(max_sizes))
        return max_tolerance + max_tolerance // 8 + 1

    def segments(
        self, tokens: np.ndarray, sizes: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each segment's set index, number and signature, and each token's segment index.

        A signature is a sum of tokens, so deleting a token from a segment takes a single subtraction.
        """
        segment_counts = self.n_segments(bands)
        set_indices, segment_numbers = enumerate_lists(segment_counts)
        local_segments = (tokens >> np.uint64(32)).astype(np.int64) * np.repeat(
            segment_counts, sizes
        ) >> 32
        token_segments = (
            np.repeat(sizes_to_offsets(segment_counts)[:-1], sizes) + local_segments
        )
        signatures = mix64(bands[set_indices] << 32 | segment_numbers)
        np.add.at(signatures, token_segments, tokens)
        return set_indices, segment_numbers, signatures, token_segments


def _build_profiles(texts: DataFrame, scheme: _PartitionScheme) -> DataFrame:
    """Compute each document's set size, fingerprint, and tolerance in its own band and the band below."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            tokens, offsets = build_shingle_sets(
                get_text_bytes(batch), scheme.shingle_words
            )
            sizes = np.diff(offsets)
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
            } | compute_fingerprints(tokens, offsets)
            tolerances = {
                name: scheme.tolerance_on_visit(sizes, band_offset)
                for band_offset, name in enumerate(BAND_VISITS)
            }
            yield pa.record_batch(columns | tolerances)

    schema = f"doc_id bigint, n_shingles bigint, {FINGERPRINT_SCHEMA}, own bigint, below bigint"
    return texts.mapInArrow(profile_batches, schema)


def _with_representatives(space: Workspace, profiles: DataFrame) -> DataFrame:
    """Add ``representative``, the minimum id with the same non-empty set. Only that document enters the join."""
    duplicate_groups = space.store(
        profiles.filter(F.col("n_shingles") > 0)
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    joined = salted_join(
        profiles,
        duplicate_groups,
        FINGERPRINT_COLUMNS,
        "doc_id",
        "left",
        count="copies",
    )
    representative = F.coalesce("least", "doc_id").alias("representative")
    return space.store(
        joined.select("doc_id", "n_shingles", *BAND_VISITS, representative)
    )


def _find_candidates(
    space: Workspace, texts: DataFrame, profiles: DataFrame, scheme: _PartitionScheme
) -> DataFrame:
    """Return the documents that may have a match, with a flag for each band to search.

    A set with more unshared segments than its tolerance has a zero-cost probe allocation, so it cannot have a match.
    This prunes most of a corpus before the much larger deletion neighbourhoods are built.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            tokens, offsets = build_shingle_sets(
                get_text_bytes(batch), scheme.shingle_words
            )
            sizes = np.diff(offsets)
            for band_offset in range(len(BAND_VISITS)):
                can_match = scheme.tolerance_on_visit(sizes, band_offset) >= 0
                set_indices, _, signatures, token_segments = scheme.segments(
                    tokens[np.repeat(can_match, sizes)],
                    sizes[can_match],
                    scheme.bands(sizes[can_match], band_offset),
                )
                is_nonempty = np.bincount(token_segments, minlength=len(signatures)) > 0
                doc_ids = batch["doc_id"].to_numpy()[can_match][
                    set_indices[is_nonempty]
                ]
                band_offsets = np.full(len(doc_ids), band_offset, np.int8)
                yield pa.record_batch(
                    {
                        "signature": signatures[is_nonempty].view(np.int64),
                        "doc_id": doc_ids,
                        "visit": band_offsets,
                    }
                )

    profiles_by_id = space.store(
        profiles.groupBy("doc_id").agg(
            (F.count("*") > 1).alias("repeats"),
            F.bool_and(F.col("doc_id") != F.col("representative")).alias("is_copy"),
            *(F.max(name).alias(name) for name in BAND_VISITS),
        )
    )
    is_excluded = F.col("is_copy") & ~F.col("repeats")
    unshared_counts = (
        exclude_documents(texts, profiles_by_id.filter(is_excluded))
        .mapInArrow(
            compute_signatures, "signature bigint, doc_id bigint, visit tinyint"
        )
        .groupBy("signature")
        .agg(
            F.count("*").alias("holders"),
            F.min("doc_id").alias("doc_id"),
            F.min("visit").alias("visit"),
        )
        .filter(F.col("holders") == 1)
        .groupBy("doc_id")
        .agg(
            *(
                F.count_if(F.col("visit") == band_offset).alias(f"unshared_{name}")
                for band_offset, name in enumerate(BAND_VISITS)
            )
        )
    )
    # The counts for a duplicate id combine several sets, so they cannot be used for pruning.
    candidate_flags = {
        name: F.col("repeats")
        | (F.coalesce(f"unshared_{name}", F.lit(0)) <= F.col(name))
        for name in BAND_VISITS
    }
    flagged = (
        profiles_by_id.filter(~is_excluded)
        .join(unshared_counts, "doc_id", "left")
        .withColumns(candidate_flags)
    )
    return space.store(
        flagged.filter(F.col("own") | F.col("below")).select("doc_id", *BAND_VISITS)
    )


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, scheme: _PartitionScheme
) -> DataFrame:
    """Build each candidate's shingle set, with one row per band in which it may have a match."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            tokens, offsets = build_shingle_sets(
                get_text_bytes(batch), scheme.shingle_words
            )
            sizes = np.diff(offsets)
            for band_offset, name in enumerate(BAND_VISITS):
                can_match = batch[name].to_numpy(zero_copy_only=False) & (
                    scheme.tolerance_on_visit(sizes, band_offset) >= 0
                )
                token_lists = to_list_array(
                    tokens[np.repeat(can_match, sizes)].view(np.int64),
                    sizes_to_offsets(sizes[can_match]),
                )
                bands = scheme.bands(sizes[can_match], band_offset)
                yield pa.record_batch(
                    {
                        "node": batch["doc_id"].filter(can_match),
                        "band": bands,
                        "tokens": token_lists,
                    }
                )

    sets = join_on_doc_id(texts, candidates).mapInArrow(
        shingle_batches, "node bigint, band bigint, tokens array<bigint>"
    )
    return sets.withColumn("set_id", F.monotonically_increasing_id())


def _build_postings(sets: DataFrame, scheme: _PartitionScheme) -> DataFrame:
    """Build the inverted index of signatures for each ``whole`` segment and its one-deletion variants.

    ``spare`` is the total probe weight that a set can skip and still find every match of equal or smaller size.
    """

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch.slice(start, 64)
            for full_batch in batches
            for start in range(0, full_batch.num_rows, 64)
        ):
            tokens, sizes = flatten_list_array(batch["tokens"])
            tokens = tokens.view(np.uint64)
            bands = batch["band"].to_numpy()
            set_indices, segment_numbers, signatures, token_segments = scheme.segments(
                tokens, sizes, bands
            )
            required_weight = (
                scheme.tolerance(sizes, np.minimum(sizes, 2**bands - 1)) + 1
            )
            segment_indices = np.concatenate(
                [np.arange(len(signatures)), token_segments]
            )
            yield pa.record_batch(
                {
                    "bucket": np.concatenate(
                        [signatures, signatures[token_segments] - tokens]
                    ).view(np.int64),
                    "set_id": batch["set_id"].to_numpy()[set_indices[segment_indices]],
                    "segment": segment_numbers[segment_indices].astype(np.int32),
                    "whole": np.arange(len(segment_indices)) < len(signatures),
                    "spare": (2 * scheme.n_segments(bands) - required_weight).astype(
                        np.int32
                    )[set_indices[segment_indices]],
                }
            )

    schema = "bucket bigint, set_id bigint, segment int, whole boolean, spare int"
    return sets.select("set_id", "band", "tokens").mapInArrow(generate_postings, schema)


def _allocate_probes(space: Workspace, postings: DataFrame) -> DataFrame:
    """Return the postings that match another posting, with ``probes`` marking those that their set looks up.

    Each segment has two probe steps: exact matches, then the rest of its deletion neighbourhood. A set skips its
    ``spare`` most expensive steps. The second step requires the first, so their costs are averaged when the second
    is cheaper.
    """
    bucket_counts = space.store(
        postings.groupBy("bucket")
        .agg(F.count_if("whole").alias("n_whole"), F.count("*").alias("n_all"))
        .filter((F.col("n_whole") > 0) & (F.col("n_all") > 1))
    )
    matched_postings = space.store(
        salted_join(postings, bucket_counts, ["bucket"], "set_id", count="n_all")
    )
    is_whole = F.col("whole")
    n_whole = F.col("n_whole")
    exact_cost = F.col("equals")
    neighbour_cost = F.col("neighbours")
    mean_cost = (exact_cost + neighbour_cost) / 2
    cost_desc_window = Window.partitionBy("set_id").orderBy(
        F.desc("cost"), F.desc("segment"), F.desc("step")
    )
    probe_steps = (
        matched_postings.repartition("set_id")
        .groupBy("set_id", "segment", "spare")
        .agg(
            F.sum(F.when(is_whole, n_whole - 1).otherwise(0)).alias("equals"),
            F.sum(F.when(is_whole, F.col("n_all") - n_whole).otherwise(n_whole)).alias(
                "neighbours"
            ),
        )
        .select(
            "*",
            F.posexplode(
                F.array(
                    F.least(exact_cost, mean_cost),
                    F.greatest(neighbour_cost, mean_cost),
                )
            ).alias("step", "cost"),
        )
        .withColumn("place", F.row_number().over(cost_desc_window))
        .filter(F.col("place") > F.col("spare"))
        .groupBy("set_id", "segment")
        .agg(F.count("*").alias("n_steps"))
    )
    n_steps = F.coalesce("n_steps", F.lit(0))
    is_probe = (n_steps == 2) | ((n_steps == 1) & is_whole & (n_whole > 1))
    allocated = matched_postings.join(probe_steps, ["set_id", "segment"], "left")
    return space.store(allocated.select("bucket", "set_id", is_probe.alias("probes")))
