"""Language identification by Bayesian fusion of a document's text, declared language and host.

    P(language | all) is proportional to P(text | language) * P(declared | language) * P(language | host)

The text model is naive Bayes over byte trigrams. The other two factors are estimated from the text model's
predictions over the whole input. Priors are smoothed hierarchically: host towards domain, domain towards domain
suffix, and suffix towards the corpus. As a result, long texts are classified mainly by their content and short texts
mainly by their metadata.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlake.frames import ensure_min_partitions
from flatlake.llm.arrays import (
    sizes_to_offsets,
    iter_text_slices,
    to_list_array,
    get_text_bytes,
)
from flatlake.llm.documents import exclude_documents
from flatlake.llm.sampling import bounded_sample
from flatlake.llm.words import SPACE, build_translation_table
from flatlake.llm.workspace import Workspace, materialize, salted_join

# Language code for text that matches none of the model's languages.
UNDETERMINED = "und"

BUCKET_BITS = 16
LETTERS_ONLY_TABLE = build_translation_table(
    string.whitespace + string.punctuation + string.digits
)

# Expected fraction of out-of-language trigrams, such as names, quotations and noise.
FOREIGN_SHARE = 0.05

# Each byte appears in three trigrams, which naive Bayes would otherwise count as independent evidence.
TEXT_WEIGHT = 1 / 3

# Prior probability that a declared language is correct, before updating on the input data.
DECLARED_ACCURACY = 0.9

HOST_LEVELS = ("suffix", "domain", "host")
PREDICTION_SCHEMA = "language string, confidence double, text_language string, declared string, n_trigrams bigint"


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood ratios against random text, per language and trigram bucket."""

    languages: tuple[str, ...]
    log_odds: np.ndarray


def fit_text_model(labelled: DataFrame, rows_per_language: int = 1000) -> TextModel:
    """Fit the trigram model on a sample of at most ``rows_per_language`` distinct texts per ``lang``.

    Rows with a missing label or text are ignored. If no rows remain, the model has no languages.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language: dict[str, np.ndarray] = {}
        for batch in iter_text_slices(batches):
            buckets, offsets = _hash_trigrams(get_text_bytes(batch))
            for language, start, end in zip(
                batch["lang"].to_pylist(), offsets, offsets[1:], strict=False
            ):
                if language not in counts_by_language:
                    counts_by_language[language] = np.zeros(2**BUCKET_BITS, np.int64)
                np.add.at(counts_by_language[language], buckets[start:end], 1)
        for language, counts in counts_by_language.items():
            nonzero_buckets = np.flatnonzero(counts)
            labels = pa.array([language] * len(nonzero_buckets), pa.string())
            yield pa.record_batch(
                {
                    "lang": labels,
                    "bucket": nonzero_buckets,
                    "count": counts[nonzero_buckets],
                }
            )

    texts = labelled.select(_primary_subtag("lang").alias("lang"), "text").filter(
        F.col("lang") != UNDETERMINED
    )
    sample = bounded_sample(texts, "lang", rows_per_language)
    partial_counts = sample.mapInArrow(
        count_trigrams, "lang string, bucket bigint, count bigint"
    )
    total_counts = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages, language_indices = np.unique(
        total_counts["lang"].to_pylist(), return_inverse=True
    )
    counts = np.zeros((len(languages), 2**BUCKET_BITS))
    counts[language_indices, total_counts["bucket"].to_numpy()] = total_counts[
        "count"
    ].to_numpy()
    odds = (1 - FOREIGN_SHARE) * counts / counts.mean(
        axis=1, keepdims=True
    ) + FOREIGN_SHARE
    return TextModel(tuple(languages.tolist()), np.log(odds).astype(np.float32))


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Extract the main text, declared language and host from rows of ``page_id``, ``url`` and ``html``."""
    boilerplate_pattern = (
        r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)"
    )
    lang_pattern = r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]+)"""
    return pages.select(
        "page_id",
        F.regexp_replace("html", rf"{boilerplate_pattern}|<[^<>]*>|&#?\w+;", " ").alias(
            "text"
        ),
        F.regexp_extract("html", lang_pattern, 1).alias("declared"),
        F.regexp_extract("url", r"^(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:]*)", 1).alias(
            "host"
        ),
    )


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Select features from extracted documents, using ``lang`` as the declared language and ``source`` as the host."""
    return docs.select(
        "doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host")
    )


def identify_languages(
    features: DataFrame, key_col: str, model: TextModel, smoothing: float = 10.0
) -> DataFrame:
    """Predict the most likely language for each row of ``key_col``, ``text``, ``declared`` and ``host``.

    Returns ``key_col``, ``language``, its posterior ``confidence``, the text-only prediction ``text_language``, the
    ``declared`` language and ``n_trigrams``. ``smoothing`` is the pseudo-count, in rows, given to the parent level's
    prior. Each row is excluded from the counts for its own prior (leave-one-out) to avoid counting its text twice.

    A text that is null or has no letters is classified from the other features alone. A null or empty declared
    language or host is ignored. Ties resolve to ``UNDETERMINED``, then alphabetically. Every row gets a result, even
    with a null or duplicate key. Other columns are ignored, and empty input gives an empty result.
    """
    languages = [UNDETERMINED, *model.languages]
    soft_counts_agg = F.array(
        *(F.sum(F.col("shares")[i]) for i in range(len(languages)))
    ).alias("shares")
    with Workspace(features.sparkSession, "languages") as space:
        scored = space.store(_score_texts(features, key_col, model))
        counts_by_declared = {
            row.claim: np.array(row.shares)
            for row in scored.groupBy("claim").agg(soft_counts_agg).collect()
        }
        corpus_prior = sum(counts_by_declared.values(), np.ones(len(languages)))
        corpus_prior /= corpus_prior.sum()
        declared_log_odds = np.zeros((len(languages) + 1, len(languages)))
        for declared_index in filter(None, counts_by_declared):
            declared_log_odds[declared_index] = _declared_log_odds(
                declared_index,
                counts_by_declared[declared_index],
                corpus_prior,
                smoothing,
            )

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            labels = pa.array(languages)
            for batch in batches:
                text_probs = _to_matrix(batch["shares"], corpus_prior)
                text_log_odds = _to_matrix(batch["text_odds"], corpus_prior)
                prior = corpus_prior
                for level in HOST_LEVELS:
                    leave_one_out_counts = np.maximum(
                        _to_matrix(batch[f"{level}_shares"], corpus_prior) - text_probs,
                        0,
                    )
                    prior = _normalise_rows(leave_one_out_counts + smoothing * prior)
                posterior = _softmax(
                    text_log_odds
                    + declared_log_odds[batch["claim"].to_numpy()]
                    + np.log(prior)
                )
                prediction_columns = {
                    "key": batch["key"],
                    "language": labels.take(posterior.argmax(axis=1)),
                    "confidence": posterior.max(axis=1),
                    "text_language": labels.take(text_log_odds.argmax(axis=1)),
                }
                yield pa.record_batch(
                    prediction_columns
                    | {name: batch[name] for name in ("declared", "n_trigrams")}
                )

        with_host_counts = salted_join(
            scored,
            _aggregate_host_counts(space, scored, soft_counts_agg),
            ["host"],
            "key",
            "left",
        )
        predictions = with_host_counts.mapInArrow(
            predict_batches,
            f"{with_host_counts.select('key').schema.toDDL()}, {PREDICTION_SCHEMA}",
        )
        return materialize(predictions.withColumnRenamed("key", key_col), "languages")


def filter_by_language(
    docs: DataFrame,
    model: TextModel,
    languages: Sequence[str] | None = None,
    min_confidence: float = 0.65,
) -> DataFrame:
    """Drop documents that have no letters or are not in one of ``languages`` with at least ``min_confidence``.

    ``languages`` defaults to the model's languages. All columns are preserved. Rows that share an id are kept or
    dropped together, and rows with a null id are kept.
    """
    predictions = identify_languages(extract_document_features(docs), "doc_id", model)
    is_target_language = F.col("language").isin(
        *(model.languages if languages is None else languages)
    )
    is_accepted = (
        is_target_language
        & (F.col("confidence") >= min_confidence)
        & (F.col("n_trigrams") > 0)
    )
    return exclude_documents(docs, predictions.filter(~is_accepted))


def _hash_trigrams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and each text's offsets into the buckets."""
    data = np.frombuffer(
        b" ".join([b"", *texts, b" "]).translate(LETTERS_ONLY_TABLE), np.uint8
    )
    trigrams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)) << np.uint32(8)
    letter_positions = np.flatnonzero(data[1:-2] != SPACE)
    buckets = (trigrams[letter_positions] * np.uint32(0x9E3779B1)) >> np.uint32(
        32 - BUCKET_BITS
    )
    return buckets.astype(np.intp), np.searchsorted(
        letter_positions, sizes_to_offsets([len(text) + 1 for text in texts])
    )


def _score_texts(features: DataFrame, key_col: str, model: TextModel) -> DataFrame:
    """Replace each text with its per-language log odds (``text_odds``) and probabilities (``shares``).

    ``claim`` is the 1-based index of the declared language, or 0 if none is declared.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            buckets, offsets = _hash_trigrams(get_text_bytes(batch))
            sizes = np.diff(offsets)
            log_odds = np.zeros((len(sizes), 1 + len(model.languages)))
            for language_index, bucket_log_odds in enumerate(model.log_odds, start=1):
                log_odds[sizes > 0, language_index] = (
                    np.add.reduceat(
                        bucket_log_odds.take(buckets), offsets[:-1][sizes > 0]
                    )
                    * TEXT_WEIGHT
                )
            scored = batch.drop_columns("text").append_column(
                "n_trigrams", pa.array(sizes)
            )
            for name, matrix in (
                ("text_odds", log_odds),
                ("shares", _softmax(log_odds) * (sizes > 0)[:, None]),
            ):
                scored = scored.append_column(
                    name,
                    to_list_array(
                        matrix.ravel(), np.arange(len(offsets)) * log_odds.shape[1]
                    ),
                )
            yield scored

    host = F.nullif(F.btrim(F.lower("host"), F.lit(". ")), F.lit("")).alias("host")
    normalised = features.select(
        F.col(key_col).alias("key"),
        _primary_subtag("declared").alias("declared"),
        host,
        "text",
    )
    schema = f"{normalised.drop('text').schema.toDDL()}, n_trigrams bigint, text_odds array<double>, shares array<double>"
    position = F.array_position(
        F.array(*map(F.lit, [UNDETERMINED, *model.languages])), F.col("declared")
    )
    declared_index = F.when(F.col("declared").isNull(), 0).otherwise(
        F.greatest(position, F.lit(1))
    )
    return (
        ensure_min_partitions(normalised)
        .mapInArrow(score_batches, schema)
        .withColumn("claim", declared_index)
    )


def _aggregate_host_counts(
    space: Workspace, scored: DataFrame, soft_counts_agg: Column
) -> DataFrame:
    """For each ``host``, sum the language probabilities at the host, domain and suffix levels."""
    # Country-code second-level domains, such as co.uk, are part of the suffix.
    suffix_pattern = r"(?:(?:com?|org|net|gov|edu|ac)\.[a-z]{2}|[^.]+)$"
    level_columns = {
        "domain": F.regexp_extract(
            "host", rf"(?:^|\.)((?:[^.]+\.)?{suffix_pattern})", 1
        ),
        "suffix": F.regexp_extract("host", rf"(?:^|\.)({suffix_pattern})", 1),
    }
    host_counts = space.store(
        scored.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(soft_counts_agg)
        .withColumns(level_columns)
    )
    joined = host_counts.withColumnRenamed("shares", "host_shares")
    for level in level_columns:
        level_counts = space.store(
            host_counts.groupBy(level).agg(soft_counts_agg.alias(f"{level}_shares"))
        )
        joined = salted_join(joined, level_counts, [level], "host")
    return space.store(joined.drop(*level_columns))


def _declared_log_odds(
    declared_index: int,
    soft_counts: np.ndarray,
    corpus_prior: np.ndarray,
    smoothing: float,
) -> np.ndarray:
    """Return log P(declared | language) up to a constant, computed as log(P(language | declared) / P(language))."""
    declared_prior = (1 - DECLARED_ACCURACY) * corpus_prior + DECLARED_ACCURACY * (
        np.arange(len(corpus_prior)) == declared_index - 1
    )
    return np.log(
        (soft_counts + smoothing * declared_prior)
        / (soft_counts.sum() + smoothing)
        / corpus_prior
    )


def _to_matrix(lists: pa.ListArray, template_row: np.ndarray) -> np.ndarray:
    """Convert lists to a matrix with one column per language. Null lists become rows of zeros."""
    matrix = np.zeros((len(lists), len(template_row)))
    matrix[lists.is_valid().to_numpy(zero_copy_only=False)] = (
        lists.flatten().to_numpy().reshape(-1, len(template_row))
    )
    return matrix


def _softmax(log_odds: np.ndarray) -> np.ndarray:
    return _normalise_rows(np.exp(log_odds - log_odds.max(axis=1, keepdims=True)))


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)


def _primary_subtag(tag_col: str) -> Column:
    """Extract the primary subtag (``en`` from ``EN-gb``), or null if there is no leading two- or three-letter code."""
    return F.nullif(
        F.regexp_extract(F.lower(tag_col), r"^\s*([a-z]{2,3})(?![a-z])", 1), F.lit("")
    )
