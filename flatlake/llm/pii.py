"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

A trained character-level tagger detects formats that the regex patterns miss, such as national phone numbers and
obfuscated addresses. Matches of the standard patterns are always reported as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlake.frames import ensure_min_partitions
from flatlake.llm.arrays import decode_texts, iter_text_slices
from flatlake.llm.pii_examples import generate_synthetic_examples
from flatlake.llm.pii_patterns import PII_KINDS, pattern_spans
from flatlake.llm.sampling import bounded_sample
from flatlake.llm.tagger import Span, Tagger, train

MIN_SPAN_CHARS = 7

# Plain prose is never PII of these kinds: a span must contain an at sign (possibly obfuscated) or four digits.
PII_HINT_PATTERN = re.compile(r".@|[\[(]at[\])]|^(?:[^0-9]*[0-9]){4}", re.IGNORECASE)

SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("by_pattern", pa.bool_()),
    ]
)


def fit_tagger(
    docs: DataFrame,
    sample_rows: int = 2000,
    passage_chars: int = 400,
    n_examples: int = 12_000,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on synthetic PII inserted into passages from at most ``sample_rows`` documents.

    The sample depends only on the texts, not on their partitioning. Random words are used if no text is available.
    If you have hand-labelled spans, pass them to ``tagger.train`` instead.
    """
    passages_df = docs.select(
        F.lit("all").alias("corpus"),
        F.substring("text", 1, passage_chars).alias("text"),
    )
    sample = sorted(
        row.text
        for row in bounded_sample(passages_df, "corpus", sample_rows).collect()
        if row.text
    )
    return train(generate_synthetic_examples(sample, n_examples, seed), seed=seed)


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each input row's ``doc_id`` and the PII ``spans`` in its full text, sorted by kind and then start.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a ``by_pattern`` flag.
    Tagger spans are included only if they do not overlap a pattern match.

    A null or empty text has no spans. Null and duplicate ids are passed through, and other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    kinds = [*PII_KINDS, *tagger.kinds]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            spans_per_doc = [
                sorted(
                    [
                        *((*span, True) for span in regex_spans),
                        *((*span, False) for span in tagger_spans),
                    ],
                    key=lambda span: (kinds.index(span[0]), span[1]),
                )
                for regex_spans, tagger_spans in _detect_spans(
                    decode_texts(batch), tagger
                )
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(spans_per_doc, pa.list_(SPAN_TYPE)),
                }
            )

    schema = "doc_id bigint, spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
    return ensure_min_partitions(
        docs.select(F.col("doc_id").cast("bigint"), "text")
    ).mapInArrow(scan_batches, schema)


def mask_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``. Overlapping spans share one mask.

    All rows and other columns are preserved. Texts without PII, including nulls, are unchanged.
    """

    def mask_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            texts = decode_texts(batch)
            masked = [
                _mask_spans(text, regex_spans + tagger_spans) if is_not_null else None
                for text, (regex_spans, tagger_spans), is_not_null in zip(
                    texts,
                    _detect_spans(texts, tagger),
                    batch["text"].is_valid().to_pylist(),
                    strict=True,
                )
            ]
            yield batch.set_column(
                batch.schema.get_field_index("text"),
                "text",
                pa.array(masked, batch["text"].type),
            )

    return ensure_min_partitions(docs).mapInArrow(mask_batches, docs.schema)


def _detect_spans(
    texts: Sequence[str], tagger: Tagger
) -> Iterator[tuple[list[Span], list[Span]]]:
    """Yield each text's regex matches and the plausible tagger spans that do not overlap them."""
    for text, tagger_spans in zip(texts, tagger.find(texts), strict=True):
        regex_spans = pattern_spans(text)
        covered = bytearray(len(text))
        for _, start, end in regex_spans:
            covered[start:end] = b"\x01" * (end - start)
        yield regex_spans, [
            span
            for span in tagger_spans
            if not any(covered[span.start : span.end]) and _is_plausible(text, span)
        ]


def _is_plausible(text: str, span: Span) -> bool:
    """Check a span's length, word boundaries and match against ``PII_HINT_PATTERN``. Custom kinds always pass."""
    value = text[span.start : span.end]
    adjacent_chars = text[span.start - 1 : span.start] + text[span.end : span.end + 1]
    return span.kind not in PII_KINDS or (
        len(value) >= MIN_SPAN_CHARS
        and not any(map(str.isalnum, adjacent_chars))
        and bool(PII_HINT_PATTERN.search(value))
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
