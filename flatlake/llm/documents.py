"""Helpers for document tables (an integer ``doc_id`` and a ``text``), with joins that minimise shuffled text."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlake.operators.skew import fits_broadcast

# Maximum Bloom filter size in 64-bit words. With ten million ids, the false positive rate is about 5%.
FILTER_WORDS = 2**20
BLOOM_BITS_PER_ID = 3


def select_doc_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, treating null text as empty. Null ids cannot be reported and are dropped."""
    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )
    return texts_df.filter(F.col("doc_id").isNotNull())


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs_df`` against the materialized ``excluded_df`` on ``doc_id``.

    The ids are broadcast if their measured size allows it. Otherwise, only documents that may match are shuffled.
    """
    ids_df = excluded_df.select("doc_id")
    join_condition = docs_df["doc_id"] == ids_df["doc_id"]
    if fits_broadcast(ids_df):
        return docs_df.join(F.broadcast(ids_df), join_condition, "left_anti")
    candidates_df, unmatched_df = split_by_bloom_filter(docs_df, ids_df)
    return unmatched_df.union(
        candidates_df.join(ids_df.hint("shuffle_hash"), join_condition, "left_anti")
    )


def join_on_doc_id(docs_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Inner-join to the materialized ``lookup_df`` on ``doc_id``, broadcasting it if its measured size allows."""
    if fits_broadcast(lookup_df):
        return docs_df.join(F.broadcast(lookup_df), "doc_id")
    return join_texts(lookup_df, docs_df, ["doc_id"])


def join_texts(
    lookup_df: DataFrame, docs_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join a materialized table to documents on ``keys`` (must include ``doc_id``), prefiltering to limit shuffle."""
    candidates_df, _ = split_by_bloom_filter(docs_df, lookup_df)
    return candidates_df.join(lookup_df.hint("shuffle_hash"), list(keys))


def split_by_bloom_filter(
    docs_df: DataFrame, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs_df`` into possible ``doc_id`` matches in the materialized ``lookup_df`` and definite non-matches.

    Neither output is shuffled: the ids are broadcast as a Bloom filter of at most ``FILTER_WORDS`` rows. The false
    positive rate rises as the filter fills up; at a hundred million ids or more, nearly every row passes.
    """
    word_idx, mask = _bloom_word_and_mask(lookup_df["doc_id"])
    bloom_df = lookup_df.groupBy(word_idx.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    word_idx, mask = _bloom_word_and_mask(docs_df["doc_id"])
    may_match = (bloom_df["word"] == word_idx) & (
        bloom_df["bits"].bitwiseAND(mask) == mask
    )
    return docs_df.join(F.broadcast(bloom_df), may_match, "left_semi"), docs_df.join(
        F.broadcast(bloom_df), may_match, "left_anti"
    )


def _bloom_word_and_mask(doc_id: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for an id."""
    id_hash = F.xxhash64(doc_id.cast("bigint"))
    one = F.lit(1).cast("bigint")
    positions = (
        F.shiftright(id_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BLOOM_BITS_PER_ID)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, pos) for pos in positions),
    )
    return (
        F.pmod(F.shiftright(id_hash, 6 * BLOOM_BITS_PER_ID), F.lit(FILTER_WORDS)),
        mask,
    )
