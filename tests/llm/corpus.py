"""Test corpus builders and brute-force reference implementations. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlake.frames import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "\x00",
    "😀 é 漢字",
    "a" * 70_000,
    "word " * 30_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bucket count group ids key language length node number offset origin part piece rank root row sequence_id "
    "set_id shard size slot spans start tokens _hash _piece"
).split()


def create_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_documents_with_ids(spark, enumerate(texts))


def create_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create documents from (doc_id, text) rows, adding ``CONFLICTING_COLUMNS`` to catch column name collisions."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_words(rng: Random, count: int, vocab_size: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_text(rng: Random, count: int) -> str:
    return " ".join(generate_words(rng, count))


def apply_random_edits(rng: Random, original: Sequence[str], n_edits: int) -> list[str]:
    """Return a copy of ``original`` with ``n_edits`` random word substitutions, insertions or deletions."""
    edited = list(original)
    for _ in range(n_edits):
        pos, (n_removed, n_added) = rng.randrange(len(edited) or 1), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        edited[pos : pos + n_removed] = generate_words(rng, n_added)
    return edited


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_connected_components(
    sets: Mapping[Hashable, set], threshold: Fraction
) -> dict:
    """Map each key to the smallest key in its connected component, using all-pairs Jaccard similarity."""
    roots = {key: key for key in sets}
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        if overlap and overlap >= threshold * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            new_root, old_root = sorted([roots[left], roots[right]])
            roots = {
                key: new_root if root == old_root else root
                for key, root in roots.items()
            }
    return roots
