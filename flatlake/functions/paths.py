"""Batch names in the lake: ``<dataset>/raw/<lo>_<hi>.json`` and ``<dataset>/transformed/<lo>_<hi>.parquet``.

Paths are relative to the lake's root. A batch is one object or a folder of objects. All patterns are
anchored, because a dataset's own name may contain ``_``, ``raw`` or ``json``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flatlake.functions.periods import DAY_PATTERN, MONTH_PATTERN

RAW_BATCH_PATTERN = rf"\A[^/]+/raw/(?:{MONTH_PATTERN}_{MONTH_PATTERN}|{DAY_PATTERN}_{DAY_PATTERN})\.json(?:/|\z)"

# Fallback name for a batch in which no row has a valid period.
UNDATED = "undated"

# Percent-encodings for characters that cannot be used as is in directory names.
PATH_ESCAPES = {"/": "%2F", ":": "%3A", ".": "%2E"}


def batch_path(
    dataset: Column, lo: Column, hi: Column, label: str | None = None
) -> Column:
    """Build the raw batch path for periods ``lo`` to ``hi``, with an optional ``label`` before the extension."""
    batch_name = F.coalesce(F.concat(lo, F.lit("_"), hi), F.lit(UNDATED))
    return F.concat(
        dataset,
        F.lit("/raw/"),
        batch_name,
        F.lit(".json" if label is None else f".{label}.json"),
    )


def curated_path(raw_path: Column) -> Column:
    """Convert a raw batch path to the corresponding curated batch path."""
    transformed_path = F.regexp_replace(
        raw_path, r"(\A|/)raw/([^/]*)\z", "$1transformed/$2"
    )
    return F.regexp_replace(transformed_path, r"\.json\z", ".parquet")


def raw_batch_of(object_path: Column) -> Column:
    """Return an object's raw batch path, or null unless the batch bounds are two valid months or days."""
    batch = F.substring_index(object_path, "/", 3)
    start_date = start_from_path(batch).try_cast("date")
    end_date = mark_from_path(batch).try_cast("date")
    return F.when(
        object_path.rlike(RAW_BATCH_PATTERN)
        & start_date.isNotNull()
        & end_date.isNotNull(),
        batch,
    )


def lake_path_from_uri(file_uri: Column, root: str) -> Column:
    """Convert a Spark file URI to a path relative to the lake ``root``."""
    return F.substr(_unescape(file_uri), F.lit(len(root.rstrip("/")) + 2))


def batch_path_from_uri(file_uri: Column, root: str) -> Column:
    """Extract the batch path, relative to the lake ``root``, from a file URI."""
    return batch_path_from_object(lake_path_from_uri(file_uri, root))


def batch_path_from_object(object_path: Column) -> Column:
    """Extract the unescaped batch path from an object path."""
    batch = F.substring_index(object_path, "/", 3)
    for character, escape_sequence in PATH_ESCAPES.items():
        batch = F.replace(batch, F.lit(escape_sequence), F.lit(character))
    return batch


def strip_success_marker(object_path: Column) -> Column:
    """Return the parent directory of a ``_SUCCESS`` marker. Other paths are unchanged."""
    return F.regexp_replace(object_path, r"/_SUCCESS\z", "")


def dataset_from_path(path: Column) -> Column:
    """Extract the dataset name (the first path segment)."""
    return F.substring_index(path, "/", 1)


def start_from_path(batch: Column) -> Column:
    """Extract the start period from a batch path."""
    return F.substring_index(_bounds(batch), "_", 1)


def mark_from_path(batch: Column) -> Column:
    """Extract the end period (high-water mark) from a batch path."""
    return F.substring_index(_bounds(batch), "_", -1)


def _unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _bounds(batch: Column) -> Column:
    return F.substring_index(F.substring_index(batch, "/", -1), ".", 1)
