"""List and read large numbers of small files from a data lake mounted on the executors.

Spark's readers collect the full listing in one process and assign only a few files to each task, however small.
Here the listing is a DataFrame, and the task count scales with the total size in bytes.
"""

from __future__ import annotations

import codecs
import io
import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from flatlake.frames import create_small_df, compute_num_partitions
from flatlake.storage import materialize

# Size and modification time are null for directories.
ENTRY_SCHEMA = pa.schema(
    [("path", pa.string()), ("size_bytes", pa.int64()), ("modified_millis", pa.int64())]
)
ENTRIES_PER_RECORD_BATCH = 10_000

BYTES_PER_TASK = 32 * 2**20
BYTES_PER_RECORD_BATCH = 4 * 2**20

# Approximate time and memory overhead of each file, expressed in bytes.
BYTES_PER_FILE = 8 * 2**10

# Larger or compressed files fall back to Spark's readers, which support splitting and have the codecs.
MAX_FILE_BYTES = 128 * 2**20
COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|lzo|snappy|zst|zstd)\z"

# Takes a file path and yields its rows as Arrow record batches.
FileReader = Callable[[str], Iterator[pa.RecordBatch]]


def list_files(
    spark: SparkSession, root: str, folder: str = "", zone: str | None = None
) -> DataFrame:
    """Snapshot the files under ``folder`` as ``path`` (relative to ``root``), ``size_bytes`` and ``modified_millis``.

    If ``zone`` is set, only that subdirectory of each dataset is listed. Empty and hidden files are skipped.
    """
    schema = from_arrow_schema(ENTRY_SCHEMA)
    seed_df = create_small_df(spark, [(folder.strip("/"),)], "path string")
    children_df = seed_df.mapInArrow(
        partial(_list_entries, root=root, zone=zone, deep=False), schema
    )
    repartitioned_df = children_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return materialize(
        repartitioned_df.mapInArrow(
            partial(_list_entries, root=root, zone=None, deep=True), schema
        )
    )


def are_small_files(files: DataFrame) -> bool:
    """Return whether all listed files are uncompressed and small enough for ``read_files``."""
    return files.where(
        (F.col("size_bytes") > MAX_FILE_BYTES)
        | F.col("path").rlike(COMPRESSED_SUFFIX_PATTERN)
    ).isEmpty()


def read_files(files: DataFrame, root: str, read: FileReader, schema: str) -> DataFrame:
    """Read the listed files, adding each row's source path as ``_file``."""
    n_bytes = files.agg(F.sum(F.col("size_bytes") + BYTES_PER_FILE)).first()[0] or 0
    paths_df = files.select("path").repartition(
        compute_num_partitions(files.sparkSession, n_bytes, BYTES_PER_TASK), "path"
    )
    return paths_df.mapInArrow(
        partial(_read, root=root, read=read), f"{schema}, _file string"
    )


def read_text(file: str, whole: bool) -> Iterator[pa.RecordBatch]:
    """Yield the raw bytes of each line as ``body``, or of the entire file if ``whole`` is set."""
    # Latin-1 round-trips every byte, even if the text is not valid UTF-8.
    with open(file, "rb") as stream:
        lines = (
            line.removesuffix("\n").encode("latin-1")
            for line in io.TextIOWrapper(stream, "latin-1")
        )
        for line_index, raw_bytes in enumerate([stream.read()] if whole else lines):
            body = (
                raw_bytes
                if whole or line_index
                else raw_bytes.removeprefix(codecs.BOM_UTF8)
            )
            yield pa.record_batch(
                [pa.array([body], pa.binary()).view(pa.string())], ["body"]
            )


def read_parquet(file: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Read a Parquet file with ``schema``. Column matching is case-insensitive, and missing columns are null."""
    with pa.OSFile(file) as stream:
        parquet_file = pq.ParquetFile(stream, coerce_int96_timestamp_unit="us")
        name_lookup = {name.lower(): name for name in parquet_file.schema_arrow.names}
        source_names = [name_lookup.get(name.lower()) for name in schema.names]
        for batch in parquet_file.iter_batches(
            columns=[name for name in source_names if name], use_threads=False
        ):
            columns = [
                batch.column(name) if name else pa.nulls(len(batch))
                for name in source_names
            ]
            yield pa.record_batch(columns, schema=schema)


def _read(
    files: Iterator[pa.RecordBatch], root: str, read: FileReader
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for path in (path for path_batch in files for path in path_batch.column("path")):
        for batch in read(f"{root}/{path.as_py()}"):
            buffer.append(
                pa.record_batch(
                    [*batch.columns, pa.repeat(path, len(batch))],
                    [*batch.schema.names, "_file"],
                )
            )
            n_bytes += buffer[-1].get_total_buffer_size() + BYTES_PER_FILE
            if n_bytes >= BYTES_PER_RECORD_BATCH:
                yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
                buffer, n_bytes = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _list_entries(
    places: Iterator[pa.RecordBatch], root: str, zone: str | None, deep: bool
) -> Iterator[pa.RecordBatch]:
    paths = (
        path for path_batch in places for path in path_batch.column("path").to_pylist()
    )
    entries = (entry for path in paths for entry in _entries(root, path, zone, deep))
    while chunk := list(islice(entries, ENTRIES_PER_RECORD_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, ENTRY_SCHEMA)


def _entries(root: str, path: str, zone: str | None, deep: bool) -> Iterator[dict]:
    try:
        children = os.scandir(os.path.join(root, path).rstrip("/") or "/")
    except NotADirectoryError as error:
        if (file_stat := os.stat(error.filename)).st_size:
            yield {
                "path": path,
                "size_bytes": file_stat.st_size,
                "modified_millis": file_stat.st_mtime_ns // 10**6,
            }
        return
    with children:
        for child in children:
            child_path = os.path.join(path, child.name)
            if zone is not None:
                if child.is_dir() and _has_child(child.path, zone):
                    yield {"path": f"{child_path}/{zone}"}
            elif not _is_hidden(child.name):
                yield from (
                    _entries(root, child_path, None, deep)
                    if deep
                    else [{"path": child_path}]
                )


def _has_child(folder: str, name: str) -> bool:
    """Return whether ``folder`` contains ``name``. Unlike ``os.path.exists``, this propagates storage errors."""
    try:
        os.stat(f"{folder}/{name}")
    except FileNotFoundError:
        return False
    return True


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or name.endswith("._COPYING_")
        or (name.startswith("_") and "=" not in name)
    )
