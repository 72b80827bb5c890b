"""Store a corpus as compressed token id files with random access to individual documents.

    <folder>/part-<partition>-<attempt>.zst   the documents in one doc_id range (see ``seekable``)
    <folder>/manifest                         Parquet: each file's doc_id range, counts and global token offset

Executors read and write the files directly through Arrow file systems (``file``, ``hdfs``, ``s3``, ``gs``).
Each task attempt writes its own file, and Spark commits the manifest last, listing only the files from successful
attempts. Orphaned files from a lost executor are therefore never read.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatlake.llm.arrays import find_run_starts, iter_text_slices, get_text_bytes
from flatlake.llm.documents import select_doc_texts
from flatlake.llm.seekable import FrameReader, FrameWriter
from flatlake.llm.tokens import ID_TYPE, Vocabulary
from flatlake.storage import qualify_path

FILE_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint"

# Approximate number of tokens per record batch when reading.
BATCH_TOKENS = 2**20


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, end_id: int, level: int = 3
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the documents in ascending ``doc_id`` order.

    ``folder`` must not already contain a manifest. One file is written per shuffle partition. Token ids are stored
    in two bytes if the vocabulary fits. ``level`` is the Zstandard compression level.

    A null or empty text is stored as just ``end_id``. Rows with a null ``doc_id`` are dropped. Rows with duplicate
    ids are all stored, ordered by text. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    uri = qualify_path(spark, folder)
    id_bytes = 2 if max(vocabulary.n_ids - 1, end_id) < 2**16 else 4
    encode = vocabulary.shared_encoder(spark, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = iter_text_slices(batches)
        if (first_batch := next(slices, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.zst"
        file_system, path = _resolve_filesystem(uri)
        file_system.create_dir(path)
        n_documents = n_tokens = 0
        with file_system.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=2**20
        ) as stream:
            writer = FrameWriter(stream, id_bytes, level)
            for batch in itertools.chain([first_batch], slices):
                for doc_id, ids in zip(
                    batch["doc_id"].to_pylist(),
                    encode(get_text_bytes(batch)),
                    strict=True,
                ):
                    writer.add(doc_id, ids)
                    n_documents += 1
                    n_tokens += len(ids) // ID_TYPE.itemsize
            writer.finish()
        id_range = {
            "first_doc_id": [first_batch["doc_id"][0].as_py()],
            "last_doc_id": [doc_id],
        }
        yield pa.record_batch(
            {"file": [name]}
            | id_range
            | {"n_documents": [n_documents], "n_tokens": [n_tokens]}
        )

    # Tokenization is expensive relative to the input size, so AQE must not coalesce the partitions.
    partitioned = select_doc_texts(docs).repartitionByRange(
        _get_shuffle_partitions(spark), "doc_id"
    )
    manifest = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_partition, FILE_SCHEMA
    )
    first_token = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    manifest.withColumn("first_token", first_token).write.parquet(f"{uri}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read all documents, or only those in ``doc_ids``, as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. Only the requested frames are read and decompressed,
    and each is verified against its checksum. Unknown document ids are ignored.
    """
    uri = qualify_path(spark, folder)
    target_ids = None if doc_ids is None else np.array(doc_ids, np.int64)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            if (
                target_ids is None
                or (
                    (target_ids >= entry["first_doc_id"])
                    & (target_ids <= entry["last_doc_id"])
                ).any()
            ):
                with file_system.open_input_file(f"{path}/{entry['file']}") as file:
                    yield from _iter_document_batches(
                        FrameReader(file), entry["first_token"], target_ids
                    )

    manifest = spark.read.schema(f"{FILE_SCHEMA}, first_token bigint").parquet(
        f"{uri}/manifest"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return manifest.repartition(_get_shuffle_partitions(spark)).mapInArrow(
        read_partition, schema
    )


def _iter_document_batches(
    reader: FrameReader, first_token: int, target_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    selected = (
        np.arange(len(reader.doc_ids))
        if target_ids is None
        else np.flatnonzero(np.isin(reader.doc_ids, target_ids))
    )
    for start, end in itertools.pairwise(
        [*find_run_starts(reader.starts[selected] // BATCH_TOKENS), len(selected)]
    ):
        frames = selected[start:end]
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[frames],
                "start": first_token + reader.starts[frames],
                "n_tokens": reader.starts[frames + 1] - reader.starts[frames],
                "ids": pa.array([reader.ids(frame) for frame in frames], pa.binary()),
            }
        )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
