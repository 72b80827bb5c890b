"""Bulk batch writes to a lake that is mounted on the executors.

Spark's writers commit directories sequentially, and Hadoop may spawn a process for each local file it creates.
To avoid this, tasks write the batches to the staging directory and move them into place once all are written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flatlake.sinks.staging import PREVIOUS_VERSIONS_DIR, Staging, get_storage_path
from flatlake.storage import materialize, mounted_folder

# Writes Arrow record batches to a new file.
FileWriter = Callable[[Iterable[pa.RecordBatch], Path], None]


def write_batches(
    rows: DataFrame,
    path_column: str,
    names: DataFrame,
    lake: str,
    write: FileWriter,
    ending: str,
) -> None:
    """Overwrite each batch in the single-column DataFrame ``names`` with the rows whose ``path_column`` matches it.

    A batch gets one file per task that has rows for it, or a single empty file if it has no rows.
    """
    spark = rows.sparkSession
    with Staging(spark, lake) as staging:
        folder = Path(mounted_folder(spark, staging.path))
        stage = partial(
            _write_staged_files,
            path_column=path_column,
            folder=folder,
            write=write,
            ending=ending,
        )
        sorted_df = rows.sortWithinPartitions(F.xxhash64(path_column), path_column)
        # Only successful task attempts report their files, so output from failed attempts is never published.
        staged_df = materialize(sorted_df.mapInArrow(stage, "path string, file string"))
        requested_df = names.toDF("path").distinct().withColumn("file", F.lit(None))
        batches_df = (
            staged_df.unionByName(requested_df)
            .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path")
            .groupBy("path")
            .agg(
                F.sort_array(F.collect_list("file")).alias("files"),
                F.bool_or(F.isnull("file")).alias("wanted"),
            )
        )
        batches_df.filter("wanted").foreach(
            partial(
                _publish, folder=folder, run=staging.run, write=write, ending=ending
            )
        )


def write_lines(rows: Iterable[pa.RecordBatch], file: Path) -> None:
    """Write the single column of ``rows`` as newline-delimited text."""
    with file.open("wb") as stream:
        for chunk in rows:
            stream.writelines(
                (text.as_py() or b"") + b"\n"
                for text in chunk.column(0).cast(pa.large_binary())
            )


def write_parquet(
    rows: Iterable[pa.RecordBatch], file: Path, schema: pa.Schema
) -> None:
    """Write ``rows`` as Parquet. The file includes ``schema`` even if there are no rows."""
    with pa.OSFile(str(file), "wb") as stream, pq.ParquetWriter(
        stream, schema, store_schema=False
    ) as writer:
        for chunk in rows:
            writer.write_table(pa.table(chunk.columns, schema=schema))


def _write_staged_files(
    rows: Iterator[pa.RecordBatch],
    path_column: str,
    folder: Path,
    write: FileWriter,
    ending: str,
) -> Iterator[pa.RecordBatch]:
    """Stage a task's rows as one file per batch, each in its own directory, and yield each ``path`` and ``file``."""
    attempt_id = f"{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}"
    for index, (batch_path, slices) in enumerate(
        groupby(_split_by_path(rows, path_column), itemgetter(0))
    ):
        file = f"{attempt_id}/{index}/part-{attempt_id}{ending}"
        (folder / file).parent.mkdir(parents=True)
        write(map(itemgetter(1), slices), folder / file)
        yield pa.record_batch(
            {
                "path": pa.array([batch_path], pa.string()),
                "file": pa.array([file], pa.string()),
            }
        )


def _split_by_path(
    rows: Iterator[pa.RecordBatch], path_column: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for chunk in rows:
        columns = [name for name in chunk.schema.names if name != path_column]
        paths = pc.run_end_encode(chunk.column(path_column))
        values = chunk.select(columns)
        for batch_path, (start, end) in zip(
            paths.values.to_pylist(), pairwise([0, *paths.run_ends.to_pylist()])
        ):
            yield batch_path, values.slice(start, end - start)


def _publish(
    batch: Row, folder: Path, run: str, write: FileWriter, ending: str
) -> None:
    """Move a batch's staged files into one directory and rename it to the batch path. This is idempotent."""
    lake = folder.parent
    storage_path = get_storage_path(batch.path)
    target = Path(f"{lake}/{storage_path}")
    first, *others = (
        folder / file
        for file in batch.files or [f"empty/{uuid.uuid4().hex}/part-{run}{ending}"]
    )
    if (target / first.name).exists():
        return
    if not batch.files:
        first.parent.mkdir(parents=True)
        write([], first)
    for file in others:
        if not first.with_name(file.name).exists():
            file.rename(first.with_name(file.name))
    first.with_name("_SUCCESS").touch()
    if target.exists():
        _move(target, Path(f"{lake}/{PREVIOUS_VERSIONS_DIR}/{run}/{storage_path}"))
    _move(first.parent, target)


def _move(source: Path, target: Path) -> None:
    target.parent.mkdir(parents=True, exist_ok=True)
    source.rename(target)
