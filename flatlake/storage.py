"""Shared storage utilities: path lookups, scratch space, and intermediate results that survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Writer options that create a _SUCCESS marker regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. Storage errors are raised rather than treated as a missing path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any path."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, matching how Spark reports file names."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """Return the local path that tasks can open directly, or None if ``path`` is only accessible through Hadoop."""
    uri = qualify_path(spark, path)
    return re.sub(r"\Afile:(//[^/]*)?", "", uri) if uri.startswith("file:") else None


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a metadata directory's direct children, or an empty list if it is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def has_partitions(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` exists and contains a ``column=value`` partition directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return False
    children = fs.listStatusIterator(hadoop_path)
    while children.hasNext():
        if "=" in children.next().getPath().getName():
            return True
    return False


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}.")


def partition_writer(
    rows: DataFrame, path: str, columns: Sequence[str], overwrite: bool = True
) -> DataFrameWriter:
    """Return a writer that overwrites or appends to only the partitions of ``path`` present in ``rows``.

    Dynamic partition overwrite stages all files and then renames them, which requires a copy on object stores.
    An empty target is therefore written directly.
    """
    writer = rows.write.partitionBy(*columns)
    if overwrite and has_partitions(rows.sparkSession, path):
        return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.mode("append")


class OwnedFolder:
    """A uniquely named directory created by this run. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._file_system, self._location = resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Register the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        temp_folder = OwnedFolder(spark, f"file://{tempfile.gettempdir()}", "flatlake")
        temp_folder.remove_on_exit()
        folder = temp_folder.path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    folder = OwnedFolder(spark, get_shared_folder(spark), label)
    folder.remove_on_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that every later read sees the same data."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Spill a DataFrame too large for memory to temporary Parquet on shared storage for reuse across actions."""
    spark = rows.sparkSession
    folder = OwnedFolder(spark, get_shared_folder(spark), "spool")
    try:
        rows.write.mode("append").parquet(folder.path)
        yield spark.read.schema(rows.schema).parquet(escape_glob(folder.path))
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache an expensive-to-parse DataFrame for reuse across actions. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
