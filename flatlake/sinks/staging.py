"""Staging for batches, which are published to their final lake paths after Spark has written them."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from flatlake.functions.paths import PATH_ESCAPES
from flatlake.storage import OwnedFolder, resolve_hadoop_path

# Archive directory for previous versions of overwritten batches. Like the staging directory, it is hidden from Spark.
PREVIOUS_VERSIONS_DIR = "_previous"


class Staging:
    """Context manager for a temporary staging directory in a lake. The directory is deleted on exit.

    Publishing moves a batch to its final path and adds a ``_SUCCESS`` marker. An existing batch at that path is
    archived to ``_previous/<run>/<path>`` rather than deleted. If a job fails while publishing, rerun it to recover.
    """

    def __init__(self, spark: SparkSession, lake: str):
        self._lake = lake.rstrip("/")
        self._folder = OwnedFolder(spark, lake, "_staging")
        self._file_system, _ = resolve_hadoop_path(spark, lake)
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._location = self._hadoop.Path
        self.path = self._folder.path
        self.run = self._folder.name.rpartition("-")[2]

    def __enter__(self) -> Staging:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def holds(self, name: str) -> bool:
        """Return whether ``name`` exists in the staging directory."""
        return self._file_system.exists(self._staged(name))

    def copy(self, name: str, new_name: str) -> None:
        """Copy the staged directory ``name`` to ``new_name``. Intended for small directories."""
        fs = self._file_system
        self._hadoop.FileUtil.copy(
            fs, self._staged(name), fs, self._staged(new_name), False, fs.getConf()
        )

    def publish(self, name: str, batch_path: str) -> None:
        """Move the staged directory ``name`` to ``batch_path`` in the lake. Safe to call from multiple threads."""
        storage_path = get_storage_path(batch_path)
        target = self._location(f"{self._lake}/{storage_path}")
        if self._file_system.exists(target):
            self._move(
                target,
                self._location(
                    f"{self._lake}/{PREVIOUS_VERSIONS_DIR}/{self.run}/{storage_path}"
                ),
            )
        self._move(self._staged(name), target)
        self._file_system.createNewFile(self._location(target, "_SUCCESS"))

    def _staged(self, name: str):
        return self._location(f"{self.path}/{name}")

    def _move(self, source, target) -> None:
        self._file_system.mkdirs(target.getParent())
        if not self._file_system.rename(source, target):
            raise OSError(f"Could not move {source} to {target}.")


def get_storage_path(batch_path: str) -> str:
    """Return a batch's escaped storage path, relative to the lake root."""
    return "/".join(map(safe_name, batch_path.rsplit("/", 2)))


def safe_name(name: str) -> str:
    """Escape a data-derived name as a single path segment to prevent path traversal. Ordinary names are unchanged."""
    return re.sub(r"[/:]|\A\.(?=\.?\Z)", lambda match: PATH_ESCAPES[match[0]], name)
