"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flatlake.sources.tables import stream_table


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and results under one ``folder`` on shared storage."""

    # Input table names, in the order their streams are passed to the job.
    inputs: ClassVar[tuple[str, ...]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def open_inputs(self, data_dir: str) -> list[DataFrame]:
        """Open the job's input tables in ``data_dir`` as file streams."""
        return [stream_table(self.spark, data_dir, name) for name in self.inputs]

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "1 minute"), or with ``availableNow`` if omitted."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.apply)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all input received since the last run and return the stored result."""
        self.start(*streams).awaitTermination()
        return self.read()

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent: a restart can replay a partly or fully written batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result."""
