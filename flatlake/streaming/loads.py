"""Streaming load metrics derived from the lake's object listing and the load manifest."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlake.functions.paths import mark_from_path, raw_batch_of, strip_success_marker
from flatlake.functions.periods import month_number, valid_period
from flatlake.operators.skew import salted_join
from flatlake.sinks.keyed_table import KeyedTable, bucket_of
from flatlake.storage import cached, materialize
from flatlake.streaming.job import StreamJob


class DatasetMarks(StreamJob):
    """Tracks each dataset's high-water mark and loaded volume, counting only the latest manifest entry per batch.

    Each micro-batch looks up only the batches it references and adds the deltas to their datasets' totals. Batches
    are bucketed by the month in their name, so new entries are compared only with recent ones.
    """

    inputs = ("load_manifest",)
    batch_schema = "dataset string, path string, loaded_at timestamp_ntz, n_rows bigint"
    mark_schema = (
        "dataset string, mark string, last_loaded_at timestamp_ntz, n_batches bigint, n_rows_loaded bigint, "
        "batch_id bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        month_bucket = bucket_of(
            F.substring(mark_from_path(F.col("path")), 1, len("yyyy-MM"))
        )
        keys = ["dataset", "path"]
        dataset_bucket = bucket_of("dataset")
        self._batches = KeyedTable(
            spark,
            f"{self.folder}/batches",
            self.batch_schema,
            keys,
            bucket=month_bucket,
        )
        self._marks = KeyedTable(
            spark,
            f"{self.folder}/marks",
            self.mark_schema,
            ["dataset"],
            bucket=dataset_bucket,
        )

    def prepare(self, manifest_df: DataFrame) -> DataFrame:
        return manifest_df.select(
            "dataset",
            "path",
            valid_period(F.col("hi")).alias("mark"),
            "loaded_at",
            "n_rows",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        entry = F.struct("loaded_at", "n_rows")
        incoming_df = batch_df.groupBy("dataset", "path").agg(
            F.max("mark").alias("mark"), F.max(entry).alias("new")
        )
        stored_df = self._batches.read_near(batch_df).select(
            "dataset", "path", entry.alias("old")
        )
        joined_df = incoming_df.join(stored_df, ["dataset", "path"], "left")
        merged_df = materialize(joined_df.withColumn("new", F.greatest("new", "old")))
        # Update totals first: until the batches are upserted, replaying this micro-batch yields the same deltas.
        self._add_to_totals(merged_df, batch_id)
        self._batches.upsert(merged_df.select("dataset", "path", "new.*"))

    def read(self) -> DataFrame:
        return self._marks.read().drop("batch_id")

    def _add_to_totals(self, merged_df: DataFrame, batch_id: int) -> None:
        """Add each batch's delta to its dataset's totals, skipping datasets this micro-batch already updated."""
        deltas_df = merged_df.select(
            "dataset",
            "mark",
            F.col("new.loaded_at").alias("last_loaded_at"),
            F.col("old").isNull().cast("bigint").alias("n_batches"),
            (
                F.coalesce("new.n_rows", F.lit(0)) - F.coalesce("old.n_rows", F.lit(0))
            ).alias("n_rows_loaded"),
        )
        totals_df = self._marks.read_near(merged_df).join(
            merged_df.select("dataset").distinct(), "dataset", "left_semi"
        )
        self._marks.upsert(
            totals_df.unionByName(deltas_df, allowMissingColumns=True)
            .groupBy("dataset")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("mark", "last_loaded_at", "batch_id")
                ),
                *(F.sum(name).alias(name) for name in ("n_batches", "n_rows_loaded")),
            )
            .filter(~F.col("batch_id").eqNullSafe(batch_id))
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )


class LoadDelays(StreamJob):
    """Tracks each raw batch's landing-to-load latency in seconds; null if it was not loaded within ``deadline``.

    A stream-stream outer join requires a watermark, which would drop late entries. Instead, both sides are
    persisted, and a landing event is rejoined whenever it or a manifest entry for its batch arrives. Both sides are
    bucketed by month, and the deadline bounds which months can contain a match.
    """

    inputs = ("lake_objects", "load_manifest")
    entry_schema = "path string, loaded_at timestamp_ntz"
    delay_schema = (
        "object_path string, landed_at timestamp_ntz, delay_seconds bigint, path string"
    )

    def __init__(
        self, spark: SparkSession, folder: str, deadline: timedelta = timedelta(hours=1)
    ):
        super().__init__(spark, folder)
        self.deadline = deadline
        loaded_bucket, landed_bucket = (
            bucket_of(month_number(F.col(name))) for name in ("loaded_at", "landed_at")
        )
        entry_keys = ["path", "loaded_at"]
        self._entries = KeyedTable(
            spark,
            f"{self.folder}/entries",
            self.entry_schema,
            entry_keys,
            bucket=loaded_bucket,
        )
        self._delays = KeyedTable(
            spark,
            f"{self.folder}/delays",
            self.delay_schema,
            ["object_path"],
            bucket=landed_bucket,
        )

    def prepare(self, objects_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
        path = F.col("path")
        landings_df = objects_df.filter(
            raw_batch_of(path) == strip_success_marker(path)
        ).select(
            strip_success_marker(path).alias("path"),
            path.alias("object_path"),
            F.col("modification_time").alias("landed_at"),
        )
        return landings_df.unionByName(
            manifest_df.select("path", "loaded_at"), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        landed_at = F.col("landed_at")
        loaded_at = F.col("loaded_at")
        is_landing = F.col("object_path").isNotNull()
        with cached(batch_df):
            new_entries_df = (
                batch_df.filter(~is_landing).select("path", "loaded_at").distinct()
            )
            self._entries.upsert(new_entries_df)
            candidates_df = self._delays.read_near(
                new_entries_df.select(
                    _explode_date_range(
                        loaded_at - self.deadline, loaded_at, "landed_at"
                    )
                )
            )
            affected_df = candidates_df.join(
                new_entries_df.select("path").distinct(), "path", "left_semi"
            )
            landings_df = materialize(
                batch_df.filter(is_landing)
                .unionByName(affected_df, allowMissingColumns=True)
                .groupBy("path", "object_path")
                .agg(F.max("landed_at").alias("landed_at"))
            )
            entries_df = self._entries.read_near(
                landings_df.select(
                    _explode_date_range(
                        landed_at, landed_at + self.deadline, "loaded_at"
                    )
                )
            )
            matches_df = salted_join(
                entries_df, landings_df, ["path"], spread_by="loaded_at"
            )
            delay = loaded_at - landed_at
            self._delays.upsert(
                matches_df.filter(delay.between(timedelta(0), self.deadline))
                .unionByName(landings_df, allowMissingColumns=True)
                .groupBy(*landings_df.columns)
                .agg(F.min(delay).cast("bigint").alias("delay_seconds"))
            )

    def read(self) -> DataFrame:
        return self._delays.read().drop("path")


def _explode_date_range(start: Column, end: Column, name: str) -> Column:
    """Generate one row per calendar date from ``start`` to ``end``, inclusive."""
    return F.explode(F.sequence(start.cast("date"), end.cast("date"))).alias(name)
