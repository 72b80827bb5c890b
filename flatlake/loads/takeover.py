"""Bootstrap the table and manifest for an existing lake of rates datasets that has only raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatlake.feeds import RATES
from flatlake.functions.paths import batch_path
from flatlake.loads.bulk import (
    LandedRatesLoad,
    quarantine_rejects,
    transform_rate_batches,
)
from flatlake.operators.skew import lookup_join
from flatlake.sinks.batches import repartition_by_batch, write_raw_batches
from flatlake.sources.batches import parse_documents
from flatlake.storage import cached, materialize

# Added to the names of new extracts so that they cannot overwrite existing batches.
TAKEOVER_LABEL = "takeover"


def take_over_rates(
    documents: DataFrame, source: DataFrame, lake: str, folder: str
) -> DataFrame:
    """Restore all datasets from their landed ``documents``, then bring each up to date from the ``source``.

    A dataset's watermark is the end date in the name of its most recently landed non-empty batch. The shared table,
    its manifest and rejected records go to ``folder``; new extracts are landed and curated in the ``lake``.
    Returns each ``dataset`` with its ``found_mark``, ``n_restored``, ``n_extracted`` and ``n_appended``.
    """
    load = LandedRatesLoad(documents.sparkSession, folder)
    rejected_path = f"{folder}/rejected"

    def count_rows_by_dataset(count_col: str) -> DataFrame:
        return materialize(
            load.table.read().groupBy("dataset").agg(F.count("*").alias(count_col))
        )

    with cached(documents):
        quarantine_rejects(parse_documents(documents), rejected_path)
        load.run(documents)
        watermarks = materialize(_recover_marks(documents, load.manifest.read()))
    restored_counts = count_rows_by_dataset("n_restored")

    extracts = materialize(
        _extract_incremental_documents(watermarks, RATES.checked(source))
    )
    write_raw_batches(
        repartition_by_batch(extracts, "path", "_month"), extracts.select("path"), lake
    )
    transform_rate_batches(extracts, lake, rejected_path)
    load.run(extracts)
    extracted_counts = extracts.groupBy("dataset").agg(
        F.sum("n_rows").alias("n_extracted")
    )
    report = watermarks.join(restored_counts, "dataset", "left").join(
        extracted_counts, "dataset", "left"
    )
    report_with_totals = report.join(
        count_rows_by_dataset("n_after"), "dataset", "left"
    ).fillna(0)
    return report_with_totals.withColumn(
        "n_appended", F.col("n_after") - F.col("n_restored")
    ).drop("n_after")


def _recover_marks(documents: DataFrame, manifest: DataFrame) -> DataFrame:
    non_empty_batches = manifest.filter(F.col("n_rows") > 0).select("path", "hi")
    landing_order = F.when(F.col("hi").isNotNull(), F.struct("landed_at", "path", "hi"))
    batches = (
        documents.select("dataset", "path", "landed_at")
        .distinct()
        .join(non_empty_batches, "path", "left")
    )
    return batches.groupBy("dataset").agg(
        RATES.valid(F.max(landing_order).hi).alias("found_mark")
    )


def _extract_incremental_documents(
    watermarks: DataFrame, source: DataFrame
) -> DataFrame:
    """Extract each stale dataset's records from its watermark onwards, as one split JSON document per month."""
    day = F.col("_day")
    watermark = F.col("found_mark")
    cells = F.array(*(source[name].cast("variant") for name in source.columns))
    records = source.select(
        RATES.record_period().alias("_day"), F.to_json(cells).alias("_cells")
    )
    # Records without a valid day get an empty month, which sorts before every watermark.
    records = records.withColumn(
        "_month", F.coalesce(F.substring(day, 1, len("yyyy-MM")), F.lit(""))
    )
    months, latest_day = records.agg(F.collect_set("_month"), F.max(day)).first()

    first_month = F.coalesce(F.substring(watermark, 1, len("yyyy-MM")), F.lit(""))
    pending_months = F.filter(
        F.lit(months).cast("array<string>"), lambda month: month >= first_month
    )
    # Repartition explicitly: the watermarks would fit in one task, but each can fan out to the entire source.
    n_partitions = int(watermarks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stale_datasets = watermarks.filter(
        watermark.isNull() | (watermark < latest_day)
    ).repartition(n_partitions, "dataset")
    dataset_months = stale_datasets.withColumn("_month", F.explode(pending_months))
    data = F.array_join(
        F.sort_array(F.collect_list(F.struct("_day", "_cells")))["_cells"], ","
    )
    body = F.format_string(
        '{"columns":%s,"data":[%s]}', F.to_json(F.lit(source.columns)), data
    )
    dataset_window = Window.partitionBy("dataset")
    path = batch_path(
        F.col("dataset"),
        F.min("lo").over(dataset_window),
        F.max("hi").over(dataset_window),
        TAKEOVER_LABEL,
    )
    return (
        lookup_join(dataset_months, records, ["_month"], spread_by="dataset")
        .filter(watermark.isNull() | (day >= watermark))
        .groupBy("dataset", "_month")
        .agg(
            F.min(day).alias("lo"),
            F.max(day).alias("hi"),
            F.count("*").alias("n_rows"),
            body.alias("body"),
        )
        .withColumn("path", path)
    )
