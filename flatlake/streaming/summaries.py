"""Streaming aggregations over published sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatlake.analytics.sales import price_aggregates, filter_valid_prices
from flatlake.frames import all_not_null, window_by
from flatlake.functions.periods import load_time, parse_month
from flatlake.operators.curation import classify_region
from flatlake.operators.ordering import with_preceding_aggregate
from flatlake.operators.skew import HotKeys, salted_join
from flatlake.schemas import STREET_KEYS
from flatlake.sinks.keyed_table import KeyedTable, bucket_of
from flatlake.storage import cached
from flatlake.streaming.job import StreamJob
from flatlake.taxonomy import DEFAULT_TAXONOMY, Taxonomy


class PriceSummary(StreamJob):
    """Aggregate prices by month, town and flat type. Each micro-batch upserts only the groups it changed."""

    inputs = ("resale_raw",)
    output_mode = "update"
    keys = ("month", "town", "flat_type")
    schema = (
        "month date, town string, flat_type string, region string, "
        "n_sales bigint, min_price float, mean_price double, max_price float"
    )

    def __init__(
        self, spark: SparkSession, folder: str, taxonomy: Taxonomy = DEFAULT_TAXONOMY
    ):
        super().__init__(spark, folder)
        self.taxonomy = taxonomy
        self._table = KeyedTable(
            spark, f"{self.folder}/summary", self.schema, self.keys
        )

    def prepare(self, sales: DataFrame) -> DataFrame:
        grouped = sales.withColumn("month", parse_month(F.col("month"))).groupBy(
            *self.keys
        )
        return classify_region(grouped.agg(*price_aggregates()), self.taxonomy)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_df)

    def read(self) -> DataFrame:
        return self._table.read()


class PublicationVolume(StreamJob):
    """Count published, invalid-month and late sales per region over sliding windows that start each midnight.

    State is kept per day and region. Windows are rolled up from the daily counts, which avoids replicating each
    sale into every window. The number of days bounds the result size, so each batch overwrites the whole table.
    """

    inputs = ("resale_raw",)
    output_mode = "complete"
    counts = ("n_published", "n_bad_month", "n_late")
    schema = "window_start date, region string, n_published bigint, n_bad_month bigint, n_late bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        taxonomy: Taxonomy = DEFAULT_TAXONOMY,
        window_days: int = 7,
    ):
        super().__init__(spark, folder)
        self.taxonomy = taxonomy
        self.window_days = window_days
        self._table = KeyedTable(
            spark, f"{self.folder}/windows", self.schema, ["window_start", "region"]
        )

    def prepare(self, sales: DataFrame) -> DataFrame:
        month = F.col("month")
        published_at = F.col("published_at")
        return (
            classify_region(
                sales.withColumn("month", parse_month(month)), self.taxonomy
            )
            .groupBy(published_at.cast("date").alias("day"), "region")
            .agg(
                F.count("*").alias("n_published"),
                F.count_if(month.isNull()).alias("n_bad_month"),
                F.count_if(published_at > load_time(month)).alias("n_late"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        exploded_df = batch_df.withColumn(
            "days_in", F.explode(F.sequence(F.lit(0), F.lit(self.window_days - 1)))
        )
        windows = exploded_df.groupBy(
            F.date_sub("day", "days_in").alias("window_start"), "region"
        )
        self._table.replace(
            windows.agg(*(F.sum(name).alias(name) for name in self.counts))
        )

    def read(self) -> DataFrame:
        return self._table.read()


class RecordPrices(StreamJob):
    """Track sales that set a record-high price for their street and flat type at publication time.

    A sale that is not a record high can never become one, and any record it would invalidate is already invalidated
    by the sale holding the previous high. The output table is therefore the only state needed: new sales are merged
    with the existing record highs for their groups, and only the partitions containing those groups are read.
    """

    inputs = ("resale_raw",)
    group = (*STREET_KEYS, "flat_type")
    order = ("published_at", "record_id")
    schema = (
        "record_id bigint, town string, street_name string, flat_type string, "
        "resale_price double, previous_high double, published_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        group_bucket = bucket_of(*self.group)
        self._table = KeyedTable(
            spark,
            f"{self.folder}/records",
            self.schema,
            ["record_id"],
            bucket=group_bucket,
        )

    def prepare(self, sales: DataFrame) -> DataFrame:
        valid_df = filter_valid_prices(sales).filter(all_not_null(self.group))
        return valid_df.select("record_id", *self.group, "resale_price", "published_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        price = F.col("resale_price")
        prev_high = F.col("previous_high")
        affected_keys = batch_df.select(*self.group).distinct()
        with cached(
            salted_join(
                self._table.read_near(batch_df),
                affected_keys,
                self.group,
                spread_by="record_id",
            )
        ) as existing_df:
            merged_df = self._with_previous_high(
                batch_df.unionByName(existing_df.drop("previous_high"))
            )
            # Idempotent on restart: a replayed sale only ties its stored copy, so the strict comparison keeps one row.
            self._table.upsert(
                merged_df.filter(prev_high.isNull() | (price > prev_high)),
                removed=existing_df,
            )

    def read(self) -> DataFrame:
        return self._table.read().drop("published_at")

    def _with_previous_high(self, sales: DataFrame) -> DataFrame:
        price = F.col("resale_price")
        if HotKeys(sales, self.group):
            return with_preceding_aggregate(
                sales, "previous_high", F.max, price, self.group, self.order
            )
        preceding_window = (
            window_by(self.group)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return sales.withColumn("previous_high", F.max(price).over(preceding_window))
