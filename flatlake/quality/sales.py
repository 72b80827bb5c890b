"""Reports on the uncurated sales: column profiles, unknown towns, duplicates, late arrivals and snapshot diffs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlake.analytics.sales import filter_valid_months
from flatlake.frames import create_small_df
from flatlake.functions.flats import LEASE_YEARS, is_valid_lease_year, lease_months_left
from flatlake.functions.periods import load_time, month_number, parse_month
from flatlake.operators.skew import lookup_join
from flatlake.schemas import SALE_COLUMNS, SALE_TYPES
from flatlake.sources.snapshots import parse_archived_lines, snapshot_dates
from flatlake.taxonomy import DEFAULT_TAXONOMY, Taxonomy


def profile_columns(sales: DataFrame) -> DataFrame:
    """Profile each sale column: null, blank and exact distinct counts, top value frequency and max string length."""

    def build_unpivot_struct(name: str) -> Column:
        is_string = SALE_TYPES[name] == "string"
        string_value, numeric_value = (
            (F.col(name), F.lit(None)) if is_string else (F.lit(None), F.col(name))
        )
        bigint_value, double_value = (
            (numeric_value, F.lit(None))
            if SALE_TYPES[name] == "bigint"
            else (F.lit(None), numeric_value)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            string_value.cast("string").alias("text"),
            bigint_value.cast("bigint").alias("whole"),
            double_value.cast("double").alias("fraction"),
        )

    unpivoted = sales.select(
        F.inline(F.array(*map(build_unpivot_struct, SALE_COLUMNS)))
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()
    is_null = (
        F.col("text").isNull() & F.col("whole").isNull() & F.col("fraction").isNull()
    )
    is_blank = (F.trim("text") == "") | F.isnan("fraction")
    n_rows = F.col("count")
    profile = value_counts.groupBy("column_name").agg(
        F.sum(F.when(is_null, n_rows)).alias("n_null"),
        F.sum(F.when(is_blank, n_rows)).alias("n_blank"),
        F.count_if(~is_null).alias("n_distinct"),
        F.max(F.when(~is_null, n_rows)).alias("top_count"),
        F.max(F.length("text")).alias("max_length"),
    )
    column_names = create_small_df(
        sales.sparkSession, zip(SALE_COLUMNS), "column_name string"
    )
    return column_names.join(profile, "column_name", "left").fillna(
        0, ["n_null", "n_blank", "n_distinct", "top_count"]
    )


def find_unknown_towns(
    sales: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY, max_edits: int = 2
) -> DataFrame:
    """Return towns missing from the taxonomy, with their sale count and closest known town within ``max_edits``."""
    normalized_town = F.trim(F.upper("town"))
    edit_distances = F.transform(
        F.lit(taxonomy.towns).cast("array<string>"),
        lambda known_town: F.struct(
            F.levenshtein(normalized_town, known_town, max_edits).alias("n_edits"),
            known_town.alias("suggested_town"),
        ),
    )
    return (
        sales.filter(~taxonomy.knows(F.col("town")))
        .groupBy("town")
        .agg(F.count("*").alias("n_sales"))
        .withColumn(
            "nearest",
            F.array_min(F.filter(edit_distances, lambda match: match.n_edits >= 0)),
        )
        .select("town", "n_sales", "nearest.suggested_town", "nearest.n_edits")
    )


def find_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Find groups of rows that match on all sale columns. These may be distinct sales or rows loaded twice.

    Duplicates are rare, so row hashes are counted first and only rows with a repeated hash are compared in full.
    """
    hashed_sales = sales.withColumn("digest", F.xxhash64(*SALE_COLUMNS))
    duplicate_hashes = (
        hashed_sales.groupBy("digest")
        .count()
        .filter(F.col("count") >= 2)
        .select("digest")
    )
    return (
        lookup_join(hashed_sales, duplicate_hashes, ["digest"], spread_by="record_id")
        .groupBy(*SALE_COLUMNS)
        .agg(
            F.min("record_id").alias("first_record_id"),
            F.count("*").alias("n_copies"),
            F.count_distinct("published_at").alias("n_publications"),
        )
        .filter(F.col("n_copies") >= 2)
        .select(
            "first_record_id",
            "month",
            "town",
            "resale_price",
            "n_copies",
            "n_publications",
        )
    )


def count_late_arrivals(sales: DataFrame) -> DataFrame:
    """Count each month's sales published after the month was loaded, which loading by high-water mark misses."""
    loaded_at = load_time(F.col("month"))
    days_late = F.when(
        F.col("published_at") > loaded_at, F.datediff("published_at", loaded_at)
    )
    return (
        sales.withColumn("month", parse_month(F.col("month")))
        .groupBy("month")
        .agg(
            F.count("*").alias("n_sales"),
            F.count(days_late).alias("n_late"),
            F.max(days_late).alias("max_days_late"),
        )
        .filter(F.col("month").isNotNull())
        .select(
            "month",
            "n_sales",
            "n_late",
            (F.col("n_late") / F.col("n_sales")).alias("late_share"),
            "max_days_late",
        )
    )


def count_lease_mismatches(sales: DataFrame, tolerance_months: int = 24) -> DataFrame:
    """Count each month's sales with a checkable remaining lease, and those inconsistent with their lease start year.

    Leases are assumed to start in January. The actual month is unknown and some remaining leases are stated
    in whole years only; the default tolerance allows for both.
    """
    lease_year = F.col("lease_commence_date")
    expected_end = F.when(
        is_valid_lease_year(lease_year, F.col("sale_year")),
        (lease_year + LEASE_YEARS) * 12,
    )
    stated_end = month_number(F.col("month")) + lease_months_left(
        F.col("remaining_lease")
    )
    return (
        filter_valid_months(sales)
        .withColumn("months_off", F.abs(stated_end - expected_end).cast("int"))
        .groupBy("month")
        .agg(
            F.count("*").alias("n_sales"),
            F.count("months_off").alias("n_checked"),
            F.count_if(F.col("months_off") > tolerance_months).alias("n_contradicting"),
            F.max("months_off").alias("max_months_off"),
        )
    )


def diff_snapshots(archive: DataFrame) -> DataFrame:
    """Return the sales whose row count differs between the earliest and latest archived snapshots.

    Sales have no primary key, so all fields are compared as exact strings. A corrected sale appears twice:
    once as removed and once as added.
    """
    earliest_date, latest_date = snapshot_dates(archive)
    is_old = F.col("taken_on") == earliest_date
    is_new = F.col("taken_on") == latest_date
    n_old, n_new = F.col("n_old"), F.col("n_new")
    return (
        parse_archived_lines(archive.filter(is_old | is_new))
        .groupBy(*SALE_COLUMNS)
        .agg(F.count_if(is_old).alias("n_old"), F.count_if(is_new).alias("n_new"))
        .filter(n_old != n_new)
        .withColumn(
            "change",
            F.when(n_old == 0, "added")
            .when(n_new == 0, "removed")
            .otherwise("recounted"),
        )
    )
