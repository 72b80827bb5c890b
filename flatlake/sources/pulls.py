"""Validate a paginated extract (a pull) against the total reported by its first page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlake.operators.skew import lookup_join
from flatlake.sources.pages import parse_pages
from flatlake.storage import materialize


def audit_pulls(pages_df: DataFrame, keys: Sequence[str] = ("pull_id",)) -> DataFrame:
    """Return one row per pull with counts of missing and wrong-length pages and a ``complete`` flag.

    ``pages_df`` holds every attempt, with its pull's ``page_size``. Pages are expected at offset 0 and every multiple
    of the page size below the total. They are counted rather than enumerated, so an inflated total adds no cost.
    """
    offset, page_size, total, length = (
        F.col(name) for name in ("page_offset", "page_size", "total", "length")
    )
    readable_page_id = F.when(F.col("records").isNotNull(), F.col("page_id"))
    page_stats_df = materialize(
        parse_pages(pages_df, ["_id"])
        .groupBy(*keys, "page_size", "page_offset")
        .agg(
            F.count("*").alias("n_requests"),
            F.max_by(F.size("records"), readable_page_id).alias("length"),
            F.max_by("total", readable_page_id).alias("total"),
        )
    )
    totals_df = page_stats_df.filter(offset == 0).select(*keys, "total")

    is_expected = (offset == 0) | (
        (offset > 0) & (offset < total) & (offset % page_size == 0)
    )
    has_wrong_length = total.isNotNull() & (
        length != F.least(page_size, total - offset)
    )
    n_expected = F.greatest(F.expr("(total - 1) div page_size + 1"), F.lit(1))
    return (
        lookup_join(
            page_stats_df.drop("total"),
            totals_df,
            keys,
            spread_by="page_offset",
            how="left",
        )
        .groupBy(*keys, "page_size", "total")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.coalesce(F.sum(length), F.lit(0)).alias("n_records"),
            (n_expected - F.count_if(is_expected & length.isNotNull())).alias(
                "n_missing_pages"
            ),
            F.count_if(is_expected & has_wrong_length).alias("n_wrong_length"),
        )
        .withColumn(
            "complete",
            total.isNotNull()
            & (F.col("n_missing_pages") + F.col("n_wrong_length") == 0),
        )
        .drop("page_size")
    )
