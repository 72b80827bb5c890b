"""Row-level validation rules for sales, and the split into accepted and quarantined rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlake.functions.flats import is_valid_lease_year, is_storey_range
from flatlake.functions.numbers import is_positive
from flatlake.functions.periods import is_month, parse_month
from flatlake.session import setting
from flatlake.taxonomy import DEFAULT_TAXONOMY, Taxonomy

# The latest lease year that is accepted when the year of sale is unknown.
MAX_LEASE_YEAR = 2100


def broken_rules(taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> Column:
    """Return the comma-separated names of the rules that an uncurated sale fails. A null fails its column's rule."""
    sale_year = F.coalesce(F.year(parse_month(F.col("month"))), F.lit(MAX_LEASE_YEAR))
    rules = {
        "bad_month": is_month(F.col("month")),
        "unknown_town": taxonomy.knows(F.col("town")),
        "bad_storey": is_storey_range(F.col("storey_range")),
        "bad_area": is_positive(F.col("floor_area_sqm")),
        "bad_price": is_positive(F.col("resale_price")),
        "bad_lease_year": is_valid_lease_year(F.col("lease_commence_date"), sale_year),
    }
    return F.concat_ws(
        ",",
        *(
            F.when(is_valid, None).otherwise(rule_name)
            for rule_name, is_valid in rules.items()
        ),
    )


def quarantine_sales(
    sales: DataFrame, path: str, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Write each sale unchanged to the ``verdict=accepted`` or ``verdict=quarantined`` partition of a new directory.

    The write is a single pass and a single commit, so the two partitions together always match the input exactly.
    Returns the stored quarantined rows, with their violations listed in ``broken_rules``.
    """
    is_quarantined = F.col("broken_rules") != ""
    validated_sales = sales.withColumn(
        "broken_rules", broken_rules(taxonomy)
    ).withColumns(
        {
            "broken_rules": F.when(is_quarantined, F.split("broken_rules", ",")),
            "verdict": F.when(is_quarantined, "quarantined").otherwise("accepted"),
        }
    )
    # Allow more concurrent writers than partition values; otherwise Spark sorts each task's rows by verdict.
    with setting(sales.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "3"):
        validated_sales.write.mode("errorifexists").partitionBy("verdict").parquet(path)
    stored_sales = sales.sparkSession.read.schema(validated_sales.schema).parquet(path)
    return stored_sales.filter(F.col("verdict") == "quarantined").drop("verdict")
