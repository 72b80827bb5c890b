"""A rates table with one current row per dataset and day, maintained by upserting revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlake.operators.curation import narrow_numerics
from flatlake.operators.rate_records import DATASET_DAY_KEYS, get_latest_rate_records
from flatlake.schemas import CURATED_RATE_TYPES, RATE_NUMERIC_COLUMNS, ddl
from flatlake.sinks.keyed_table import KeyedTable
from flatlake.storage import materialize

# Among records for the same day, the one that sorts last by these columns is the latest revision.
REVISION_ORDER = ("fetched_at", "page_id", "position")


class CurrentRates:
    """Stores each rate with its provenance, so merging pages is idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"dataset string, {ddl(CURATED_RATE_TYPES)}, page_id bigint, fetched_at timestamp_ntz, position int"
        self._table = KeyedTable(spark, path, schema, DATASET_DAY_KEYS)

    def read(self) -> DataFrame:
        """Return the current rates with their source ``page_id``."""
        return self._table.read().drop("fetched_at", "position")

    def merge(self, pages: DataFrame) -> None:
        """Upsert the new and revised days in ``pages``. Incomplete records never overwrite existing rows."""
        incoming = materialize(
            narrow_numerics(
                get_latest_rate_records(pages, REVISION_ORDER), RATE_NUMERIC_COLUMNS
            )
        )
        day = F.col("end_of_day")
        revision = F.struct(*REVISION_ORDER)
        first_day = incoming.agg(F.min(day)).first()[0]
        existing = (
            self._table.read()
            .filter(day >= first_day)
            .select(*DATASET_DAY_KEYS, revision.alias("stored"))
        )
        joined = incoming.join(existing, list(DATASET_DAY_KEYS), "left")
        self._table.upsert(
            joined.filter(F.col("stored").isNull() | (revision > F.col("stored")))
        )
