"""Builders for test input rows. All addresses, prices and rates in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flatlake.schemas import RATE_NUMERIC_COLUMNS
from flatlake.sources.tables import TABLE_SCHEMAS
from flatlake.taxonomy import TOWN_RULES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

DEFAULT_TIMESTAMP = datetime(2022, 7, 2, 12)


def sale(month: str | None = "2022-06", **changes) -> dict:
    """Build a valid sale record with all eleven fields, applying ``changes`` as overrides."""
    defaults = {
        "month": month,
        "town": "BEDOK",
        "flat_type": "4 ROOM",
        "block": "1",
        "street_name": "ELM ST",
        "storey_range": "04 TO 06",
        "floor_area_sqm": 90.0,
        "flat_model": "Improved",
        "lease_commence_date": 1990,
        "remaining_lease": "66 years 07 months",
        "resale_price": 450_000.0,
    }
    return defaults | changes


def rate(day: str | None, **changes) -> dict:
    """Build a complete rate record, applying ``changes`` as overrides."""
    return {"end_of_day": day} | dict.fromkeys(RATE_NUMERIC_COLUMNS, 1.5) | changes


def make_page_body(records: Sequence, total: object = None) -> str:
    result = {
        "total": len(records) if total is None else total,
        "records": list(records),
    }
    return json.dumps({"success": True, "result": result})


def make_page(
    page_id: int, records: Sequence = (), total: object = None, **changes
) -> dict:
    """Build a valid API response row for the first page of pull 1, applying ``changes`` as overrides."""
    defaults = {
        "page_id": page_id,
        "pull_id": 1,
        "dataset": "north",
        "asked_months": [],
        "page_offset": 0,
        "fetched_at": DEFAULT_TIMESTAMP,
        "http_status": 200,
        "body": make_page_body(records, total),
    }
    return defaults | changes


def to_split_json(records: Sequence[Mapping]) -> str:
    columns = list(dict.fromkeys(name for record in records for name in record))
    return json.dumps(
        {
            "columns": columns,
            "data": [[record.get(name) for name in columns] for record in records],
        }
    )


def make_document(
    path: str, body: str, kind: str = "resale", landed_at: datetime = DEFAULT_TIMESTAMP
) -> dict:
    return {
        "path": path,
        "dataset": path.partition("/")[0],
        "kind": kind,
        "landed_at": landed_at,
        "body": body,
    }


def assign_sale_ids(sales: Iterable[Mapping]) -> list[dict]:
    """Add source metadata to each sale: a sequential ``record_id`` starting at 1 and a ``published_at`` timestamp."""
    return [
        {"record_id": record_id, "published_at": DEFAULT_TIMESTAMP} | dict(row)
        for record_id, row in enumerate(sales, start=1)
    ]


def create_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table with the schema of input table ``table_name``, filling missing columns with nulls."""
    columns = (
        column.replace("`", "").split()
        for column in TABLE_SCHEMAS[table_name].split(",")
    )
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def create_sales_df(spark: SparkSession, sales: Iterable[Mapping]) -> DataFrame:
    return create_input_df(spark, "resale_raw", assign_sale_ids(sales))


def write_tables(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except ``town_taxonomy``, which defaults to ``TOWN_RULES``."""
    rules = [
        dict(zip(("town", "maturity", "region"), rule, strict=True))
        for rule in TOWN_RULES
    ]
    rows_by_table = {"town_taxonomy": rules, **tables}
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, rows_by_table.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)
