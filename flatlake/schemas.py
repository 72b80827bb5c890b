"""Column names and explicit schemas. Types are never inferred from a batch's values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


def text_ddl(columns: Iterable[str]) -> str:
    """Build a DDL schema string in which every column is a string."""
    return ddl(dict.fromkeys(columns, "string"))


# The fields of a sale as the source publishes them.
SALE_TYPES = {
    "month": "string",
    "town": "string",
    "flat_type": "string",
    "block": "string",
    "street_name": "string",
    "storey_range": "string",
    "floor_area_sqm": "double",
    "flat_model": "string",
    "lease_commence_date": "bigint",
    "remaining_lease": "string",
    "resale_price": "double",
}
SALE_COLUMNS = tuple(SALE_TYPES)
SALE_NUMERIC_COLUMNS = tuple(
    name for name, data_type in SALE_TYPES.items() if data_type != "string"
)

CURATED_SALE_TYPES = SALE_TYPES | {
    "month": "date",
    "floor_area_sqm": "float",
    "lease_commence_date": "int",
    "resale_price": "float",
    "maturity": "string",
    "region": "string",
}

# Composite keys: a street name is unique only within its town, and a block number only within its street.
STREET_KEYS = ("town", "street_name")
BLOCK_KEYS = (*STREET_KEYS, "block")

# The source has no flat ID, so these columns are the closest available proxy.
COMPARABLE_FLAT_KEYS = (*BLOCK_KEYS, "flat_type", "storey_range", "floor_area_sqm")

# The sort order within each month partition of the sales table.
CLUSTER_COLUMNS = ("town", "flat_model", "flat_type")

# The overnight rate, its compounding index, and the 1, 3 and 6-month compounded rates.
RATE_NUMERIC_COLUMNS = (
    "sora",
    "sora_index",
    "comp_1m_sora",
    "comp_3m_sora",
    "comp_6m_sora",
)
RATE_COLUMNS = ("end_of_day", *RATE_NUMERIC_COLUMNS)

# Rate fields that are kept in raw batches but not loaded into the table.
UNUSED_RATE_FIELDS = (
    "interbank_overnight",
    "interbank_1w",
    "interbank_1m",
    "interbank_2m",
    "interbank_3m",
    "interbank_6m",
    "interbank_12m",
    "standing_facility_deposit",
    "standing_facility_borrow",
    "on_rmb_facility_rate",
    "commercial_bills_3m",
    "usd_sibor_3m",
    "sgs_repo_overnight_rate",
    "sor_average",
    "aggregate_volume",
    "highest_transaction",
    "lowest_transaction",
    "calculation_method",
    "preliminary",
    "published_date",
    "timestamp",
)
RATE_FIELDS = (*RATE_COLUMNS, *UNUSED_RATE_FIELDS)

RATE_TYPES = dict.fromkeys(RATE_FIELDS, "string") | dict.fromkeys(
    RATE_NUMERIC_COLUMNS, "double"
)
CURATED_RATE_TYPES = {"end_of_day": "date"} | dict.fromkeys(
    RATE_NUMERIC_COLUMNS, "float"
)

# Permissive types for uncleaned sale and rate records: all numeric columns are doubles, even the lease year.
UNCLEANED_TYPES = (
    {"_id": "string"}
    | SALE_TYPES
    | RATE_TYPES
    | dict.fromkeys(SALE_NUMERIC_COLUMNS, "double")
)

LISTING_SCHEMA = "path string, modification_time timestamp_ntz, size_bytes bigint"
DOCUMENT_SCHEMA = "path string, dataset string, landed_at timestamp_ntz, body string"
MANIFEST_SCHEMA = "dataset string, lo string, hi string, path string, n_rows bigint, loaded_at timestamp_ntz"
