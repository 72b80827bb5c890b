"""Parse paginated API responses: ``{"result": {"total": N, "records": [{...}]}}``, one row per attempt.

Record fields are read as strings, so quoted and unquoted numbers are equivalent. Missing fields are null and
unknown fields are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlake.feeds import Feed
from flatlake.frames import with_expensive_column
from flatlake.functions.documents import parse_json_object
from flatlake.functions.numbers import parse_whole
from flatlake.operators.ordering import top_n_per_group
from flatlake.schemas import text_ddl

# Key columns that identify a page across attempts.
PAGE_KEYS = ("pull_id", "page_offset")

# Bitmap size in 64-bit words. Keeps false positives low for up to about ten million retried pages.
RETRY_BITMAP_WORDS = 2**20

# Either a list of field names to parse as a struct, or ``VARIANT_MAP_SCHEMA``.
RecordSchema = Sequence[str] | str

# Schema for records with arbitrary fields. Variants preserve whether a number was quoted.
VARIANT_MAP_SCHEMA = "map<string, variant>"

# Holds the variant map in extracts whose records have no fixed schema.
RAW_RECORD_COLUMN = "_record"


def parse_envelope(body: Column, record_schema: RecordSchema) -> Column:
    """Parse a page body into a struct of ``total`` and ``records``; ``records`` is null if the body is unreadable."""

    def parse(record_type: str) -> Column:
        return parse_json_object(
            body, f"result struct<total: string, records: array<{record_type}>>"
        ).result

    def transform_records(page: Column, convert: Callable[[Column], Column]) -> Column:
        return page.withField("records", F.transform(page.records, convert))

    # Well-formed pages parse in a single pass. Fall back to per-record conversion only if that fails,
    # for example when a record is not a JSON object.
    record_type = (
        VARIANT_MAP_SCHEMA
        if record_schema == VARIANT_MAP_SCHEMA
        else f"struct<{text_ddl(record_schema)}>"
    )
    candidates = [parse(record_type)]
    if record_schema == VARIANT_MAP_SCHEMA:
        candidates.append(
            transform_records(
                parse("variant"), lambda record: record.try_cast(record_type)
            )
        )
    return F.coalesce(
        *candidates,
        transform_records(
            parse("string"), lambda record: F.from_json(record, record_type)
        ),
    )


def get_latest_period(records: Column, feed: Feed) -> Column:
    """Return the period of the first record in a page sorted newest first, or null if it is invalid."""
    return feed.valid(F.get(records, 0)[feed.period_field])


def parse_pages(pages_df: DataFrame, record_schema: RecordSchema) -> DataFrame:
    """Add ``total`` and ``records`` to every attempt. ``records`` is null unless the page is readable.

    A page is readable if its status is 200 and its body is valid JSON with a ``result.records`` list.
    """
    envelope = F.when(
        F.col("http_status") == 200, parse_envelope(F.col("body"), record_schema)
    )
    total = parse_whole(F.col("_page.total"))
    return (
        with_expensive_column(pages_df, "_page", envelope)
        .withColumns(
            {"total": F.when(total >= 0, total), "records": F.col("_page.records")}
        )
        .drop("_page")
    )


def parse_readable_pages(pages_df: DataFrame, record_schema: RecordSchema) -> DataFrame:
    """Parse pages and filter out unreadable attempts."""
    return (
        parse_pages(pages_df, record_schema)
        .filter(F.col("records").isNotNull())
        .drop("body")
    )


def get_latest_attempts(readable_df: DataFrame) -> DataFrame:
    """Deduplicate readable attempts, keeping the highest ``page_id`` for each page."""
    return top_n_per_group(
        readable_df, 1, "_attempt", PAGE_KEYS, [F.desc("page_id")]
    ).drop("_attempt")


def parse_deduplicated_pages(
    pages_df: DataFrame, record_schema: RecordSchema
) -> DataFrame:
    """Parse pages, keeping only the latest readable attempt for each.

    Most pages are fetched once and skip the shuffle. Retried pages are detected with a fixed-size bitmap of page
    key hashes, which is safe to broadcast. A false positive only causes that page to be shuffled too.
    """
    key_hash = F.xxhash64(*PAGE_KEYS)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(RETRY_BITMAP_WORDS))
    bit_index = F.pmod(key_hash, F.lit(64)).cast("int")
    bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    ).alias("_bits")
    bitmap_df = (
        pages_df.groupBy(*PAGE_KEYS)
        .count()
        .filter(F.col("count") > 1)
        .groupBy(word_index.alias("_word"))
        .agg(bitmask)
    )
    readable_df = parse_readable_pages(
        pages_df.withColumn("_word", word_index).join(
            F.broadcast(bitmap_df), "_word", "left"
        ),
        record_schema,
    )
    was_retried = F.getbit(F.coalesce("_bits", F.lit(0)), bit_index) == 1
    return (
        readable_df.filter(~was_retried)
        .unionByName(get_latest_attempts(readable_df.filter(was_retried)))
        .drop("_word", "_bits")
    )


def unnest_records(
    parsed_df: DataFrame, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Explode parsed pages into one row per record, with the ``keep`` columns followed by the record's fields.

    ``keep`` may reference page columns and ``position``, the record's zero-based index within its page.
    """
    return parsed_df.select(
        "*", F.posexplode("records").alias("position", "record")
    ).select(*keep, "record.*")


def extract_deduplicated_records(
    pages_df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the records from the latest readable attempt for each page."""
    return unnest_records(parse_deduplicated_pages(pages_df, fields), keep)


def field_text(record: Column, name: str) -> Column:
    """Extract a field as a string from a record parsed with ``VARIANT_MAP_SCHEMA``."""
    return F.try_element_at(record, F.lit(name)).try_cast("string")


def extract_raw_records(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Explode pages parsed with ``VARIANT_MAP_SCHEMA`` into rows of ``RAW_RECORD_COLUMN`` and its period string."""
    records_df = parsed_df.select(F.explode("records").alias(RAW_RECORD_COLUMN))
    return records_df.withColumn(
        feed.period_field, field_text(F.col(RAW_RECORD_COLUMN), feed.period_field)
    )


def union_pages(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union extracts by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
