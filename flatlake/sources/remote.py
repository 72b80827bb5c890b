"""Fetch paginated extracts from remote APIs on the executors.

The first page of each pull provides its total. The remaining offsets are expanded into rows and repartitioned
evenly, so even a single large pull uses all tasks. Responses are checkpointed to shared storage before they
are read, so retrying a downstream stage does not refetch pages.
"""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flatlake.feeds import Feed
from flatlake.frames import create_small_df
from flatlake.functions.periods import day_filter, month_filter_json
from flatlake.operators.selection import closed_months_after, select_increment
from flatlake.operators.skew import lookup_join
from flatlake.schemas import RATE_NUMERIC_COLUMNS
from flatlake.sources.base import Source
from flatlake.sources.pages import (
    VARIANT_MAP_SCHEMA,
    PAGE_KEYS,
    get_latest_period,
    parse_readable_pages,
    unnest_records,
    extract_raw_records,
)
from flatlake.sources.pulls import audit_pulls
from flatlake.storage import materialize

# Takes a URL and a timeout in seconds, and returns the status and body. Raises OSError if there is no response.
Transport = Callable[[str, float], tuple[int, str | None]]

# Sort keys that keep records from moving between pages during a pull. Rate records have no ID and each day has
# multiple versions. Records that tie on all these fields are duplicates for loading purposes.
STABLE_ORDER = {
    "resale": ("_id",),
    "rates": ("end_of_day", "timestamp", *RATE_NUMERIC_COLUMNS),
}

RESPONSE_SCHEMA = (
    "page_id bigint, fetched_at timestamp_ntz, http_status int, body string"
)
PAGES_PER_RUN = 1_000


class IncompleteExtractError(RuntimeError):
    """Raised when the API does not return all requested data, even after retries."""


def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
    """Send a GET request and return the status and body. This is the default transport."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", errors="replace")
    except http.client.HTTPException as error:
        raise ConnectionError(f"Broken answer from {url}") from error


@dataclass(frozen=True)
class PageClient:
    """HTTP client with retries. ``max_parallel`` limits concurrent requests; the default is one per core."""

    transport: Transport = http_get
    timeout_seconds: float = 30.0
    retries: int = 1
    retry_delay_seconds: float = 2.0
    max_parallel: int | None = None

    def attempts(self, url: str) -> Iterator[tuple[int | None, str | None]]:
        """Yield ``(status, body)`` until a response is readable or retries run out. Both are None on a timeout."""
        for attempt in range(self.retries + 1):
            time.sleep(self.retry_delay_seconds * attempt)
            try:
                status, body = self.transport(url, self.timeout_seconds)
            except OSError:
                status, body = None, None
            yield status, body
            if status == 200 and _has_records(body):
                return


def _has_records(body: str | None) -> bool:
    try:
        return isinstance(json.loads(body)["result"]["records"], list)
    except (ValueError, KeyError, TypeError):
        return False


def build_request_url(
    endpoint: Column,
    resource: Column,
    feed: Feed,
    request_filter: Column,
    order: str | None = None,
) -> Column:
    """Build the URL for a pull, without limit and offset. A null ``request_filter`` requests the full history."""
    query_params = {
        "resource_id": resource,
        "sort": F.lit(
            order or ",".join(f"{name} asc" for name in STABLE_ORDER[feed.kind])
        ),
        (
            "filters" if feed.is_monthly else f"between[{feed.period_field}]"
        ): request_filter,
    }
    encoded_params = [
        F.concat(F.lit(f"{quote(name)}="), F.url_encode(value))
        for name, value in query_params.items()
    ]
    return F.concat(endpoint, F.lit("?"), F.concat_ws("&", *encoded_params))


def fetch_pulls(pulls_df: DataFrame, client: PageClient) -> DataFrame:
    """Fetch all pages for each ``pull_id, url, page_size`` and return one row per attempt, including failures.

    Retries stop at the first readable response, so readable attempts need no deduplication. Additional
    columns of ``pulls_df``, such as a dataset, are passed through.
    """
    first_pages_df = _fetch_pages(pulls_df, F.lit(0), client)
    # Generate offsets in chunks so that no single array holds every page of a very large pull.
    last_page = F.expr("(total - 1) div page_size")
    run_end = F.least(F.col("run_start") + PAGES_PER_RUN - 1, last_page)
    remaining_pages_df = (
        parse_readable_pages(first_pages_df, ["_id"])
        .where(last_page >= 1)
        .withColumn(
            "run_start",
            F.explode(F.sequence(F.lit(1), last_page, F.lit(PAGES_PER_RUN))),
        )
        .select(
            *pulls_df.columns, F.explode(F.sequence("run_start", run_end)).alias("page")
        )
    )
    return first_pages_df.unionByName(
        _fetch_pages(
            remaining_pages_df, F.col("page") * F.col("page_size"), client
        ).drop("page")
    )


def _fetch_pages(pulls_df: DataFrame, offset: Column, client: PageClient) -> DataFrame:
    requests_df = pulls_df.withColumn("page_offset", offset.cast("bigint"))
    schema = StructType([*requests_df.schema, *StructType.fromDDL(RESPONSE_SCHEMA)])
    fetch_partition = partial(
        _execute_requests, client=client, schema=to_arrow_schema(schema)
    )
    n_partitions = (
        client.max_parallel or pulls_df.sparkSession.sparkContext.defaultParallelism
    )
    sorted_df = requests_df.repartition(n_partitions).sortWithinPartitions(*PAGE_KEYS)
    return materialize(sorted_df.mapInArrow(fetch_partition, schema))


def _execute_requests(
    batches: Iterator[pa.RecordBatch], client: PageClient, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for request in batch.to_pylist():
            page_size = request["page_size"]
            offset = request["page_offset"]
            responses = client.attempts(
                f"{request['url']}&limit={page_size}&offset={offset}"
            )
            for page_id, (status, body) in enumerate(
                responses, start=offset // page_size * (client.retries + 1)
            ):
                response = {
                    "page_id": page_id,
                    "fetched_at": datetime.now(UTC),
                    "http_status": status,
                    "body": body,
                }
                yield pa.RecordBatch.from_pylist([request | response], schema)


def scan_paged(
    pulls_df: DataFrame, client: PageClient, fields: Sequence[str]
) -> DataFrame:
    """Fetch multiple pulls and return the ``fields`` of their records as strings.

    Each record includes its pull's columns and its ``row_no`` within the pull. A failed pull does not stop the
    others: ``complete`` indicates whether the record's pull was fetched in full.
    """
    pages_df = fetch_pulls(pulls_df, client)
    audit_df = audit_pulls(pages_df).select("pull_id", "complete")
    readable_df = parse_readable_pages(pages_df, fields)
    joined_df = lookup_join(
        readable_df,
        audit_df,
        ["pull_id"],
        spread_by="page_offset",
        rows_per_piece=PAGES_PER_RUN,
    )
    passthrough_columns = [
        name for name in pulls_df.columns if name not in ("url", "page_size")
    ]
    row_no = F.col("page_offset") + F.col("position") + 1
    return unnest_records(
        joined_df, [*passthrough_columns, "complete", row_no.alias("row_no")]
    )


@dataclass(frozen=True)
class RemoteSource(Source):
    """Source for one dataset of a paginated API. Pushes down period filters and raises on incomplete extracts."""

    spark: SparkSession
    endpoint: str
    resource: str
    client: PageClient = PageClient()
    page_size: int | None = None

    def probe(self, feed: Feed, mark: str) -> str | None:
        request_df = self._pull(
            feed, F.lit(None), page_size=1, order=f"{feed.period_field} desc"
        )
        responses_df = parse_readable_pages(
            _fetch_pages(request_df, F.lit(0), self.client), [feed.period_field]
        )
        row = responses_df.select(
            get_latest_period(F.col("records"), feed).alias("latest")
        ).first()
        if row is None:
            raise IncompleteExtractError(
                f"{self.endpoint} gave no readable answer for {self.resource}."
            )
        return row.latest

    def extract(
        self, feed: Feed, mark: str | None, latest: str | None, as_of: date
    ) -> DataFrame:
        if mark is None:
            request_filter = F.lit(None)
        elif feed.is_monthly:
            request_filter = month_filter_json(
                F.lit(closed_months_after(mark, latest, as_of))
            )
        else:
            request_filter = day_filter(F.lit(mark), F.lit(latest))
        pages_df = fetch_pulls(
            self._pull(feed, request_filter, self.page_size or feed.page_size),
            self.client,
        )
        audit = audit_pulls(pages_df).first()
        if not audit.complete:
            raise IncompleteExtractError(
                f"{self.endpoint} delivered only part of {self.resource}: {audit.asDict()}"
            )
        return select_increment(
            extract_raw_records(
                parse_readable_pages(pages_df, VARIANT_MAP_SCHEMA), feed
            ),
            feed,
            mark,
            as_of,
        )

    def _pull(
        self,
        feed: Feed,
        request_filter: Column,
        page_size: int,
        order: str | None = None,
    ) -> DataFrame:
        url = build_request_url(
            F.lit(self.endpoint), F.lit(self.resource), feed, request_filter, order
        )
        return create_small_df(
            self.spark, [(1, page_size)], "pull_id bigint, page_size int"
        ).withColumn("url", url)
