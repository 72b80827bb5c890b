"""Test extraction from a paginated API, using a fake transport with no network access."""

from __future__ import annotations

import http.client
import io
import json
import urllib.error
import urllib.request
from collections import Counter
from datetime import date
from random import Random
from unittest.mock import Mock
from urllib.parse import parse_qsl, urlsplit

import pytest

from flatlake.feeds import RATES, RESALE
from flatlake.frames import create_small_df
from flatlake.loads.incremental import RatesLoad, ResaleLoad
from flatlake.sources.remote import (
    IncompleteExtractError,
    PageClient,
    RemoteSource,
    fetch_pulls,
    http_get,
    scan_paged,
)
from tests.support.compare import (
    read_batch_documents,
    count_row_occurrences,
    count_column_values,
)
from tests.support.rows import rate, sale

ENDPOINT = "https://service.invalid/search"
PULL_SCHEMA = "pull_id bigint, url string, page_size int"


def make_fake_client(records, timeouts=(), short=(), log=None):
    """Return a client for a fake API serving ``records``. Each entry in ``timeouts`` fails one request at that offset."""
    request_counts = Counter()

    def transport(url, timeout_seconds):
        query = dict(parse_qsl(urlsplit(url).query))
        offset = int(query["offset"])
        limit = int(query["limit"])
        request_counts[url] += 1
        if log is not None:
            with open(log, "a") as file:
                file.write(f"{json.dumps(query)}\n")
        if request_counts[url] <= timeouts.count(offset):
            raise TimeoutError(url)
        filtered = records
        if "filters" in query:
            filtered = [
                record
                for record in filtered
                if record["month"] in json.loads(query["filters"])["month"]
            ]
        if "between[end_of_day]" in query:
            start_date, end_date = query["between[end_of_day]"].split(",")
            filtered = [
                record
                for record in filtered
                if start_date <= record["end_of_day"] <= end_date
            ]
        # Shuffle before sorting, since a real API does not guarantee the order of ties.
        ordered = Random(url).sample(filtered, len(filtered))
        for field, direction in map(
            str.split, reversed(query.get("sort", "_id asc").split(","))
        ):
            ordered.sort(
                key=lambda record: record.get(field, 0), reverse=direction == "desc"
            )
        page_records = ordered[offset : offset + limit - (offset in short)]
        return 200, json.dumps(
            {"result": {"total": str(len(ordered)), "records": page_records}}
        )

    return PageClient(transport, retry_delay_seconds=0, max_parallel=2)


def make_sales_for_months(*months):
    return [sale(month, _id=i) for i, month in enumerate(months)]


@pytest.mark.parametrize(
    ("total", "n_requests"), [(0, 1), (100, 1), (101, 2), (250, 3)]
)
def test_each_page_is_requested_once(spark, tmp_path, total, n_requests):
    client = make_fake_client(
        [{"_id": i} for i in range(total)], log=tmp_path / "requests"
    )
    records = scan_paged(
        create_small_df(spark, [(1, f"{ENDPOINT}?", 100)], PULL_SCHEMA), client, ["_id"]
    )
    assert count_row_occurrences(records, "row_no", "_id", "complete") == Counter(
        (n + 1, str(n), True) for n in range(total)
    )
    assert len((tmp_path / "requests").read_text().splitlines()) == n_requests


def test_failed_request_is_retried_once(spark):
    client = make_fake_client(
        make_sales_for_months(*["2022-06"] * 6), timeouts=[0, 4, 4]
    )
    pages = fetch_pulls(
        create_small_df(spark, [(1, f"{ENDPOINT}?", 2)], PULL_SCHEMA), client
    )
    attempts = [
        (row.page_offset, row.http_status) for row in pages.orderBy("page_id").collect()
    ]
    assert attempts == [(0, None), (0, 200), (2, 200), (4, None), (4, None)]


@pytest.mark.parametrize(
    "faults", [{"timeouts": [2, 2]}, {"short": [2]}], ids=["missing page", "short page"]
)
def test_incomplete_extract_raises_and_writes_nothing(spark, tmp_path, faults):
    source = RemoteSource(
        spark,
        ENDPOINT,
        "flats",
        make_fake_client(make_sales_for_months(*["2022-06"] * 6), **faults),
        page_size=2,
    )
    with pytest.raises(IncompleteExtractError):
        ResaleLoad(spark, str(tmp_path)).run(source, date(2022, 7, 2))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("newest", ["2023-02", "unknown"])
def test_monthly_load_requests_only_closed_months_after_watermark(
    spark, tmp_path, newest
):
    log = tmp_path / "requests"
    load = ResaleLoad(spark, f"{tmp_path}/lake")
    load.run(
        RemoteSource(
            spark, ENDPOINT, "flats", make_fake_client(make_sales_for_months("2022-11"))
        ),
        date(2022, 12, 2),
    )
    client = make_fake_client(
        make_sales_for_months("2022-11", "2022-12", "2023-01", "2023-01", newest),
        log=log,
    )
    report = load.run(
        RemoteSource(spark, ENDPOINT, "a & b", client, page_size=2), date(2023, 2, 2)
    )

    probe, *requests = map(json.loads, log.read_text().splitlines())
    assert (probe["resource_id"], probe["sort"], probe["limit"]) == (
        "a & b",
        "month desc",
        "1",
    )
    assert [request["filters"] for request in requests] == [
        '{"month":["2022-12","2023-01"]}'
    ] * 2
    assert (report.mark, report.n_extracted, load.table.read().count()) == (
        "2023-01",
        3,
        4,
    )


def test_daily_extract_starts_at_watermark(spark, tmp_path):
    client = make_fake_client(
        list(map(rate, ["2023-01-03", "2022-12-29", "2022-12-30"])),
        log=tmp_path / "requests",
    )
    source = RemoteSource(spark, ENDPOINT, "rates", client)
    extract = source.extract(
        RATES, "2022-12-30", source.probe(RATES, "2022-12-30"), date(2023, 1, 4)
    )
    assert count_column_values(extract, "end_of_day") == Counter(
        ["2022-12-30", "2023-01-03"]
    )
    assert "2022-12-30,2023-01-03" in (tmp_path / "requests").read_text()


def test_rate_versions_are_not_dropped_or_duplicated_at_page_boundaries(
    spark, tmp_path
):
    versions = [
        rate("2022-12-30", sora=float(i), timestamp=str(i // 4)) for i in range(20)
    ]
    load = RatesLoad(spark, str(tmp_path))
    load.run(
        RemoteSource(spark, ENDPOINT, "rates", make_fake_client(versions), page_size=3),
        date(2023, 1, 4),
    )
    assert count_column_values(load.table.read(), "sora") == Counter(range(20))


def test_raw_batch_preserves_unknown_fields_and_json_types(spark, tmp_path):
    records = [
        sale(_id=1, block=474, resale_price="450000"),
        sale(_id=2, lift={"floors": [1, 6]}, Month="June"),
    ]
    load = ResaleLoad(spark, str(tmp_path))
    report = load.run(
        RemoteSource(spark, ENDPOINT, "flats", make_fake_client(records)),
        date(2022, 7, 2),
    )
    landed = [
        dict(zip(body["columns"], row))
        for body in read_batch_documents(tmp_path / report.path)
        for row in body["data"]
    ]
    assert landed == records
    assert count_row_occurrences(load.table.read(), "block", "resale_price") == Counter(
        [("474", 450_000), ("1", 450_000)]
    )


def test_probe_raises_when_api_times_out(spark):
    with pytest.raises(IncompleteExtractError):
        RemoteSource(
            spark, ENDPOINT, "flats", make_fake_client([], timeouts=[0, 0])
        ).probe(RESALE, "2022-06")


def test_http_get_returns_error_status_and_raises_on_incomplete_response(monkeypatch):
    http_error = urllib.error.HTTPError(
        ENDPOINT, 503, "Unavailable", {}, io.BytesIO(b"later")
    )
    monkeypatch.setattr(
        urllib.request,
        "urlopen",
        Mock(side_effect=[http_error, http.client.IncompleteRead(b"")]),
    )
    assert http_get(ENDPOINT, 5) == (503, "later")
    with pytest.raises(ConnectionError):
        http_get(ENDPOINT, 5)
    urllib.request.urlopen.assert_called_with(ENDPOINT, timeout=5)
