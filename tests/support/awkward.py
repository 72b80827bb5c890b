"""Small input tables of edge-case values. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import csv
import io
import json
from datetime import UTC, date, datetime, timedelta
from itertools import count
from math import inf, nan
from random import Random

from flatlake.schemas import RATE_NUMERIC_COLUMNS, SALE_COLUMNS
from tests.support.rows import (
    make_document,
    assign_sale_ids,
    make_page,
    make_page_body,
    rate,
    sale,
    to_split_json,
)

MONTHS = [
    f"{year}-{month:02d}" for year in range(2017, 2024) for month in range(1, 13)
][:-9]
INVALID_MONTHS = [
    None,
    "",
    "2021-13",
    "2020/02",
    "unknown",
    "2022-1",
    " 2022-01",
    "2022-01\n",
    "2022-01-01",
    "２０２２-01",
]
INVALID_DATES = [
    None,
    "",
    "junk",
    "2022-02-30",
    "2022-12-1",
    "2022-12-01 ",
    "2022-12-01T00:00:00",
    "2022-12",
]

TYPICAL_VALUES = {
    "town": ["BEDOK", "YISHUN", "KALLANG/WHAMPOA"],
    "flat_type": ["4 ROOM", "5 ROOM"],
    "block": ["1", "28D", "0531"],
    "street_name": ["ELM ST", "OAK AVE 2"],
    "storey_range": ["01 TO 03", "07 TO 09"],
    "floor_area_sqm": [67.5, 90.0, 95.9, 96.0],
    "flat_model": ["Improved", "Duplex"],
    "lease_commence_date": [1975, 1990, 2004],
    "remaining_lease": ["61 years 04 months", "61 years 01 month", "70 years", "85"],
}
EDGE_CASE_VALUES = {
    "month": INVALID_MONTHS,
    "town": [
        None,
        "",
        "  ",
        "bedok",
        "BEDOK ",
        " BEDOK",
        "BEDO",
        "BÉDOK",
        "😀😀DOK",
        "ATLANTIS",
    ],
    "flat_type": [None, "", "4-ROOM", "4 room"],
    "block": [None, "", "531"],
    "street_name": [
        None,
        "",
        "E",
        "ELM S",
        "ELN S",
        "ALN S",
        " elm st",
        "ÉLM ST",
        "😀LM ST",
        'A, "":B\\',
        "N" * 300,
    ],
    "storey_range": [None, "07-09", "09 TO 07", "GROUND", "07 TO 09\n", "٠٧ TO ٠٩"],
    "floor_area_sqm": [
        None,
        nan,
        inf,
        0.0,
        -0.0,
        -5.0,
        0.25,
        253.0,
        257.0,
        968.75,
        1e39,
    ],
    "flat_model": [None, "", "IMPROVED"],
    "lease_commence_date": [None, 0, 79, 1900, 2050, 2101, 2**31, 2**63 - 1, -(2**63)],
    "remaining_lease": [
        None,
        "",
        "tbc",
        " 61 YEARS ",
        "61 year 4 month",
        "100 years",
        "61 years\n",
        "0",
    ],
    "resale_price": [
        None,
        nan,
        inf,
        -inf,
        0.0,
        -1.0,
        1234567.89,
        1_000_000.0,
        4_500_000.0,
    ],
}
EDGE_CASE_NUMERIC_INPUTS = [
    "",
    "n/a",
    "410,000",
    "1979.0",
    "1979.5",
    "1e3",
    "28D",
    "NaN",
    "Infinity",
    True,
    [1],
    {"v": 1},
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>resting</html>",
    "{'result': {'records': []}}",
    '{"result": {"total": 1, "records": [{"month": "2022-06"}',
    '{"result": {"total": 1, "records": [{"month": "2022-06"}]}} and more',
    '{"result": {"total": 1, "records": {"month": "2022-06"}}}',
    '{"result": {"total": 1, "records": null}}',
    '{"result": "none"}',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table except the town rules."""
    rng = Random(seed)
    sales = _generate_sales(rng)
    rates = _generate_rates(rng)
    sale_records = [
        _fuzz_api_record(rng, {"_id": row["record_id"]} | _select_sale_fields(row))
        for row in sales
    ]
    rate_records = [_fuzz_api_record(rng, row) for row in rates]
    objects, manifest = _lake(rng)
    return {
        "resale_raw": sales,
        "rates_raw": rates,
        "snapshot_lines": _generate_snapshot_lines(sales),
        "resale_pages": _generate_pages(rng, sale_records, page_size=500),
        "rate_pages": _generate_pages(rng, rate_records, page_size=100),
        "raw_batches": _generate_documents("resale", sale_records, MONTHS)
        + _generate_documents("rates", rate_records, _generate_dates(20)),
        "lake_objects": objects,
        "load_manifest": manifest,
        "feed_probes": _generate_probes(),
    }


def _generate_dates(n_days: int) -> list[str]:
    return [
        str(date(2022, 7, 1) + timedelta(day_offset)) for day_offset in range(n_days)
    ]


def _select_sale_fields(row: dict) -> dict:
    return {name: row[name] for name in SALE_COLUMNS}


def _generate_sales(rng: Random) -> list[dict]:
    """Generate sales, including exact duplicates. About a third are for comparable flats in one block."""
    rows = []
    for _ in range(900):
        month = rng.choice(MONTHS + MONTHS[-15:] * 2)
        row = sale(month, resale_price=rng.randrange(400, 500) * 1000.0)
        if rng.random() > 1 / 3:
            row |= {name: rng.choice(values) for name, values in TYPICAL_VALUES.items()}
            row |= {
                name: rng.choice(values)
                for name, values in EDGE_CASE_VALUES.items()
                if rng.random() < 0.12
            }
        delay = timedelta(
            days=rng.choice([3, 20, 32, 32, 400]),
            hours=12,
            microseconds=rng.choice([0, 1]),
        )
        rows.append(
            row | {"published_at": datetime.fromisoformat(f"{month}-01") + delay}
        )
    out_of_range_sales = [
        sale(month, published_at=datetime(2023, 3, 19))
        for month in ("1500-01", "2023-05", "2999-12")
    ]
    return assign_sale_ids(rows + rows[:20] + [rows[0]] * 30 + out_of_range_sales)


def _generate_rates(rng: Random) -> list[dict]:
    rows = []
    for day_offset, day in enumerate(_generate_dates(200)):
        if date.fromisoformat(day).weekday() > 4 or 40 < day_offset < 55:
            continue
        published_ts = (
            int(datetime.fromisoformat(day).replace(tzinfo=UTC).timestamp()) + 86_400
        )
        sora = round(1 + day_offset / 100 + rng.random() / 50, 4)
        base_row = rate(
            day,
            sora=sora,
            sora_index=1 + day_offset / 20_000,
            comp_3m_sora=sora,
            timestamp=str(published_ts),
        )
        rows.append(
            base_row | {"timestamp": str(published_ts + rng.choice([0, 0, 90_000]))}
        )
        overrides = [
            {},
            {"sora": sora + 1e-9},
            {"sora": sora + 0.25, "timestamp": str(published_ts + 2_000_000)},
            {rng.choice(RATE_NUMERIC_COLUMNS): rng.choice([None, nan, inf])},
            {"end_of_day": rng.choice(INVALID_DATES)},
            {"timestamp": rng.choice([None, "", "soon", "1.5"])},
        ]
        rows += [base_row | override for override in overrides if rng.random() < 0.2]
    return [*rows, {}]


def _fuzz_api_record(rng: Random, record: dict) -> dict:
    """Simulate an API record with quoted, unquoted or malformed numbers and missing, extra or reordered fields."""

    def fuzz_value(name: str, value: object) -> object:
        if not isinstance(value, int | float):
            return int(value) if name == "block" and value == "1" else value
        return (
            rng.choice(EDGE_CASE_NUMERIC_INPUTS)
            if rng.random() < 0.04
            else rng.choice([value, str(value)])
        )

    fields = [
        (name, fuzz_value(name, value))
        for name, value in record.items()
        if rng.random() > 0.01
    ]
    if rng.random() < 0.05:
        fields += [
            ("Town", "BEDOK"),
            ("note", rng.choice([None, "x", 1, False, [], {}])),
        ]
        rng.shuffle(fields)
    return dict(fields)


def _generate_pages(rng: Random, records: list[dict], page_size: int) -> list[dict]:
    pages, page_ids = [], count(1)

    def add_page(
        pull_id: int, offset: int, page_records: list, total: object, **overrides
    ) -> None:
        request_fields = {
            "asked_months": ["2022-12", "2022-11", "2016-01", "2022-13", None],
            "page_offset": offset,
        }
        fetched_at = datetime(2022, 12, 31, 23, 58) + timedelta(
            minutes=rng.randrange(2) + pull_id % 3
        )
        pull_metadata = {
            "pull_id": pull_id,
            "dataset": f"raw_json-{pull_id % 2}",
            "fetched_at": fetched_at,
        }
        pages.append(
            make_page(
                next(page_ids), page_records, total, **request_fields, **pull_metadata
            )
            | overrides
        )

    for pull_id, pull_records in [(3, records[:150]), (2, records[100:])]:
        for offset in range(0, len(pull_records), page_size):
            page_records = pull_records[offset : offset + page_size]
            add_page(pull_id, offset, page_records[:-3], len(pull_records))
            add_page(pull_id, offset, page_records, str(len(pull_records)))
            add_page(
                pull_id,
                offset,
                page_records[:1],
                1,
                http_status=rng.choice([None, 503]),
            )
    for pull_id, total in enumerate(
        [0, -1, "many", 2.5, 10**6, page_size + 1], start=10
    ):
        add_page(pull_id, 0, records[:2], total)
        add_page(pull_id, page_size, records[2:3], total)
    add_page(20, 0, [], 0)
    add_page(21, page_size, records[:5], page_size + 5)
    add_page(22, 0, [records[7], None, 5, "text", [], {}], 6)
    for pull_id, body in enumerate(MALFORMED_BODIES, start=30):
        add_page(pull_id, 0, [], 0, body=body)
    return pages


def _generate_documents(
    kind: str, records: list[dict], periods: list[str]
) -> list[dict]:
    ragged_document = json.loads(to_split_json(records[:10]))
    ragged_document["data"] += [
        ragged_document["data"][0][:-1],
        [*ragged_document["data"][0], "extra"],
        [],
        None,
    ]
    bodies = [
        to_split_json(records[:120]),
        to_split_json(records[100:200]),
        to_split_json(records[90:130]),
        to_split_json([dict(list(record.items())[1:4]) for record in records[:5]]),
        json.dumps(ragged_document, indent=1),
        to_split_json(records[:10])[:-20],
        '{"columns": ["month"], "data": []}',
        '{"data": [["2022-06"]]}',
        "",
    ]
    return [
        make_document(
            f"{kind}_raw.json-{index % 2}/raw/{lo}_{periods[-1]}.json",
            body,
            kind,
            landed_at,
        )
        for index, (lo, body) in enumerate(zip(periods, bodies, strict=False))
        for landed_at in [datetime(2022, 12, 31) + timedelta(days=index // 3)]
    ]


def _generate_snapshot_lines(sales: list[dict]) -> list[dict]:
    def to_csv_line(row: dict) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(_select_sale_fields(row).values())
        return buffer.getvalue().replace("\n", "").removesuffix("\r")

    valid_line = to_csv_line(sale())
    numeric_edge_lines = [
        to_csv_line(sale(lease_commence_date=value, resale_price=value))
        for value in EDGE_CASE_NUMERIC_INPUTS
    ]
    malformed_lines = [
        "",
        " ",
        valid_line[:30],
        f"{valid_line},",
        f"{valid_line},extra",
        valid_line.replace(",", ";"),
        "," * 10,
        '""' + "," * 10,
    ]
    historical_lines = [
        to_csv_line(row) for row in sales[:400] if row["month"] not in MONTHS[-7:]
    ]
    files = [
        (date(2022, 8, 20), historical_lines + malformed_lines),
        (date(2022, 12, 1), historical_lines[:5]),
        (
            date(2023, 3, 20),
            [to_csv_line(row) for row in sales[10:500]] + numeric_edge_lines,
        ),
        (date(2023, 3, 20), malformed_lines + historical_lines[20:23]),
    ]
    return [
        {"file_id": file_id, "taken_on": taken_on, "line_no": line_no, "line": text}
        for file_id, (taken_on, lines) in enumerate(files)
        for line_no, text in enumerate([",".join(SALE_COLUMNS), *lines], start=1)
    ]


def _lake(rng: Random) -> tuple[list[dict], list[dict]]:
    """Generate an object listing and a load manifest with timestamps clustered around the retention cutoff."""
    objects, manifest = {}, []
    for dataset_index in range(12):
        dataset = f"raw_json-{dataset_index}"
        periods = MONTHS[-20:] if dataset_index % 2 else _generate_dates(20)
        for _ in range(8):
            start = rng.randrange(17)
            lo = periods[start]
            hi = periods[start + rng.randrange(-1, 3)]
            if rng.random() < 0.15:
                hi = rng.choice(
                    ["2022-13", "2022-02-30", "2022-07", "2022-07-01", "", "latest"]
                )
            raw_path = f"{dataset}/raw/{lo}_{hi}.json"
            curated_path = f"{dataset}/transformed/{lo}_{hi}.parquet"
            landed_at = datetime(2023, 3, 3, 12) + timedelta(
                seconds=rng.randrange(-3, 1 + dataset_index % 3)
            )
            for batch_path in (raw_path, curated_path):
                suffixes = rng.choice(
                    [
                        [],
                        [""],
                        ["/part-0"],
                        ["/part-0", "/_SUCCESS"],
                        ["/x/_SUCCESS"],
                        [".bak"],
                    ]
                )
                objects |= {batch_path + suffix: landed_at for suffix in suffixes}
            for _ in range(rng.randrange(3)):
                delay = timedelta(seconds=rng.choice([-1, 0, 59.9, 3600, 3600.000001]))
                entry = {
                    "dataset": dataset,
                    "lo": rng.choice([lo, lo, lo, None]),
                    "hi": hi or None,
                    "path": raw_path,
                }
                manifest.append(
                    entry
                    | {
                        "n_rows": rng.choice([None, 0, 5, 50]),
                        "loaded_at": landed_at + delay,
                    }
                )
    invalid_paths = [
        "README",
        "",
        "/raw/2022-01_2022-02.json",
        "a/b/raw/2022-01_2022-02.json",
        "a/RAW/2022-01_2022-02.json",
    ]
    objects |= dict.fromkeys(
        [*invalid_paths, "a/raw/2022-01_2022-02.json\n"], datetime(2020, 1, 1)
    )
    listing = [
        {"path": path, "modification_time": modified_at, "size_bytes": len(path)}
        for path, modified_at in objects.items()
    ]
    return listing, manifest + manifest[:5]


def _generate_probes() -> list[dict]:
    latest_periods = [
        ("2023-03", "2022-07-20"),
        ("2024-01", "2023-01-03"),
        ("2022-12", "2022-07-19"),
        ("2020-01", "junk"),
    ]
    bodies = [
        make_page_body([{"month": month, "end_of_day": day}, sale()])
        for month, day in latest_periods
    ]
    bodies += [
        make_page_body([]),
        make_page_body([None, sale()]),
        *MALFORMED_BODIES,
        bodies[0],
    ]
    responses = [(grain, body) for body in bodies for grain in ("day", "month")] + [
        ("week", bodies[0])
    ]
    return [
        {
            "dataset": f"raw_json-{dataset_index}",
            "grain": grain,
            "probed_at": datetime(2023, 3, 20),
            "body": body,
        }
        for dataset_index, (grain, body) in enumerate(responses)
    ]
