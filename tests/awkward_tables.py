"""Generate small random tables with many ties, nulls, duplicates, boundary timestamps and unusual keys.

All data is synthetic, including the deliberately corrupted lines. Values are drawn from short lists
so they collide often, and one hot key accounts for about a third of the access log.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.rows import GIB, append_parquet_file, ago, listed, log_line, make_log_row
from tierscope.functions.prices import CLASSES
from tierscope.sources.schemas import (
    CONNECTION_COLUMNS,
    INVENTORY_COLUMNS,
    LOG_COLUMNS,
    TABLE_SCHEMAS,
)

HOT_KEY = "web/hot/flags.json"
DELIVERY_DATES = [
    date(2025, 8, 24),
    date(2025, 9, 7),
    date(2025, 9, 14),
    date(2025, 9, 28),
]

# The last two segments sort in opposite orders by code point and by UTF-16 code unit.
_SEGMENTS = ["a", "b", "A", "", "2025", "d07", "é", "～", "\U0001f600"]
_FILE_NAMES = ["x.TXT", "y.tar.gz", "plain", "", ".hidden", "É.É", "part-1."]
_SPECIAL_KEYS = [
    "",
    "-",
    "/",
    "//a",
    "a",
    "a/",
    "a b/c d",
    "a%20b/own",
    "a b/own",
    "p+q/é",
    "50%/x",
    HOT_KEY,
]
_UNLISTED_KEYS = [
    "a%20b/c%20d",
    "a%20b/c d",
    "p+q/%C3%A9",
    "p+q/%c3%a9",
    "p+q/%E9",
    "50%25/x",
    "%",
    "gone/x",
    "lost",
]
_SIZES = [0, 1, 131_071, 131_072, 5 * GIB, 64 * GIB, 300 * GIB, 900 * GIB]
_BAD_SIZES = [None, "", "-1", "+7", " 7", "1.5", "1e3", "7\n", "٣", "1" * 19]
_EDGE_CASE_MODIFICATION_TIMES = [
    None,
    "",
    "2025-02-30T00:00:00Z",
    "2025-07-01",
    "2025-07-01 00:00:00Z",
    "2025-07-01T24:00:00Z",
    "2025-07-01T00:00:00+18:01",
    "2025-07-01T00:00:00.1234567Z",
    "2025-07-03T05:30:00+05:30",
    "2025-07-02T06:00:00-18:00",
    "2025-08-31T23:59:59.999999Z",
    "2025-09-01T00:00:00.5Z",
    "1969-12-31T23:59:59.5Z",
]
_EDGE_CASE_REQUEST_TIMES = [
    None,
    "",
    "31/Sep/2025:00:00:00 +0000",
    "01/Sept/2025:00:00:00 +0000",
    "01/Sep/2025:24:00:00 +0000",
    "01/Sep/2025:00:00:60 +0000",
    "01/Xyz/2025:00:00:00 +0000",
    "01/Sep/2025:00:00:00",
    "1/SEP/2025:0:0:0 +0000",
    "28/sep/2025:02:59:59 -0700",
    "31/Dec/1969:23:59:30 +0000",
    "01/Jan/2099:00:00:00 +0000",
]
_OPERATION_WEIGHTS = {
    "REST.GET.OBJECT": 50,
    "rest.get.object": 3,
    "REST.GET.ACL": 3,
    "REST.HEAD.OBJECT": 3,
    "REST.PUT.OBJECT": 8,
    "REST.DELETE.OBJECT": 4,
    "REST.COPY.OBJECT": 5,
    "REST.COPY.OBJECT_GET": 5,
    "REST.POST.RESTORE": 3,
    "REST.PUT.PART": 8,
    "REST.POST.UPLOAD": 2,
    "REST.DELETE.UPLOAD": 1,
    None: 1,
}
_BOUNDARY_DAYS = [-2, 0, 1, 3, 7, 14, 21, 30, 31, 60, 90, 120, 180]
_BOUNDARY_SECONDS = [0, 0, 0, 1, -1, 30, -59, -60, 300, 1_800, 1_801, 86_399]


def _generate_keys(rng: Random) -> list[str]:
    def generate_key() -> str:
        segments = [
            rng.choice(_SEGMENTS[: 4 + 2 * depth])
            for depth in range(rng.choice([0, 1, 2, 2, 3, 5, 7]))
        ]
        return "/".join([*segments, rng.choice(_FILE_NAMES)])

    return _SPECIAL_KEYS + [generate_key() for _ in range(110)]


def _random_timestamp(rng: Random) -> datetime:
    if rng.random() < 0.7:
        return ago(rng.choice(_BOUNDARY_DAYS), seconds=rng.choice(_BOUNDARY_SECONDS))
    return ago(seconds=rng.randrange(150 * 86_400))


def _maybe_edge_case(rng: Random, default, edge_cases: list, probability: float = 0.1):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_inventory_row(rng: Random, key: str | None) -> dict:
    return listed(
        key,
        _maybe_edge_case(rng, rng.choice(_SIZES), _BAD_SIZES),
        _maybe_edge_case(
            rng,
            rng.choice([_random_timestamp(rng), ago(400)]),
            _EDGE_CASE_MODIFICATION_TIMES,
            0.2,
        ),
        bucket=_maybe_edge_case(rng, "main", ["replica", "replica", None], 0.3),
        versionid=rng.choice(["v1", "v2", "", None]),
        islatest=_maybe_edge_case(rng, "true", ["false", "false", "TRUE", None], 0.2),
        isdeletemarker=_maybe_edge_case(
            rng, "false", ["true", "true", "false ", None], 0.15
        ),
        storageclass=rng.choice(
            [
                *[storage_class.listed_as for storage_class in CLASSES],
                "ONEZONE_IA",
                "standard",
                None,
            ]
        ),
    )


def _generate_inventory(rng: Random, keys: list[str]) -> list[dict]:
    rows = []
    for key in [*keys, None]:
        for _ in range(rng.choice([1, 1, 2, 4])):
            version = _generate_inventory_row(rng, key)
            for delivery_date in rng.sample(DELIVERY_DATES, rng.choice([1, 3, 4, 4])):
                overrides = _maybe_edge_case(
                    rng,
                    {},
                    [
                        {"size": "77"},
                        {"storageclass": "GLACIER"},
                        {"bucket": "replica"},
                    ],
                    0.2,
                )
                rows.append(version | overrides | {"delivery_date": delivery_date})
    parts_by_prefix = {
        "twin/a": range(10),
        "twin/b": range(10),
        "twin/c": range(1, 11),
        "twin/d": range(8),
        "twin/e": range(4),
    }
    for prefix, parts in parts_by_prefix.items():
        rows += [listed(f"{prefix}/part/{part}", 1_000 + part) for part in parts]
    return rows + rng.sample(rows, 40)


def _generate_log_row(rng: Random, keys: list[str]) -> dict:
    request_time = _random_timestamp(rng)
    delivery_time = request_time.replace(minute=0, second=0) + timedelta(
        hours=rng.choice([1, 1, 1, 0, 24, 25, 170])
    )
    status = _maybe_edge_case(
        rng,
        "200",
        ["202", "204", "206", "206", "304", "403", "404", "503", "4xx", "", None],
        0.4,
    )
    row = make_log_row(
        rng.choice(
            [
                HOT_KEY,
                rng.choice(keys),
                _maybe_edge_case(rng, rng.choice(keys), _UNLISTED_KEYS, 0.3),
            ]
        ),
        _maybe_edge_case(rng, request_time, _EDGE_CASE_REQUEST_TIMES, 0.05),
        rng.choices(list(_OPERATION_WEIGHTS), list(_OPERATION_WEIGHTS.values()))[0],
        bucket_name=_maybe_edge_case(rng, "main", ["replica", None, "-"], 0.2),
        remoteip=rng.choice(
            ["10.0.0.1", "10.0.0.1", "203.0.113.9", "2001:db8::1", "-", "", None]
        ),
        requester=_maybe_edge_case(
            rng,
            rng.choice(["-", None, ""]),
            ["a", "reader", f"r{rng.randrange(300)}"],
            0.2,
        ),
        requestid=_maybe_edge_case(rng, f"id{rng.randrange(60)}", ["-", "", None]),
        request_uri=f'"PUT /k?{rng.choice(["uploadId=u1", "uploadId=u2", "uploadId=", "xuploadId=u1"])}'
        f'&partNumber={rng.choice(["1", "01", "2", ""])} HTTP/1.1"',
        httpstatus=status,
        errorcode=(
            rng.choice(["InvalidObjectState", "AccessDenied"])
            if status == "403"
            else "-"
        ),
        bytessent=rng.choice([None, 0, 10, 5 * GIB]),
        objectsize=rng.choice([None, 0, 2**17 - 1, 2**17, 2**27, 2**32]),
        totaltime=_maybe_edge_case(
            rng, str(rng.choice([0, 5, 9, 10, 10**17 + rng.randrange(9)])), _BAD_SIZES
        ),
        referrer=rng.choice(
            [
                '"-"',
                "-",
                None,
                '"https://One.example/a"',
                '"http://one.example:80"',
                '"junk"',
            ]
        ),
        useragent=rng.choice(['"sdk 1"', '"sdk 2"', "-", None]),
        sigv=rng.choice(["SigV4", "SigV4", "SigV2", None]),
        tlsversion=_maybe_edge_case(rng, "TLSv1.3", ["TLSv1", "TLSv1.1", "-"]),
        log_file=_maybe_edge_case(
            rng,
            f"logs/{delivery_time:%Y-%m-%d-%H-%M-%S}-A1",
            ["manual", "2025-02-30-00-00-00-A"],
            0.03,
        ),
    )
    null_overrides = [
        dict.fromkeys(CONNECTION_COLUMNS),
        dict.fromkeys(LOG_COLUMNS),
        {"key": None},
    ]
    return row | _maybe_edge_case(rng, {}, null_overrides, 0.05)


def _generate_access_log(rng: Random, keys: list[str]) -> list[dict]:
    rows = [_generate_log_row(rng, keys) for _ in range(2_500)]
    error_burst = [
        make_log_row("a/b/x.TXT", ago(5, seconds=20 * step - 200), httpstatus="503")
        for step in range(30)
    ]
    return (
        rows
        + error_burst
        + [row | {"log_file": "2025-10-02-00-00-00-B"} for row in rng.sample(rows, 100)]
    )


def _add_line_numbers(rng: Random, lines: list[str]) -> list[dict]:
    rng.shuffle(lines)
    return [
        {"file_name": f"in/{n % 3}.txt", "line_no": n // 3 + 1, "line": line}
        for n, line in enumerate(lines)
    ]


def _generate_log_lines(rng: Random, access_log: list[dict]) -> list[dict]:
    request_times = [
        make_log_row("", ago(days))["requestdatetime"] for days in (1, 1, 2, 40)
    ]
    rows = [
        row
        | {
            "requestdatetime": _maybe_edge_case(
                rng, rng.choice(request_times), _EDGE_CASE_REQUEST_TIMES
            )
        }
        for row in access_log[:200]
    ]
    lines = [log_line(row).replace("\n", "") for row in rows]
    corrupted_lines = [line[: rng.randrange(len(line))] for line in lines[:80]] + [
        f"{line} more -" for line in lines[:10]
    ]
    return _add_line_numbers(rng, [*lines, *lines[:5], *corrupted_lines, "", "garbage"])


def _generate_inventory_lines(rng: Random, inventory: list[dict]) -> list[dict]:
    lines = [
        ",".join(f'"{row[name] or ""}"' for name in INVENTORY_COLUMNS).replace("\n", "")
        for row in inventory
    ]
    return _add_line_numbers(
        rng, [*lines, *[line[: rng.randrange(len(line))] for line in lines[:80]]]
    )


def _generate_owners(rng: Random, keys: list[str]) -> list[dict]:
    def generate_entry(entry_id: int) -> dict:
        prefix = "/".join(rng.choice(keys).split("/")[: rng.randint(1, 6)])
        return {
            "entry_id": entry_id,
            "prefix": _maybe_edge_case(
                rng, prefix, [None, f"{prefix}/", prefix.upper(), prefix[:-1]], 0.3
            ),
            "team": rng.choice(["red", "green", "blue", "", None]),
            "assigned_on": rng.choice([None, date(2025, 1, 1), date(2025, 2, 1)]),
        }

    return [generate_entry(entry_id) for entry_id in range(70)]


def _generate_lifecycle_rules(rng: Random, keys: list[str]) -> list[dict]:
    return [
        {
            "rule_id": rule_id,
            "key_prefix": rng.choice(keys)[: rng.choice([0, 1, 2, 3, 5, 8, 40])],
            "status": _maybe_edge_case(rng, "Enabled", ["Disabled", "enabled"], 0.2),
            "min_age_days": rng.choice([-3, 0, 30, 30, 90, 365]),
            "min_size": rng.choice([None, None, -1, 0, 131_072, 64 * GIB]),
            "target_class": rng.choice(
                [*[storage_class.name for storage_class in CLASSES], "tape"]
            ),
        }
        for rule_id in range(80)
    ]


def _generate_rate_cards() -> list[dict]:
    columns = [
        "card",
        "storage_class",
        "storage_per_gib",
        "retrieval_per_gib",
        "per_10k_reads",
    ]
    rates = [
        ("east", "standard", 0.02, None, None),
        ("east", "standard_ia", 0.01, 0.02, 0.1),
        ("", "tape", 0, 1, None),
    ]
    return [dict(zip(columns, rate)) for rate in rates]


def _generate_class_terms() -> list[dict]:
    """Return billing terms for a subset of the storage classes, plus one nonexistent class."""
    columns = [column.split()[0] for column in TABLE_SCHEMAS["class_terms"].split(", ")]
    terms = [
        ("STANDARD", 0, 0, 0, 0.06, 0.08),
        ("GLACIER", 0.4, 40_960, 60, 0.3, 0.08),
        ("INTELLIGENT_TIERING", 0.1, 0, 0, 0.07, 0.08, 0.019, 0, 0.003),
        ("TAPE", 9, 9, 9, 9, 9),
    ]
    return [dict(zip(columns, row)) for row in terms]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write each table as three Parquet files and return the data directory."""
    rng = Random(seed)
    keys = _generate_keys(rng)
    inventory = _generate_inventory(rng, keys)
    access_log = _generate_access_log(rng, keys)
    tables = {
        "object_inventory": inventory,
        "access_log": access_log,
        "inventory_lines": _generate_inventory_lines(rng, inventory),
        "access_log_lines": _generate_log_lines(rng, access_log),
        "prefix_owners": _generate_owners(rng, keys),
        "lifecycle_rules": _generate_lifecycle_rules(rng, keys),
        "rate_cards": _generate_rate_cards(),
        "class_terms": _generate_class_terms(),
    }
    for table, rows in tables.items():
        for part in range(3):
            append_parquet_file(data_dir, table, rows[part::3])
    return str(data_dir)
