"""Unit tests for column expressions."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.rows import GIB
from tierscope.functions import keys, parsing, prices, times

SIZES = {
    "0": 0,
    "007": 7,
    "9" * 18: 10**18 - 1,
    **dict.fromkeys(
        [None, "", "1" * 19, "+1", "-1", " 1", "1 ", "1\n", "1.0", "1e3", "٣"]
    ),
}
BYTE_COUNTS = {
    "+5": 5,
    "-5": -5,
    str(2**63 - 1): 2**63 - 1,
    **dict.fromkeys([str(2**63), "-", "", "1.5", " 1"]),
}
MODIFICATION_TIMES = {
    "2025-07-01T08:30:00Z": datetime(2025, 7, 1, 8, 30),
    "2025-07-01T08:30:00.25Z": datetime(2025, 7, 1, 8, 30, 0, 250_000),
    "2025-07-01T23:30:00+05:00": datetime(2025, 7, 1, 18, 30),
    "2025-07-01T23:30:00-18:00": datetime(2025, 7, 2, 17, 30),
    "2025-09-28T03:00:00Z": datetime(2025, 9, 28, 3),
    "2025-04-05T14:30:00Z": datetime(2025, 4, 5, 14, 30),
    "2024-02-29T00:00:00Z": datetime(2024, 2, 29),
    "2025-02-29T00:00:00Z": None,
    "2025-07-01T08:30:00": None,
    "2025-07-01T08:30:60Z": None,
    "2025-07-01T08:30:00z": None,
    "2025-07-01T08:30:00.1234567Z": None,
    "2025-07-01T08:30:00+18:01": None,
    " 2025-07-01T08:30:00Z": None,
}
REQUEST_TIMES = {
    **{
        f"{date(2025, month, 9):%d/%b/%Y}:10:00:00 +0000": datetime(2025, month, 9, 10)
        for month in range(1, 13)
    },
    "14/Aug/2025:09:30:00 -0700": datetime(2025, 8, 14, 9, 30),
    "4/aUG/2025:9:3:0 +0000": datetime(2025, 8, 4, 9, 3),
    "14/Aug/2025:09:30:00anythg": datetime(2025, 8, 14, 9, 30),
    "28/Sep/2025:03:00:00 +0000": datetime(2025, 9, 28, 3),
    "31/Sep/2025:09:30:00 +0000": None,
    "14/Aug/2025:24:00:00 +0000": None,
    "14/Abc/2025:09:30:00 +0000": None,
    "14/Aug/25:09:30:00 +0000": None,
    "14/Aug/2025:09:30:00": None,
    "": None,
}
LOG_FILE_TIMES = {
    "logs/2025-08-14-10-02-31-9F3A": datetime(2025, 8, 14, 10, 2, 31),
    "12025-08-14-10-02-31-x": datetime(2025, 8, 14, 10, 2, 31),
    **dict.fromkeys(
        [
            "2025-08-14-10-02-31-",
            "2025-08-14-10-02-31-A.gz",
            "2025-02-30-10-02-31-A",
            "manual",
        ]
    ),
}
ESCAPED_KEYS = {
    "a%20b+c": "a b+c",
    "%c3%A9é": "éé",
    "%2520": "%20",
    "%F0%9F%98%80": "\U0001f600",
    "%EF%BF%BD": "�",
    **dict.fromkeys(["50%", "%2", "%+1", "%E9", "%C0%80", "%ED%A0%80"]),
}
DEEPEST_PREFIXES = {
    "a/b/c.txt": "a/b",
    "a/b/": "a/b",
    "file.txt": "file.txt",
    "": "",
    "/x": "",
    "//a": "/",
    "1/2/3/4/5/6/7/f": "1/2/3/4/5",
}
EXPRESSIONS = {
    "size": (parsing.unsigned_number, SIZES),
    "byte count": (
        lambda col_name: F.expr(parsing.signed_number_sql(col_name)),
        BYTE_COUNTS,
    ),
    "modification time": (parsing.modification_time, MODIFICATION_TIMES),
    "request time": (parsing.request_time, REQUEST_TIMES),
    "log file time": (parsing.delivery_time, LOG_FILE_TIMES),
    "percent decoding": (parsing.percent_decoded, ESCAPED_KEYS),
    "query parameter": (
        lambda col_name: parsing.extract_query_parameter(col_name, "id"),
        {
            '"PUT /k?id=1&id=2 HTTP"': "1",
            '"PUT /k?x&id=a"': "a",
            '"PUT /k?id=&id=2"': None,
            '"PUT /k?xid=1"': None,
        },
    ),
    "deepest prefix": (keys.deepest_prefix, DEEPEST_PREFIXES),
    "folder": (keys.folder, {"a/b/c/d": "a/b", "a/b": "a", "a": "a", "é//x": "é/"}),
    "parent": (keys.parent_prefix, {"a/b": "a", "/": "", "a": None, "": None}),
    "directory": (keys.directory, {"é/b/c": "é/b/", "a/": "a/", "a": ""}),
}


@pytest.mark.parametrize("name", EXPRESSIONS)
def test_expression_returns_expected_values(spark, name):
    expression, expected = EXPRESSIONS[name]
    input_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("text"))
    assert dict(input_df.select("text", expression("text")).collect()) == expected


def generate_single_char_edits(text: str) -> list[str]:
    """Return variants of the text with one character replaced, inserted or deleted."""
    edits = ["", *"01369 +-.:/TZaJ"]
    return [
        text[:pos] + edit + text[pos + skip :]
        for pos in range(len(text) + 1)
        for edit in edits
        for skip in (0, 1)
    ]


def request_time_by_hand(text: str) -> datetime | None:
    if re.fullmatch(r"\d\d?/[A-Za-z]{3}/\d{4}(:\d\d?){3}", text[:-6]):
        return datetime.strptime(text[:-6], "%d/%b/%Y:%H:%M:%S")
    return None


def modification_time_by_hand(text: str) -> datetime | None:
    match = re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(?:Z|[+-](\d\d:\d\d))", text
    )
    if match and (match[2] or "") <= "18:00":
        return times.to_utc(
            datetime.strptime(text, f"%Y-%m-%dT%H:%M:%S{'.%f' if match[1] else ''}%z")
        )
    return None


@pytest.mark.parametrize(
    ("parser", "by_hand", "examples"),
    [
        (
            parsing.request_time,
            request_time_by_hand,
            ["30/Jun/2024:20:50:09 +0000", "9/FEB/1999:3:0:6 -0100"],
        ),
        (
            parsing.modification_time,
            modification_time_by_hand,
            ["2024-02-29T20:50:09.1Z", "1969-12-31T23:00:00-17:30"],
        ),
    ],
)
def test_timestamp_parser_matches_reference_on_single_char_edits(
    spark, parser, by_hand, examples
):
    input_df = spark.createDataFrame(
        [
            (text,)
            for example in examples
            for text in generate_single_char_edits(example)
        ],
        "text string",
    )
    for text, parsed in input_df.select("text", parser("text")).collect():
        try:
            expected = by_hand(text)
        except ValueError:
            expected = None
        assert parsed == expected, text


def test_to_utc_normalizes_datetimes_and_dates():
    assert times.to_utc(
        datetime(2025, 1, 1, 2, tzinfo=timezone(timedelta(hours=5)))
    ) == datetime(2024, 12, 31, 21)
    assert times.to_utc(date(2025, 1, 1)) == datetime(2025, 1, 1)


@pytest.mark.parametrize(
    ("size", "reads", "expected"),
    [
        (0, 0, "standard"),
        (GIB, 0, "glacier_deep_archive"),
        (GIB, 1, "glacier_flexible_retrieval"),
        (GIB, 2, "standard"),
    ],
)
def test_cheapest_storage_class(spark, size, reads, expected):
    cheapest = prices.cheapest_storage_class(
        lambda storage_class: storage_class.monthly_dollars(
            F.lit(size), F.lit(reads), F.lit(reads * size)
        )
    )
    assert spark.range(1).select(cheapest["name"]).first()[0] == expected
