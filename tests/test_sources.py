"""Tests for the raw file readers. All input lines are synthetic, including the deliberately corrupted ones."""

from __future__ import annotations

import gzip
from itertools import product

import pytest

from tests.compare import assert_same_rows
from tests.rows import listed, log_line, make_log_row
from tierscope import CsvDialect, read_access_logs, read_inventory
from tierscope.sources.schemas import INVENTORY_COLUMNS, LOG_COLUMNS
from tierscope.sources.text_files import read_lines_without_header, read_numbered_lines

LEGACY_LOG_LINE = (
    "own bkt [06/Feb/2019:00:00:38 +0000] 192.0.2.4 me RID REST.GET.OBJECT a/b"
    ' "GET /x HTTP/1.1" 200 - 113 - 7 5 "-" "A tool" -'
)
LEGACY_LOG_FIELDS = (
    *(
        "own",
        "bkt",
        "06/Feb/2019:00:00:38 +0000",
        "192.0.2.4",
        "me",
        "RID",
        "REST.GET.OBJECT",
        "a/b",
    ),
    *('"GET /x HTTP/1.1"', "200", "-", 113, None, "7", "5", '"-"', '"A tool"', "-"),
)


@pytest.fixture
def spark_with_small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return session


def pad_inventory_fields(*fields: str | None) -> tuple:
    return fields + (None,) * (len(INVENTORY_COLUMNS) - len(fields))


def test_read_inventory_parses_valid_lines_and_drops_malformed(spark, tmp_path):
    valid_lines = {
        "b,k,v,true,false,1,t,c,ninth": ("b", "k", "v", "true", "false", "1", "t", "c"),
        r'"b","a,\"q\"\\"': pad_inventory_fields("b", 'a,"q"\\'),
        'b,,"", x ': pad_inventory_fields("b", None, None, " x "),
        ",": pad_inventory_fields(),
        '",",","': pad_inventory_fields(",", ","),
    }
    malformed_lines = [
        "",
        '"b","cut off',
        'b,in"side',
        r"b,back\slash",
        '"b"x',
        '"a""b"',
        r'"\n"',
    ]
    (tmp_path / "a.csv").write_text(
        "\n".join(["bucket,key", *malformed_lines, *valid_lines])
    )
    read_inventory(spark, str(tmp_path), name="listing_under_test")
    assert spark.table("listing_under_test").columns == list(INVENTORY_COLUMNS)
    assert_same_rows(spark.table("listing_under_test"), valid_lines.values())


def fields_by_hand(line: str) -> list[str] | None:
    """Parse a CSV line with a reference state machine. Return `None` if it is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted" and char in '"\\':
            state = "closed" if char == '"' else "escaped"
        elif state == "quoted" or (state == "escaped" and char in '"\\'):
            fields[-1], state = fields[-1] + char, "quoted"
        elif state == "start" and char == '"':
            state = "quoted"
        elif state != "escaped" and char == ",":
            fields, state = [*fields, ""], "start"
        elif state in ("start", "bare") and char not in '"\\':
            fields[-1], state = fields[-1] + char, "bare"
        else:
            return None
    return None if state in ("quoted", "escaped") else fields


def test_read_inventory_matches_reference_parser_on_all_short_lines(spark, tmp_path):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"\\', repeat=length)
    ]
    (tmp_path / "all.csv").write_text("\n".join(lines))
    expected = [
        pad_inventory_fields(*[field or None for field in fields])
        for fields in map(fields_by_hand, lines)
        if fields
    ]
    assert_same_rows(read_inventory(spark, str(tmp_path), header=False), expected)


def test_read_inventory_supports_custom_dialects_and_reports_malformed_lines(
    spark, tmp_path
):
    cases = {
        CsvDialect(escape='"'): (
            {'"a""b",c\\d,"""",""': ('a"b', "c\\d", '"')},
            [r'"a\"b"', 'a"b'],
        ),
        CsvDialect("|", "'", "^"): (
            {"'a^'|^^'|\"b\",|": ("a'|^", '"b",'), "a|b": ("a", "b")},
            ["a^b", "'open"],
        ),
        CsvDialect("\t"): (
            {'a,b\t"c\td"': ("a,b", "c\td"), "a\t\tb": ("a", None, "b")},
            ['"a","b"'],
        ),
    }
    for i, (dialect, (valid_lines, malformed_lines)) in enumerate(cases.items()):
        (tmp_path / f"{i}.csv").write_text(
            "\n".join(["header", *valid_lines, "", *malformed_lines])
        )
        expected = [
            (*pad_inventory_fields(*fields), None) for fields in valid_lines.values()
        ] + [(*pad_inventory_fields(), line) for line in malformed_lines]
        assert_same_rows(
            read_inventory(
                spark, f"{tmp_path}/{i}.csv", dialect=dialect, bad_lines=True
            ),
            expected,
        )
    with pytest.raises(ValueError, match="single characters"):
        CsvDialect(quote=",")


def test_inventory_round_trip_through_gzip_files_in_subdirectories(spark, tmp_path):
    rows = [
        [listed(key)[name] for name in INVENTORY_COLUMNS]
        for key in ['q"', "\\", 'a,"b"', " é ", "x", "x"]
    ]
    lines = [
        ",".join(
            '"' + field.replace("\\", "\\\\").replace('"', '\\"') + '"' for field in row
        )
        for row in rows
    ]
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1" / "a.csv.gz").write_bytes(
        gzip.compress("\r\n".join(lines).encode())
    )
    assert_same_rows(read_inventory(spark, str(tmp_path), header=False), rows)
    assert_same_rows(read_inventory(spark, str(tmp_path)), rows[1:])


def test_skips_only_first_line_of_each_file(spark_with_small_splits, tmp_path):
    files = {
        "long": [f"line {n}" for n in range(300)],
        "blank first": ["", "kept"],
        "twice": ["x", "x"],
        "one": ["x"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    expected = [(line,) for lines in files.values() for line in lines[1:]]
    assert_same_rows(
        read_lines_without_header(spark_with_small_splits, str(tmp_path)), expected
    )


def test_line_numbers_continue_across_file_splits(spark_with_small_splits, tmp_path):
    for name, line_count in {"a": 300, "b": 2}.items():
        (tmp_path / name).write_text(
            "".join(f"{name} line {n}\n" for n in range(1, line_count + 1))
        )
    rows = read_numbered_lines(spark_with_small_splits, str(tmp_path)).collect()
    assert len(rows) == 302
    assert all(row.line == f"{row.file_name[-1]} line {row.line_no}" for row in rows)


def test_read_access_logs_parses_valid_lines_and_returns_nulls_for_malformed(
    spark, tmp_path
):
    null_connection_fields = (None,) * 6
    null_row = (None,) * 24
    expected = {
        LEGACY_LOG_LINE: LEGACY_LOG_FIELDS + null_connection_fields,
        f"{LEGACY_LOG_LINE} two more": LEGACY_LOG_FIELDS + null_connection_fields,
        f"{LEGACY_LOG_LINE} 1 2 3 4 5 6 and more": LEGACY_LOG_FIELDS + tuple("123456"),
        f"{LEGACY_LOG_LINE}      ": LEGACY_LOG_FIELDS + ("",) * 6,
        LEGACY_LOG_LINE.replace("a/b", "$1\\"): LEGACY_LOG_FIELDS[:7]
        + ("$1\\",)
        + LEGACY_LOG_FIELDS[8:]
        + null_connection_fields,
        LEGACY_LOG_LINE.replace('"-"', '"http://one.example/a b"'): null_row,
        LEGACY_LOG_LINE.replace(" 200 ", " OK "): null_row,
        LEGACY_LOG_LINE[:60]: null_row,
        "": null_row,
    }
    (tmp_path / "log").write_text("".join(f"{line}\n" for line in expected))
    read_access_logs(spark, str(tmp_path), name="log_under_test")
    assert_same_rows(spark.sql("SELECT * FROM log_under_test"), expected.values())
    projected_df = read_access_logs(spark, str(tmp_path), columns=["sigv", "key"])
    assert_same_rows(
        projected_df, [(fields[19], fields[7]) for fields in expected.values()]
    )


def test_log_round_trip(spark, tmp_path):
    rows = [
        make_log_row(key, bytessent=size, httpstatus="")
        for key in ["", "-", "é/[x]"]
        for size in [None, 0, 2**40]
    ]
    (tmp_path / "log").write_text("\n".join(map(log_line, rows)))
    assert_same_rows(
        read_access_logs(spark, str(tmp_path)),
        [[row[name] for name in LOG_COLUMNS] for row in rows],
    )
