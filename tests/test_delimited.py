"""The malformed lines in this module are synthetic test data."""

import calendar
import random
from datetime import date

import pytest

from tests.support import (
    assert_same_table,
    make_file_lines,
    make_df,
    to_records,
    format_rows,
)
from tillhouse.schemas import (
    COUPON_FILES,
    COUPONS,
    DATE,
    PROMOS,
    STRING,
    TableSpec,
    columns,
)
from tillhouse.session import changed_settings
from tillhouse.sources.delimited import (
    get_valid_records,
    parse_lines,
    read_csv,
    read_lines,
)


def parse_test_lines(spark, spec, *lines):
    lines_df = make_df(spark, COUPON_FILES, make_file_lines("test.csv", *lines))
    return parse_lines(lines_df, spec).orderBy("line_no")


def reference_split(line):
    """Split a line into fields character by character; return None if its quoting is invalid."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state != "quoted" and char == ";":
            fields.append("")
            state = "start"
        elif state == "start" and char == '"':
            state = "quoted"
        elif (state == "plain" and char == '"') or (state == "closed" and char != '"'):
            return None
        else:
            fields[-1] += char
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else fields


def test_parser_matches_reference_on_random_lines(spark):
    rng = random.Random(2)
    tokens = ['"', '""', ";", ";", "я", " ", '"a;b"', "\n", "\\"]
    lines = ["".join(rng.choices(tokens, k=rng.randint(1, 7))) for _ in range(5000)]
    rows = to_records(
        parse_test_lines(
            spark, TableSpec("three", columns(a=STRING, b=STRING, c=STRING)), *lines
        )
    )
    assert {row["reason"] for row in rows} == {None, "quoting", "field_count"}
    for line, row in zip(lines, rows, strict=True):
        fields = reference_split(line)
        if fields and len(fields) == 3:
            assert [row["reason"], row["a"], row["b"], row["c"]] == [
                f or None for f in ["", *fields]
            ]
        else:
            assert row["reason"] == ("field_count" if fields else "quoting")


def test_reports_first_applicable_rejection_reason(spark):
    reasons = {
        None: "empty",
        "": "empty",
        '1;a"b': "quoting",
        "  ": "field_count",
        "1;;;;;;;": "field_count",
        '"";;x;;;y;': "missing_id",
        "1;;+2;;;y;": "bad_number",
        "1;;;;٣;;": "bad_number",
        "1" * 19 + ";;;;;;": "bad_number",
        "1;;;;;2021-03-01;": "bad_date",
        "1;;;;;01.03.2021 ;": "bad_date",
        "9" * 18 + ';;"";;;;': None,
    }
    assert [
        row.reason for row in parse_test_lines(spark, COUPONS, *reasons).collect()
    ] == [*reasons.values()]


def test_accepts_only_valid_dates_from_1900_onward(spark):
    years = [400, 1896, 1899, *range(1900, 2030), 2100, 2400, 9996, 9999]
    candidates = [
        (y, m, d)
        for y in years
        for m in range(14)
        for d in (0, 1, 9, 10, 20, 28, 29, 30, 31, 32)
    ]
    lines = [f"{d:02}.{m:02}.{y:04}" for y, m, d in candidates]
    expected_dates = [
        date(y, m, d)
        for y, m, d in candidates
        if y >= 1900 and 1 <= m <= 12 and 1 <= d <= calendar.monthrange(y, m)[1]
    ]
    valid_df = get_valid_records(
        parse_test_lines(spark, TableSpec("days", columns(day=DATE)), *lines)
    )
    assert [row["day"] for row in to_records(valid_df)] == expected_dates


def test_rejects_malformed_or_out_of_range_decimals(spark):
    values = ["5", '"1234567.89"', "12345678", "1.234", "1.", ".5", "1,5", "-1"]
    valid_df = get_valid_records(
        parse_test_lines(spark, PROMOS, *[f"1;;;2;{value};;" for value in values])
    )
    assert format_rows(valid_df, "discount_value") == ["1234567.89", "5.00"]


def test_long_quoted_field_is_not_truncated(spark):
    code = 'a";' * 50_000
    escaped = code.replace('"', '""')
    assert (
        parse_test_lines(spark, COUPONS, f'1;;;;;;"{escaped}"').first().coupon_code
        == code
    )


def test_read_lines_preserves_line_numbers_across_partitions(spark, tmp_path):
    files = {"a.csv": [f"строка {n}" * (n % 4) for n in range(3000)], "b.csv": ["one"]}
    for name, lines in files.items():
        (tmp_path / name).write_text(
            "\n".join(["header", *lines]) + "\n", encoding="utf-8"
        )
    expected = [
        row for name, lines in files.items() for row in make_file_lines(name, *lines)
    ]
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 8
        assert_same_table(
            read_lines(spark, str(tmp_path)), make_df(spark, COUPON_FILES, expected)
        )


def test_read_csv_preserves_quotes_spaces_and_cyrillic(spark, tmp_path):
    header = ";".join(PROMOS.columns)
    (tmp_path / "promos.csv").write_text(
        f'{header}\n1;" Акция ""Юг""; 2 ";;3;7.5;01.02.2021;\n', "utf-8"
    )
    expected = make_df(
        spark, PROMOS, [(1, ' Акция "Юг"; 2 ', None, 3, "7.50", "2021-02-01")]
    )
    assert_same_table(read_csv(spark, str(tmp_path), PROMOS), expected)


def test_read_csv_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "promos.csv").write_text(
        ";".join(PROMOS.columns) + "\n1;x;;3;seven;;\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path), PROMOS).collect()
