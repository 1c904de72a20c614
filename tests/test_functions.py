import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, explode

from tests.support import make_typed_df, format_rows
from tillhouse.functions.arithmetic import (
    sum_line_amounts,
    amount_per_unit,
    rounded_percent,
    rounded_ratio,
)
from tillhouse.functions.clock import hour_start, seconds_between
from tillhouse.functions.codes import has_code, normalize_code
from tillhouse.functions.dates import day_series, days_between, to_day, week_start
from tillhouse.schemas import DATE, LONG, MONEY, MONEY_TOTAL, STRING, TIMESTAMP_NTZ


def reference_rounded_ratio(numerator, denominator, scale):
    if numerator is None or not denominator:
        return None
    quotient = Fraction(numerator) / denominator
    unscaled = math.floor(abs(quotient) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if quotient > 0 else -unscaled).scaleb(-scale)


def test_division_rounding_matches_exact_fractions(spark):
    rng = random.Random(1)
    pairs = [
        (Decimal(rng.randint(-9999, 9999)).scaleb(-2), rng.randint(-16, 16))
        for _ in range(3000)
    ]
    just_below_tie = (Decimal("5000000000.00"), 10**12 + 1)
    df = make_typed_df(
        spark, [*pairs, just_below_tie, (None, 1), (1, None)], n=MONEY, d=LONG
    )
    result_df = df.select(
        "n",
        "d",
        amount_per_unit("n", "d"),
        rounded_ratio("n", "d", 1),
        rounded_percent("n", "d", 2),
    )
    for n, d, unit_price, ratio, percent in result_df.collect():
        assert unit_price == reference_rounded_ratio(n, d, 2)
        assert ratio == reference_rounded_ratio(n, d, 1)
        assert percent == reference_rounded_ratio(n and n * 100, d, 2)


def test_rounded_ratio_handles_totals_beyond_64_bits(spark):
    total = Decimal("9" * 24 + ".95")
    df = make_typed_df(spark, [(total, 10**15)], n=MONEY_TOTAL, d=LONG)
    assert df.select(rounded_ratio("n", "d", 1)).first()[0] == reference_rounded_ratio(
        total, 10**15, 1
    )


@pytest.mark.parametrize(
    "value",
    [
        "2021-01-31",
        "2021-01-31T18:30:00",
        "2021-01-31 00:00:00",
        datetime(2021, 1, 31, 23, 59),
    ],
)
def test_to_day_truncates_to_date(value):
    assert to_day(value) == date(2021, 1, 31)


@pytest.mark.parametrize(
    "value", ["", "yesterday", "2021-02-30", "2021-01-31T25:00", "31.01.2021", 5]
)
def test_to_day_rejects_invalid_dates(value):
    with pytest.raises(ValueError, match="not a valid date"):
        to_day(value)


def test_date_ranges_are_inclusive_and_empty_when_reversed(spark):
    assert len(days_between("2021-01-01", "2021-02-28")) == 59
    assert days_between("2021-02-28", "2021-01-01") == []
    ranges_df = make_typed_df(
        spark,
        [("2021-01-31", "2021-02-01"), ("2021-02-01", "2021-01-31")],
        a=DATE,
        b=DATE,
    )
    days_df = ranges_df.select(explode(day_series(col("a"), col("b"))))
    assert format_rows(days_df) == ["2021-01-31", "2021-02-01"]


def test_week_starts_on_monday_across_year_boundary(spark):
    days_df = make_typed_df(spark, [("2021-01-03",), ("2021-01-04",)], calday=DATE)
    assert format_rows(days_df.select(week_start())) == ["2020-12-28", "2021-01-04"]


def test_wall_clock_arithmetic_ignores_dst_gap(spark):
    df = make_typed_df(
        spark,
        [
            ("2021-03-14 01:30:00", "2021-03-14 03:30:00.9"),
            ("2021-03-14 02:30:00.5", "2021-03-14 02:29:59"),
        ],
        start=TIMESTAMP_NTZ,
        end=TIMESTAMP_NTZ,
    )
    assert format_rows(
        df.select(hour_start("start"), seconds_between("start", "end"))
    ) == [
        "2021-03-14 01:00:00 7200",
        "2021-03-14 02:00:00 -2",
    ]


def test_normalize_code_only_trims_spaces_and_uppercases_ascii(spark):
    codes_df = make_typed_df(
        spark, [(" a b ",), ("\tßé-я",), ("  ",), ("",), (None,)], coupon_code=STRING
    )
    assert format_rows(codes_df.filter(has_code()).select(normalize_code())) == [
        "\tßé-я",
        "A B",
    ]


@pytest.mark.parametrize("amount", ["999999999999999.99", "-10000000.01", "0.07"])
def test_sum_line_amounts_is_exact_without_overflow(spark, amount):
    lines_df = spark.range(1000).selectExpr(
        f"CAST({amount} AS DECIMAL(17, 2)) AS amount"
    )
    assert lines_df.agg(sum_line_amounts()).first()[0] == 1000 * Decimal(amount)
