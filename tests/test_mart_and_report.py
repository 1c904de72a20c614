import pytest

from tests.small_chain import SMALL_CHAIN, SMALL_MART
from tests.support import make_df, make_tables, format_rows
from tillhouse.plans.mart import build_mart
from tillhouse.plans.pricing import priced_coupons
from tillhouse.plans.report import (
    LABELS,
    register_mart_view,
    register_report_view,
    report_by_request,
    report_by_store,
)
from tillhouse.schemas import MART
from tillhouse.session import changed_settings

DAY = "2021-01-31"


@pytest.fixture(scope="module")
def mart(spark):
    return make_df(spark, MART, [line.split() for line in SMALL_MART])


def test_coupon_discount_uses_first_sale_line_and_is_capped_at_its_price(spark):
    priced_df = priced_coupons(make_tables(spark, **SMALL_CHAIN))
    assert format_rows(priced_df, "coupon_id", "line_no", "discount") == [
        "1 1 15.00",
        "2 2 5.00",
        "3 1 12.25",
    ]


def test_coupon_is_not_priced_when_first_sale_line_has_null_amount(spark):
    lines = [
        (1, 1, 10, -1, "-9", DAY),
        (1, 2, 10, 1, None, DAY),
        (1, 3, 10, 1, "9", DAY),
    ]
    assert (
        format_rows(
            priced_coupons(make_tables(spark, **{**SMALL_CHAIN, "bills_item": lines}))
        )
        == []
    )


def test_build_mart_returns_expected_rows(spark):
    assert format_rows(build_mart(make_tables(spark, **SMALL_CHAIN))) == SMALL_MART


def test_report_rounds_half_up_and_returns_null_on_division_by_zero(mart):
    assert format_rows(report_by_store(mart)) == [
        "S001 Север 500.50 20.00 480.50 16 3 32 2 12.5 5.33 9.38 166.8 15.6",
        "S002 Юг 12.25 12.25 0.00 1 1 0 1 100.0 1.00 None 12.3 None",
        "S003 Запад 0.00 0.00 0.00 0 0 7 0 None None 0.00 None 0.0",
    ]


def test_date_bounds_include_the_whole_day(mart):
    assert format_rows(report_by_store(mart, last="2021-01-31 00:00:00")) == [
        "S001 Север 400.50 20.00 380.50 8 2 10 2 25.0 4.00 20.00 200.3 40.1"
    ]
    assert format_rows(report_by_store(mart, first="2021-02-01T18:30:00"))[0] == (
        "S001 Север 100.00 0.00 100.00 8 1 22 0 0.0 8.00 4.55 100.0 4.5"
    )


def test_reversed_bounds_return_no_rows_and_invalid_bounds_raise(mart):
    assert format_rows(report_by_store(mart, "2021-02-01", DAY)) == []
    with pytest.raises(ValueError):
        report_by_request(mart, {"bad": ("2021-13-01", None)})


def test_null_date_rows_are_included_only_without_bounds(spark):
    mart = make_df(spark, MART, [(None, "S001", "A", 10), (DAY, "S001", "A", 1)])
    assert format_rows(report_by_store(mart), "turnover") == ["11.00"]
    assert format_rows(report_by_store(mart, last="2030-01-01"), "turnover") == ["1.00"]


def test_net_turnover_excludes_rows_with_null_discount(spark):
    mart = make_df(
        spark, MART, [(DAY, "S001", "A", 10, 1), (DAY, "S001", "A", 20, None)]
    )
    report_df = report_by_store(mart)
    assert format_rows(report_df, "turnover", "coupon_discount", "net_turnover") == [
        "30.00 1.00 9.00"
    ]


def test_report_rounds_ties_without_floating_point_error(spark):
    mart = make_df(
        spark,
        MART,
        [(DAY, "A", "", 0, 0, 80, 1, 1, 23), (DAY, "B", "", 0, 0, 201, 200, 1, 0)],
    )
    report_df = report_by_store(mart)
    assert format_rows(report_df, "promo_share_pct", "items_per_receipt") == [
        "0.0 1.01",
        "28.8 80.00",
    ]


def test_report_sorts_by_store_code_then_name_with_nulls_last(spark):
    stores = [
        ("S001", "New"),
        ("S001", "Old"),
        ("S001", None),
        ("S001 ", None),
        ("s000", None),
    ]
    stores.append((None, None))
    report_df = report_by_store(
        make_df(spark, MART, [(DAY, *store) for store in reversed(stores)])
    )
    assert [(row.store_code, row.store_name) for row in report_df.collect()] == stores


def test_report_view_is_queryable_by_column_labels(spark, mart):
    register_report_view(mart, "labelled", last=DAY)
    assert spark.table("labelled").columns == list(LABELS.values())
    result_df = spark.sql(
        "SELECT `Завод`, `Средний чек, руб.`, `Доля товаров со скидкой,%` FROM labelled"
    )
    assert format_rows(result_df) == ["Север 200.3 25.0"]


def test_mart_view_supports_dashboard_sql_with_double_quoted_identifiers(spark, mart):
    register_mart_view(mart, "labelled_mart")
    with changed_settings(spark, {"spark.sql.ansi.doubleQuotedIdentifiers": "true"}):
        result_df = spark.sql(
            'SELECT "дата", max("Трафик") FROM labelled_mart GROUP BY "дата"'
        )
    assert format_rows(result_df) == ["2021-01-31 10", "2021-02-01 22"]
