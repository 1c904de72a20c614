"""Test the analytical queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import date, timedelta
from itertools import count

import pytest

from tests.support import index_by_key, format_rows, write_folder
from tillhouse.catalog import discover_queries

DAY = "2021-01-04"
PROMO_TABLES = {
    "promo_types": [(1, "fixed"), (2, "percent"), (3, "gift")],
    "promos": [
        (1, "b", 1, 10, 15, DAY, "2021-01-06"),
        (1, "B", 1, 11, 15),
        (2, None, 2, 10, 10),
        (3, "gift", 3, 10, None, "2022-01-01"),
        (4, "no value", 1, 10, None, "2022-01-01"),
    ],
}


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_folder(tmp_path, tables)
    )


def make_store_day_facts(*store_days):
    """Build fact rows from (store, day, receipt amounts, visitors or None) tuples."""
    facts = {"bills_head": [], "bills_item": [], "traffic": []}
    bill_ids = count(1)
    for store, day, amounts, visitors in store_days:
        for amount, bill_id in zip(amounts, bill_ids):
            facts["bills_head"].append((bill_id, store, day))
            facts["bills_item"].append((bill_id, 1, 10, 1, amount, day))
        facts["traffic"] += [(store, visitors, day)] * (visitors is not None)
    return facts


def test_peak_hour_window_excludes_start_and_spans_midnight(query):
    readings = {"04 10:00:00": 5, "04 10:30:00": 1, "04 11:00:00": 5, "04 23:30:00": 4}
    readings |= {"05 00:10:00": 3, "05 00:20:00": -1}
    traffic = [
        ("A", visitors, DAY, f"2021-01-{time}") for time, visitors in readings.items()
    ]
    assert format_rows(query("peak_traffic_hour", traffic=traffic + traffic[:1])) == [
        "A 2021-01-04 2021-01-04 10:30:00 6 15",
        "A 2021-01-05 2021-01-05 00:10:00 7 3",
    ]


def test_weekly_change_is_null_when_previous_week_is_missing(query):
    days = [
        ("A", "2021-01-03", [100], 0),
        ("A", DAY, [150], 8),
        ("A", "2021-01-18", [9], 4),
    ]
    weekly_df = query("report_weekly_change", **make_store_day_facts(*days))
    assert format_rows(
        weekly_df, "week_start", "net_turnover_ratio", "traffic_ratio"
    ) == [
        "2020-12-28 None None",
        "2021-01-04 1.5 None",
        "2021-01-18 None None",
    ]


def test_month_boundary_resets_monthly_totals_but_not_weekly_window(query):
    facts = make_store_day_facts(
        ("A", "2021-01-30", [10], 3), ("A", "2021-02-01", [20], 0)
    )
    daily_df = query("report_running_totals", **facts)
    assert format_rows(
        daily_df, "calday", "turnover", "month_turnover", "week_conversion_pct"
    ) == [
        "2021-01-30 10.00 10.00 33.33",
        "2021-01-31 0.00 10.00 33.33",
        "2021-02-01 20.00 20.00 66.67",
    ]


def test_ranking_gives_ties_equal_rank_and_excludes_stores_without_receipts(query):
    january = [
        ("A", DAY, [50], 2),
        ("B", DAY, [50], None),
        ("C", DAY, [9], 1),
        ("D", DAY, [], 7),
    ]
    ranking_df = query(
        "store_ranking", **make_store_day_facts(*january, ("C", "2021-02-01", [1], 4))
    )
    assert format_rows(
        ranking_df, "store_code", "turnover_rank", "conversion_rank", "places_gained"
    ) == [
        "A 1 2 None",
        "B 1 None None",
        "C 1 1 2",
        "C 3 1 None",
    ]


def test_like_for_like_growth_uses_only_comparable_days(query):
    comparable_days = [("A", DAY, [100], 10), ("A", "2021-02-01", [150, 150], 40)]
    excluded_days = [("A", "2021-01-05", [70], 0), ("A", "2021-02-02", [70], 9)]
    assert format_rows(
        query(
            "like_for_like_growth",
            **make_store_day_facts(*comparable_days, *excluded_days),
        )
    ) == ["A 2021-02-01 1 300.00 100.00 3.0 4.0 0.5 1.5"]


def test_anomaly_threshold_excludes_exactly_five_deviations(query):
    mondays = [date(2021, 1, 4) + timedelta(weeks=week) for week in range(8)]
    amounts = [90, 98, 98, 99, 101, 102, 102, 111]
    days = [("A", day, [amount], 1) for day, amount in zip(mondays, amounts)]
    short_history = [("B", *rest) for _, *rest in days[1:]]
    assert format_rows(
        query("store_day_anomalies", **make_store_day_facts(*days, *short_history))
    ) == ["A 2021-02-22 111.00 100.0 2.0 5.5"]


def test_hourly_conversion_uses_event_time_and_is_not_capped(query):
    times = [f"{DAY} 09:00:00", "2021-01-11 09:59:59", "2021-01-10 23:00:00", None]
    headers = [(n, "A", None, time) for n, time in enumerate(times)]
    traffic = [
        ("A", visitors, None, f"{DAY} 09:30:00") for visitors in (2, 2, -1, None)
    ]
    assert format_rows(
        query("hourly_conversion", bills_head=headers, traffic=traffic)
    ) == [
        "A 1 9 2 1 200.00",
        "A 7 23 1 0 None",
    ]


def test_day_without_data_ends_outage(query):
    visitors_by_day = {1: None, 2: -1, 4: 0, 5: 3}
    facts = make_store_day_facts(
        *[
            ("A", f"2021-01-0{day}", [day], visitors)
            for day, visitors in visitors_by_day.items()
        ]
    )
    assert format_rows(query("counter_outages", **facts)) == [
        "A 2021-01-01 2021-01-02 2 2 3.00",
        "A 2021-01-04 2021-01-04 1 1 4.00",
    ]


def test_missing_traffic_is_imputed_from_store_and_day_effects(query):
    observed = [("A", DAY, [], 10), ("B", DAY, [], 30), ("A", "2021-01-05", [], 20)]
    gaps = [("B", "2021-01-05", [1], 0), ("C", DAY, [1], None)]
    imputed = index_by_key(
        query("traffic_gap_fill", **make_store_day_facts(*observed, *gaps)),
        "store_code",
    )
    estimates = {store: row["estimated_traffic"] for (store,), row in imputed.items()}
    assert estimates == {"B": pytest.approx(60, rel=1e-4), "C": None}


def test_abc_class_b_starts_after_exactly_eighty_percent(query):
    amounts = {7: 40, 5: 40, 1: 15, 2: 5, 3: -30}
    lines = [
        (1, product, product, 1, amount, DAY) for product, amount in amounts.items()
    ]
    classes_df = query(
        "product_abc_classes", bills_head=[(1, "A", DAY)], bills_item=lines
    )
    assert format_rows(
        classes_df, "place", "product_id", "running_share", "abc_class"
    ) == [
        "1 5 0.4 A",
        "2 7 0.8 A",
        "3 1 0.95 B",
        "4 2 1.0 C",
    ]


def test_top_products_breaks_ties_by_lowest_product_id(query):
    lines = [(1, n, n, 1, 5, DAY) for n in range(1, 13)] + [(1, 13, 1, -1, -5, DAY)]
    top_df = query(
        "top_products_per_store", bills_head=[(1, "A", DAY)], bills_item=lines
    )
    assert [row.product_id for row in top_df.orderBy("place").collect()] == list(
        range(2, 12)
    )


def test_reverting_to_earlier_price_starts_new_period(query):
    sales = [
        (1, 2, "19.99"),
        (5, 1, 10),
        (6, 1, 10),
        (6, 1, 12),
        (7, 1, 10),
        (8, -1, -99),
    ]
    lines = [
        (n, 1, 10, *sale, f"2021-01-0{day}") for n, (day, *sale) in enumerate(sales)
    ]
    assert format_rows(query("price_periods", bills_item=lines)) == [
        "10 2021-01-01 2021-01-05 2 10.00 None",
        "10 2021-01-06 2021-01-06 1 12.00 10.00",
        "10 2021-01-07 2021-01-07 1 10.00 12.00",
    ]


def test_refund_is_matched_to_latest_strictly_earlier_sale(query):
    hours = {1: "09", 2: "09", 3: "10", 4: "08"}
    headers = [(n, "A", DAY, f"{DAY} {hour}:00:00") for n, hour in hours.items()]
    lines = [(1, 1, 10, 1, 7), (2, 1, 10, 1, 8), (3, 1, 10, 1, 99), (3, 2, 10, -2, -20)]
    lines = [(*line, DAY) for line in [*lines, (4, 1, 10, -1, -5)]]
    assert format_rows(
        query("return_price_check", bills_head=headers, bills_item=lines)
    ) == [
        "3 2 A 10 10.00 2 1 8.00 4.00",
        "4 1 A 10 5.00 None None None None",
    ]


def test_elasticity_is_minus_two_when_doubling_price_quarters_demand(query):
    days = [date(2021, 1, 1) + timedelta(days=n) for n in range(20)]
    lines = [
        (n, 1, 10, *((1, 2) if n % 2 else (4, 4)), day) for n, day in enumerate(days)
    ]
    short_history = [(n, 2, 11, *rest) for n, _, _, *rest in lines[1:]]
    (fit,) = query("price_elasticity", bills_item=lines + short_history).collect()
    assert tuple(fit) == pytest.approx((10, 20, -2, math.log(4), 1))


def test_coupon_exceptions_reports_first_failed_check(query):
    after_promo = "2021-01-07"
    lines = [
        (1, 1, 10, 1, 50, DAY),
        (2, 1, 10, 1, 50, DAY),
        (2, 2, 10, 1, 50, after_promo),
    ]
    redemptions = [
        (2, 99, None, DAY),
        (2, 99, 9, DAY),
        (2, 10, 9, DAY),
        (2, 10, 3, DAY),
        (2, 10, 4, DAY),
    ]
    redemptions += [(2, 10, 1, after_promo), (2, 10, 1, DAY), (1, 10, 1, DAY)]
    coupons = [(n, "a", *row) for n, row in enumerate(redemptions, start=1)] + [
        (9, "A", 1, 10, 1, DAY)
    ]
    facts = {"bills_head": [(1, "A", DAY)], "bills_item": lines, "coupons": coupons * 2}
    assert format_rows(
        query("coupon_exceptions", **PROMO_TABLES, **facts),
        "coupon_id",
        "reason",
        "priced",
    ) == [
        "1 incomplete False",
        "2 no_line False",
        "3 no_promotion False",
        "4 unknown_kind False",
        "5 no_value False",
        "6 outside_period True",
        "7 no_receipt True",
        "8 other_store True",
    ]


# Receipt 1 stacks three coupons on one unit (net of returns). Receipt 2 has a coupon worth more
# than the unit price. Receipts 3 and 4 have no coupons; receipt 4 is dated after promotion 1 ends.
REDEMPTIONS = {
    **PROMO_TABLES,
    "bills_head": [
        (1, "A", DAY),
        (2, "A", "2021-01-06"),
        (3, "A", DAY),
        (4, "A", "2021-01-07"),
    ],
    "bills_item": [
        (1, 1, 10, 2, 100, DAY),
        (1, 2, 10, -1, -50, DAY),
        (1, 3, 20, 1, 7, DAY),
        (2, 1, 10, 1, 12, "2021-01-06"),
        (3, 1, 10, 1, 40, DAY),
        (4, 1, 10, 1, "40.10", "2021-01-07"),
        (5, 1, 10, 2, 90, "2021-01-01"),
    ],
    "coupons": [
        (1, "A", 1, 10, 1, DAY, "x-1"),
        (1, "A", 1, 10, 1, DAY, "x-1"),
        (2, "A", 1, 10, 1, DAY, "é"),
        (3, "A", 1, 10, 2, DAY, " y "),
        (4, "A", 2, 10, 1, "2021-01-06", "Y"),
        (5, None, 2, None, None, None, "z"),
        (6, "B", 7, None, None, None, "Z"),
        (7, "B", 8, None, None, None, "É"),
    ],
}
UNUSED_PROMO_METRICS = "1 0 0 0 0.00 0.00 0.00 None None"
EXPECTED_REDEMPTION_RESULTS = {
    "promo_performance": [
        "1 B 2 3 2 1 42.00 112.00 69.00 2021-01-04 2021-01-06",
        "2 None 1 1 1 1 5.00 100.00 57.00 2021-01-04 2021-01-04",
        f"3 gift {UNUSED_PROMO_METRICS}",
        f"4 no value {UNUSED_PROMO_METRICS}",
    ],
    "promo_type_mix": ["A 2021-01-01 3 1 42.00 5.00 1"],
    "promo_redemption_curve": [
        f"1 2021-01-04 2 30.00 2 30.00 {2 / 3}",
        f"1 2021-01-05 0 0.00 2 30.00 {2 / 3}",
        "1 2021-01-06 1 12.00 3 42.00 1.0",
        "2 2021-01-04 1 5.00 1 5.00 1.0",
    ],
    "promo_before_during": ["1 10 3 2 3 90.00 102.00 1.5 True"],
    "promo_take_up": [f"1 A 3 2 {2 / 3}", "2 A 4 1 0.25"],
    "coupon_basket_comparison": [
        "A False 2 80.10 2 0.00 40.1 40.00",
        "A True 2 69.00 3 47.00 34.5 12.00",
    ],
    "coupon_stacking": ["2021-01-04 1 10 3 2 35.00 1 50.00"],
    "coupon_code_reuse": ["Y 2 2 1 2021-01-04 2021-01-06", "Z 2 2 1 None None"],
    "coupon_sharing_rings": ["1 1 3 2", "2 1 3 2", "7 1 3 2"],
}


@pytest.mark.parametrize("name", EXPECTED_REDEMPTION_RESULTS)
def test_promotion_queries_return_expected_results(query, name):
    assert format_rows(query(name, **REDEMPTIONS)) == EXPECTED_REDEMPTION_RESULTS[name]


def test_receipt_arriving_at_2350_misses_nightly_cutoff(query):
    arrivals = [
        ("04", "23:49:59.5"),
        ("04", "23:50:00"),
        ("31", "23:50:00"),
        ("31", "22:59:59.5"),
    ]
    headers = [
        (n, "A", f"2021-01-{day}", f"2021-01-{day} 23:00:00", f"2021-01-{day} {time}")
        for n, (day, time) in enumerate(arrivals)
    ]
    early_header = (9, "B", *headers[-1][2:])
    assert format_rows(
        query("arrival_delays", bills_head=[*headers, early_header])
    ) == [
        "A 4 2 1 2999 3000 3000",
        "B 1 0 0 -1 -1 -1",
    ]


INVALID_DATA = {
    **PROMO_TABLES,
    "stores": [("A", "listed")],
    "bills_head": [
        (1, "A", DAY),
        (2, "a", None),
        (3, None, "2021-01-05"),
        (4, "A", DAY),
    ],
    "bills_item": [
        (1, 1, 10, 1, 100, DAY),
        (1, 2, 10, None, 9, None),
        (2, 1, 10, 1, 20, DAY),
        (3, 1, 10, 1, 30, DAY),
        (9, 1, 10, 1, 4, DAY),
    ],
    "coupons": [(1, "A", 1, 10, 1, DAY)] * 3 + [(2, "A ", 1, 99, 1, DAY)],
    "traffic": [("A", 5, DAY)] * 2 + [("A", -1, DAY), ("A", None, None)],
}


def test_reconciliation_accounts_for_all_amounts(query):
    assert format_rows(query("mart_reconciliation", **INVALID_DATA)) == [
        "2021-01-04 154.00 4.00 50.00 100.00 4 2 1 9 4"
    ]


def test_quality_audit_counts_violations_per_rule(query):
    assert format_rows(query("fact_quality_audit", **INVALID_DATA)) == [
        "bills_head no_day 4 1",
        "bills_head no_lines 4 1",
        "bills_head unknown_store 4 2",
        "bills_item missing_value 5 1",
        "bills_item no_day 5 1",
        "bills_item no_head 5 1",
        "bills_item other_day 5 1",
        "coupons no_day 4 0",
        "coupons repeated 4 2",
        "coupons unknown_store 4 1",
        "traffic bad_count 4 2",
        "traffic no_day 4 1",
        "traffic repeated 4 1",
        "traffic unknown_store 4 0",
    ]


def test_change_detection_is_limited_to_dates_covered_by_source(query):
    day = "2021-02-22"
    unchanged = (1, 1, None, 1, 5, day)
    headers = [(1, None, day)]
    tables = {
        "bills_head": headers,
        "bills_head_ext": headers,
        "bills_item": [
            unchanged,
            (1, 2, 10, 1, 6, day),
            (1, 3, 10, 1, 7, day),
            (2, 1, 10, 1, 8, DAY),
        ],
        "bills_item_ext": [unchanged, (1, 2, 10, 1, None, day), (1, 4, 10, 1, 9, day)],
        "traffic": [("A", 3, day)],
        "traffic_ext": [
            ("A", 3, day),
            ("A", 3, day),
            ("B", 2, day),
            ("B", 2, "2021-03-01"),
        ],
    }
    assert format_rows(
        query("extract_diff", **tables), "line_no", "change_type", "new_amount"
    ) == [
        "2 update None",
        "3 delete None",
        "4 insert 9.00",
    ]
    assert format_rows(query("closed_month_drift", **tables)) == [
        "2021-02-22 B 0.00 0.00 0 0 0 2",
        "2021-02-22 None 18.00 14.00 1 1 0 0",
    ]
