"""Check that each estimate is within its stated error bound of the exact result."""

import math
import statistics

import pytest

from tests.support import assert_same_table, index_by_key, run_sql, merge_by_key
from tillhouse.estimates import queries
from tillhouse.estimates.audit_sample import sample_receipt_lines
from tillhouse.estimates.sketches import estimate_best_sellers
from tillhouse.plans.duckdb_sql import GROUPING_LEVEL, MONTH_START, WEEK_START
from tillhouse.plans.sales import RECEIPT_KEY
from tillhouse.products.duckdb_sql import STORE_PRODUCT_LINES
from tillhouse.promotions.duckdb_sql import CODED_USES, STORE_RECEIPTS
from tillhouse.schemas import LINES
from tillhouse.sources.tables import read_folder


def test_approx_assortment_within_error_bound(spark, folder):
    exact_sql = f"""
    SELECT {GROUPING_LEVEL}, store_code, month_start, count(*) AS lines,
           count(DISTINCT product_id) AS products
    FROM (SELECT *, {MONTH_START} AS month_start FROM ({STORE_PRODUCT_LINES}) WHERE qty > 0)
    GROUP BY CUBE (store_code, month_start)
    """
    join_keys = ("grouping_level", "store_code", "month_start")
    for row in merge_by_key(
        queries.approx_assortment(spark, folder), run_sql(folder, exact_sql), *join_keys
    ):
        assert row["line_count"] == row["lines"]
        assert row["product_count"] == pytest.approx(row["products"], rel=0.03, abs=2)


def test_approx_receipt_percentiles_within_error_bound(spark, folder):
    exact_sql = f"""
    SELECT store_code, {MONTH_START} AS month_start, list(value ORDER BY value) AS ascending
    FROM ({STORE_RECEIPTS}) GROUP BY ALL
    """
    estimates_df = queries.approx_receipt_percentiles(spark, folder)
    for row in merge_by_key(
        estimates_df, run_sql(folder, exact_sql), "store_code", "month_start"
    ):
        assert row["receipts"] == (count := len(row["ascending"]))
        for percentile in (25, 50, 90, 99):
            min_rank = max(math.floor((percentile - 0.5) * count / 100), 1)
            max_rank = math.ceil((percentile + 0.5) * count / 100)
            assert row[f"p{percentile}"] in row["ascending"][min_rank - 1 : max_rank]


def test_approx_best_sellers_within_error_bound(spark, folder):
    exact_sql = f"""
    SELECT {WEEK_START} AS week, product_id, count(*) AS lines,
           CAST(sum(count(*)) OVER (PARTITION BY week) AS BIGINT) AS week_lines
    FROM bills_item WHERE product_id IS NOT NULL AND calday IS NOT NULL AND qty > 0
    GROUP BY week, product_id
    """
    exact = index_by_key(run_sql(folder, exact_sql), "week", "product_id")
    estimates = index_by_key(
        queries.approx_best_sellers(spark, folder), "week_start", "product_id"
    )
    assert {key for key, r in exact.items() if r["lines"] * 200 >= r["week_lines"]} <= {
        *estimates
    }
    for key, row in estimates.items():
        assert (
            row["week_lines"] == exact[key]["week_lines"] <= exact[key]["lines"] * 250
        )
        assert abs(row["line_count"] - exact[key]["lines"]) * 1000 <= row["week_lines"]


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    lines_df = spark.range(400_000).selectExpr(
        "CASE WHEN id < 2000 THEN -1 WHEN id % 251 = 0 THEN -2 ELSE id END AS product_id",
        "DATE '2021-03-01' AS calday",
        "1 AS qty",
    )
    (row,) = estimate_best_sellers(lines_df).collect()
    assert (row.product_id, row.week_lines) == (-1, 400_000)
    assert 2000 <= row.line_count <= 2400


def test_used_code_screen_has_no_false_negatives_and_few_false_positives(spark, folder):
    exact_sql = f"""
    WITH uses AS ({CODED_USES})
    SELECT coupon_id, code, code IN (SELECT code FROM uses WHERE calday < '2021-03-01') AS used
    FROM uses WHERE calday >= '2021-03-01'
    """
    screened_df = queries.approx_used_code_screen(spark, folder)
    rows = merge_by_key(screened_df, run_sql(folder, exact_sql), "coupon_id", "code")
    assert {row["maybe_used"] for row in rows if row["used"]} == {True}
    unused_code_flags = {
        row["code"]: row["maybe_used"] for row in rows if not row["used"]
    }
    assert sum(unused_code_flags.values()) <= len(unused_code_flags) / 100 + 2


def test_sampled_turnover_within_error_bound(spark, folder):
    exact_sql = f"""
    SELECT store_code, list(CAST(value AS DOUBLE)) AS amounts FROM ({STORE_RECEIPTS}) GROUP BY ALL
    """
    estimates_df = queries.sampled_store_turnover(spark, folder)
    for row in merge_by_key(estimates_df, run_sql(folder, exact_sql), "store_code"):
        assert row["receipts"] == (count := len(row["amounts"]))
        assert row["sampled"] == (
            sample_size := min(count, max(30, math.ceil(count / 10)))
        )
        std_error = (
            count
            * statistics.stdev(row["amounts"])
            * math.sqrt(1 / sample_size - 1 / count)
        )
        assert row["estimated_turnover"] == pytest.approx(
            sum(row["amounts"]), abs=0.01 + 5 * std_error
        )


def test_sampled_receipts_include_all_lines(spark, messy_folder):
    tables = read_folder(spark, messy_folder)
    sample_df = sample_receipt_lines(tables).select(LINES.columns)
    assert_same_table(
        sample_df,
        tables.lines.join(sample_df, RECEIPT_KEY, "left_semi").select(LINES.columns),
    )
