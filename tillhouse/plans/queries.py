"""Coupon pricing, mart and store report queries over a folder of Parquet tables.

Views, reports and charts read the stored mart if the folder is a warehouse or a serving copy, and
otherwise build it from the fact tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tillhouse.defaults import FIRST_REPORTED_DAY, LAST_REPORTED_DAY
from tillhouse.functions import all_not_null
from tillhouse.functions.dates import DayLike, month_start
from tillhouse.plans import report
from tillhouse.plans.dashboard import chart_points
from tillhouse.plans.mart import build_mart, read_or_build_mart, store_days
from tillhouse.plans.pricing import priced_coupons
from tillhouse.sources.tables import read_folder

MART_VIEW = "store_day_mart"
REPORT_VIEW = "store_report"

# All date filter variants that a dashboard can send.
DATE_FILTERS = {
    "none": (None, None),
    "from": ("2021-01-31T18:30:00", None),
    "to": (None, "2021-01-30 00:00:00"),
    "both": ("2021-01-01T00:00:00", "2021-02-28T00:00:00"),
    "reversed": ("2021-02-28T00:00:00", "2021-01-01T00:00:00"),
}


def coupon_pricing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each coupon that can be priced, with its matched line and discount amount."""
    return priced_coupons(read_folder(spark, folder)).select(
        "coupon_id",
        "calday",
        "store_code",
        "bill_id",
        "line_no",
        "product_id",
        "promo_id",
        "kind",
        "discount",
    )


def mart_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the store-day mart over the full history."""
    return build_mart(read_folder(spark, folder))


def mart_view(
    spark: SparkSession,
    folder: str,
    first: DayLike | None = None,
    last: DayLike | None = None,
) -> DataFrame:
    """Register and return the mart as a temp view with display labels for dashboard SQL."""
    report.register_mart_view(read_or_build_mart(spark, folder, first, last), MART_VIEW)
    return spark.table(MART_VIEW)


def store_report(
    spark: SparkSession,
    folder: str,
    first: DayLike | None = None,
    last: DayLike | None = None,
) -> DataFrame:
    """Return turnover, coupon discounts, traffic and five ratios per store, in store code order."""
    return report.report_by_store(read_or_build_mart(spark, folder, first, last))


def report_view(
    spark: SparkSession,
    folder: str,
    first: DayLike | None = FIRST_REPORTED_DAY,
    last: DayLike | None = LAST_REPORTED_DAY,
) -> DataFrame:
    """Register the labelled report as a view and unpivot it to one row per store and measure."""
    report.register_report_view(
        read_or_build_mart(spark, folder, first, last), REPORT_VIEW
    )
    code_label, name_label, *measure_labels = report.LABELS.values()
    stack_args = ", ".join(
        f"{column_no}, '{label}', CAST(`{label}` AS DECIMAL(27, 2))"
        for column_no, label in enumerate(measure_labels, start=3)
    )
    return spark.sql(
        f"SELECT `{code_label}` AS store_code, `{name_label}` AS store_name,"
        f" stack({len(measure_labels)}, {stack_args}) AS (column_no, label, measure) FROM {REPORT_VIEW}"
    )


def report_date_bounds(
    spark: SparkSession,
    folder: str,
    date_filters: Mapping[str, report.DateBounds] = DATE_FILTERS,
) -> DataFrame:
    """Return the store report for multiple date filters in one query."""
    return report.report_by_request(read_or_build_mart(spark, folder), date_filters)


def report_subtotals(
    spark: SparkSession,
    folder: str,
    first: DayLike | None = None,
    last: DayLike | None = None,
) -> DataFrame:
    """Return the report measures by store and month, with store, month and chain totals."""
    with_month = read_or_build_mart(spark, folder, first, last, store_days).select(
        "*", month_start()
    )
    cube = report.aggregate_measures(
        with_month.cube("store_code", "month_start"), report.grouping_level()
    )
    return cube.select("grouping_level", "store_code", "month_start", *report.MEASURES)


def report_daily_trend(
    spark: SparkSession,
    folder: str,
    first: DayLike | None = None,
    last: DayLike | None = None,
) -> DataFrame:
    """Return daily chain-wide measures and counts of stores with sales and with redemptions."""
    has_store_code = all_not_null("store_code")
    return report.aggregate_measures(
        read_or_build_mart(spark, folder, first, last, store_days).groupBy("calday"),
        count_if(has_store_code & (col("receipts") > 0)).alias("selling_stores"),
        count_if(has_store_code & (col("promo_items") > 0)).alias("coupon_stores"),
    )


def dashboard_charts(
    spark: SparkSession,
    folder: str,
    first: DayLike | None = None,
    last: DayLike | None = None,
) -> DataFrame:
    """Return the data points for every chart on the sales, coupon and traffic dashboard."""
    return chart_points(read_or_build_mart(spark, folder, first, last))
