"""Approximate queries over a folder of Parquet tables. Summaries are stored in scratch tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.defaults import OPEN_MONTH
from tillhouse.estimates import audit_sample, screening, sketches
from tillhouse.functions.dates import DayLike, day_literal
from tillhouse.jobs.warehouse import create_scratch_warehouse
from tillhouse.sources.tables import read_folder


def approx_assortment(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct products sold per store and month, and in total."""
    sketch_table = (
        create_scratch_warehouse(spark).table(sketches.ASSORTMENT_SKETCHES).create()
    )
    sketch_table.replace_all(sketches.assortment_sketches(read_folder(spark, folder)))
    return sketches.estimate_distinct_products(sketch_table.read())


def approx_receipt_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate receipt amount percentiles per store and month to show the spread a mean hides."""
    return sketches.estimate_receipt_percentiles(read_folder(spark, folder))


def approx_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each week's most frequently sold products, with approximate counts."""
    return sketches.estimate_best_sellers(read_folder(spark, folder).lines)


def approx_used_code_screen(
    spark: SparkSession, folder: str, open_from: DayLike = OPEN_MONTH
) -> DataFrame:
    """Return the open month's coupons, flagging codes that may have been used in a closed month."""
    coupons_df = read_folder(spark, folder).coupons
    is_open = col("calday") >= day_literal(open_from)
    filter_table = create_scratch_warehouse(spark).table(screening.USED_CODE_FILTER)
    screening.write_used_code_filter(filter_table, coupons_df.filter(~is_open))
    return screening.screen_coupons(filter_table, coupons_df.filter(is_open))


def sampled_store_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each store's turnover from its stored audit sample."""
    sample_table = create_scratch_warehouse(spark).table(audit_sample.AUDIT_SAMPLE)
    sample_table.replace_all(
        audit_sample.sample_receipt_lines(read_folder(spark, folder))
    )
    return audit_sample.estimate_turnover(sample_table.read())
