"""Top-N ranking and ABC classification of each store's products by turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_distinct, desc, lit, row_number, when

from tillhouse.functions.arithmetic import sum_line_amounts, safe_divide, sum_or_zero
from tillhouse.functions.dates import month_start
from tillhouse.operators.running import magnitude_block, running_sums
from tillhouse.plans.sales import store_product_lines
from tillhouse.schemas import MONEY_TOTAL
from tillhouse.scratch import checkpoint
from tillhouse.sources.tables import Tables

CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def top_products(tables: Tables, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by turnover for each store and month."""
    product_sales = (
        store_product_lines(tables)
        .groupBy("store_code", month_start(), "product_id")
        .agg(
            sum_line_amounts().alias("turnover"),
            sum_or_zero("qty").alias("units"),
            count_distinct("bill_id").alias("receipts"),
        )
    )
    store_month_window = Window.partitionBy("store_code", "month_start")
    rank = row_number().over(store_month_window.orderBy(desc("turnover"), "product_id"))
    return (
        product_sales.withColumn("place", rank)
        .filter(col("place") <= top_n)
        .select(
            "store_code",
            "month_start",
            "place",
            "product_id",
            "turnover",
            "units",
            "receipts",
        )
    )


def abc_classes(tables: Tables) -> DataFrame:
    """Assign ABC classes per store from the cumulative turnover share of higher-ranked products."""
    turnover = col("turnover")
    product_sales = (
        store_product_lines(tables)
        .groupBy("store_code", "product_id")
        .agg(sum_line_amounts().alias("turnover"))
        .filter(turnover > 0)
    )
    ranked = running_sums(
        checkpoint(product_sales),
        ["store_code"],
        block=magnitude_block(-turnover),
        order=[turnover.desc(), "product_id"],
        place=lit(1),
        running=turnover,
    )
    preceding_total = (col("running") - turnover).cast(MONEY_TOTAL)
    store_total = col("running_total").cast(MONEY_TOTAL)
    abc_class = (
        when(preceding_total * 100 < store_total * CLASS_A_PERCENT, "A")
        .when(preceding_total * 100 < store_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "store_code",
        "product_id",
        "turnover",
        "place",
        safe_divide("running", store_total).alias("running_share"),
        abc_class.alias("abc_class"),
    )
