"""Sale lines net of coupon discounts, for drilling down from the report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.operators.joins import lookup
from tillhouse.plans.mart import with_store_names
from tillhouse.plans.pricing import priced_coupons
from tillhouse.plans.sales import sale_lines
from tillhouse.schemas import DATE, INT, LINES, LONG, MONEY, STRING, TableSpec, columns
from tillhouse.sources.tables import Tables

NET_SALES = TableSpec(
    "net_sales_lines",
    columns(
        bill_id=LONG,
        line_no=INT,
        calday=DATE,
        store_code=STRING,
        store_name=STRING,
        product_id=LONG,
        qty=LONG,
        amount=MONEY,
        coupon_count=LONG,
        discount=MONEY,
        net_amount=MONEY,
    ),
    key=LINES.key,
    day_column="calday",
)


def net_sales(tables: Tables) -> DataFrame:
    """Return one row per sale line with its store, total coupon discount and net amount."""
    discounts = (
        priced_coupons(tables)
        .groupBy(*LINES.key)
        .agg(
            count("*").alias("coupon_count"),
            F.sum("discount").cast(MONEY).alias("discount"),
        )
    )
    lines = lookup(sale_lines(tables), discounts, LINES.key, "left")
    return (
        with_store_names(lines, tables.stores)
        .fillna(0, ["coupon_count", "discount"])
        .withColumn("net_amount", (col("amount") - col("discount")).cast(MONEY))
        .select(NET_SALES.columns)
    )
