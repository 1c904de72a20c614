"""Restate the mart's history with updated promotion terms and store names.

The nightly run rebuilds only one day, so older days keep the dimension values they were built with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillhouse.jobs.loads import reload_dimensions
from tillhouse.jobs.warehouse import Warehouse
from tillhouse.operators.diff import diff_by_key
from tillhouse.operators.joins import lookup, union_all
from tillhouse.plans.mart import (
    STORE_DAY_KEY,
    discount_entries,
    sum_by_store_day,
    with_store_names,
)
from tillhouse.schemas import DATE, MART, STRING, TableSpec, columns
from tillhouse.scratch import spool
from tillhouse.sources.stored import distinct_values

RESTATED_COLUMNS = ["store_name", "coupon_discount", "promo_items"]

RESTATEMENTS = TableSpec(
    "mart_restatements",
    columns(
        calday=DATE,
        store_code=STRING,
        change_type=STRING,
        **{
            f"{side}_{c}": MART.schema[c].dataType
            for c in RESTATED_COLUMNS
            for side in ("old", "new")
        },
    ),
    key=MART.key,
)


def restate_mart(warehouse: Warehouse, dimension_lines: DataFrame) -> dict[str, str]:
    """Reload the dimensions and restate every affected day of the mart.

    ``RESTATEMENTS`` records the latest change for each store-day. It is written before the mart,
    which holds the only copy of the old values, so an interrupted run can be retried safely.
    Returns the rejected dimension files with their rejection reasons.
    """
    rejected = reload_dimensions(warehouse, dimension_lines)
    mart = warehouse.mart.create()
    log = warehouse.table(RESTATEMENTS).create()
    restated_df = spool(_with_current_dimensions(mart.read(), warehouse))
    key = struct(*STORE_DAY_KEY).alias("key")
    old_df, new_df = (
        df.select(key, *RESTATED_COLUMNS) for df in (mart.read(), restated_df)
    )
    diff_df = spool(diff_by_key(old_df, new_df, ["key"]).select("key.*", "*"))
    if changed_days := distinct_values(diff_df, col("calday")):
        log.replace_all(
            union_all(diff_df, lookup(log.read(), diff_df, STORE_DAY_KEY, "left_anti"))
        )
        mart.replace_days(restated_df, changed_days)
    return rejected


def _with_current_dimensions(mart_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Refresh store names and reprice only coupons. Coupon-only rows may be added or removed."""
    traffic_days_df = warehouse.traffic.selectExpr("visit_date AS calday", "store_code")
    unchanged_df = mart_df.filter("receipts > 0 OR traffic <> 0").drop(
        *RESTATED_COLUMNS
    )
    totals_df = sum_by_store_day(
        unchanged_df, traffic_days_df, discount_entries(warehouse)
    )
    return with_store_names(totals_df, warehouse.stores).select(MART.columns)
