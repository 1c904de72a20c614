"""Screen new coupons against a Bloom filter of closed-month codes to avoid scanning history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.bloom import FILTER_SCHEMA, build_filter, probe_filter
from tillhouse.promotions.misuse import coupons_with_codes
from tillhouse.schemas import TableSpec
from tillhouse.sources.stored import StoredTable

USED_CODE_FILTER = TableSpec("used_code_filter", FILTER_SCHEMA, key=("word_no",))


def write_used_code_filter(
    filter_table: StoredTable, closed_coupons_df: DataFrame
) -> None:
    filter_table.replace_all(
        build_filter(coupons_with_codes(closed_coupons_df), "code")
    )


def screen_coupons(filter_table: StoredTable, coupons_df: DataFrame) -> DataFrame:
    """Flag each coupon with ``maybe_used``, with no false negatives and rare false positives."""
    codes_df = coupons_with_codes(coupons_df).select("coupon_id", "code").distinct()
    return probe_filter(codes_df, "code", filter_table.read(), "maybe_used")
