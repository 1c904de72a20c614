"""Data-quality audit of the fact tables and reconciliation against the mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.functions import all_not_null
from tillhouse.functions.arithmetic import sum_money, sum_or_zero
from tillhouse.operators.joins import union_all
from tillhouse.plans.mart import discount_entries, traffic_entries
from tillhouse.plans.sales import RECEIPT_KEY, line_totals
from tillhouse.schemas import COUPONS, HEADS, LINES, TRAFFIC, TableSpec
from tillhouse.sources.tables import Tables


def audit_facts(tables: Tables) -> DataFrame:
    """Return checked and failed row counts for each fact table and rule."""
    readings = _count_duplicates(tables, TRAFFIC)
    bad_count = isnull("visitors") | (col("visitors") < 0)
    return union_all(
        _audit_receipts(tables),
        _evaluate_rules(
            _count_duplicates(tables, COUPONS), _rules_with_duplicate_check(COUPONS)
        ),
        _evaluate_rules(
            readings, _rules_with_duplicate_check(TRAFFIC, bad_count=bad_count)
        ),
    )


def reconcile_mart(tables: Tables, mart: DataFrame | None = None) -> DataFrame:
    """Compare daily raw fact totals with the mart, reporting line amounts that explain the gap.

    Pass ``mart`` to check a stored mart; otherwise mart totals are computed from ``tables``.
    """
    amount = col("amount")
    misdated = ~col("head_day").eqNullSafe(col("calday"))
    lines = line_totals(tables.lines).join(_head_days(tables), "bill_id", "left")
    entries = union_all(
        lines.select(
            "calday",
            amount,
            when(isnull("has_head"), amount).alias("headless"),
            when(col("has_head") & misdated, amount).alias("misdated"),
            when(~misdated & (mart is None), amount).alias("turnover"),
        ),
        tables.coupons.groupBy("calday", "coupon_id").agg(count("*").alias("copies")),
        tables.traffic.select(col("visit_date").alias("calday"), "visitors"),
        (
            union_all(discount_entries(tables), traffic_entries(tables))
            if mart is None
            else mart
        ),
    )
    return (
        entries.filter(all_not_null("calday"))
        .groupBy("calday")
        .agg(
            sum_money("amount").alias("line_amount"),
            sum_money("headless").alias("headless_amount"),
            sum_money("misdated").alias("misdated_amount"),
            sum_money("turnover").alias("mart_turnover"),
            sum_or_zero("copies").alias("coupon_rows"),
            count("copies").alias("distinct_coupons"),
            sum_or_zero("promo_items").alias("mart_promo_items"),
            sum_or_zero("visitors").alias("raw_visitors"),
            sum_or_zero("traffic").alias("mart_traffic"),
        )
    )


def _audit_receipts(tables: Tables) -> DataFrame:
    """Audit receipts, counting headers separately because the join fans out per line date."""
    lines = tables.lines.groupBy(RECEIPT_KEY).agg(
        count("*").alias("lines"),
        count_if(~all_not_null("product_id", "qty", "amount")).alias("incomplete"),
    )
    headers = _flag_listed_stores(tables.heads, tables).withColumn("heads", lit(1))
    return _evaluate_rules(
        union_all(headers, lines.join(_head_days(tables), "bill_id", "full")),
        [
            *_build_rules(
                HEADS, "heads", no_day=isnull("calday"), unknown_store=isnull("listed")
            ),
            _rule_result(
                HEADS, "no_lines", "heads", when(col("has_head") & isnull("lines"), 1)
            ),
            *_build_rules(
                LINES,
                "lines",
                no_day=isnull("calday"),
                no_head=isnull("has_head"),
                other_day=col("calday") != col("head_day"),
            ),
            _rule_result(LINES, "missing_value", "lines", col("incomplete")),
        ],
    )


def _head_days(tables: Tables) -> DataFrame:
    return tables.heads.selectExpr("bill_id", "calday AS head_day", "true AS has_head")


def _count_duplicates(tables: Tables, fact: TableSpec) -> DataFrame:
    row_counts = tables.read(fact).groupBy(fact.columns).agg(count("*").alias("copies"))
    return _flag_listed_stores(row_counts, tables)


def _flag_listed_stores(df: DataFrame, tables: Tables) -> DataFrame:
    known_stores = tables.stores.select("store_code", lit(True).alias("listed"))
    return df.join(known_stores, "store_code", "left")


def _rules_with_duplicate_check(fact: TableSpec, **extra_rules: Column) -> list[Column]:
    common_rules = {
        "no_day": isnull(fact.day_column),
        "unknown_store": isnull("listed"),
    }
    duplicate_result = _rule_result(
        fact, "repeated", "copies", failed=col("copies") - 1
    )
    return [
        *_build_rules(fact, "copies", **common_rules, **extra_rules),
        duplicate_result,
    ]


def _build_rules(
    fact: TableSpec, weight: str, **failure_conditions: Column
) -> list[Column]:
    """Build a result expression per rule, counting each input row as ``weight`` fact rows."""
    return [
        _rule_result(fact, rule, weight, failed=when(condition, col(weight)))
        for rule, condition in failure_conditions.items()
    ]


def _rule_result(fact: TableSpec, rule: str, weight: str, failed: Column) -> Column:
    return struct(
        lit(fact.name).alias("table_name"),
        lit(rule).alias("rule_name"),
        sum_or_zero(weight).alias("checked_rows"),
        sum_or_zero(failed).alias("failed_rows"),
    )


def _evaluate_rules(df: DataFrame, rule_results: list[Column]) -> DataFrame:
    return df.agg(array(*rule_results).alias("findings")).select(inline("findings"))
