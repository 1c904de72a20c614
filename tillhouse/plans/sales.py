"""Receipt headers and line items.

A line counts as a sale only if it matches a header on ``bill_id`` and ``calday``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillhouse.functions import all_not_null
from tillhouse.functions.arithmetic import sum_line_amounts, sum_or_zero
from tillhouse.sources.tables import Tables

RECEIPT_KEY = ["bill_id", "calday"]


def sale_lines(tables: Tables) -> DataFrame:
    """Join each line to its receipt header to add the store code and sale timestamp."""
    return tables.lines.join(
        tables.heads.select(*RECEIPT_KEY, "store_code", "sold_at"), RECEIPT_KEY
    )


def store_product_lines(tables: Tables) -> DataFrame:
    """Return sale lines with a non-null store code and product ID."""
    return sale_lines(tables).filter(all_not_null("store_code", "product_id"))


def line_totals(lines: DataFrame) -> DataFrame:
    """Sum lines by receipt and day, net of returns."""
    return lines.groupBy(*RECEIPT_KEY).agg(
        count("*").alias("line_count"),
        sum_or_zero("qty").alias("items"),
        sum_line_amounts().alias("amount"),
    )


def receipt_totals(tables: Tables) -> DataFrame:
    """Return receipt headers with their line totals, excluding headers with no lines.

    Lines are aggregated first, so the join is one-to-one regardless of receipt size.
    """
    return line_totals(tables.lines).join(tables.heads, RECEIPT_KEY)


def store_receipts(tables: Tables) -> DataFrame:
    """Return receipt totals with a non-null store code."""
    return receipt_totals(tables).filter(all_not_null("store_code"))
