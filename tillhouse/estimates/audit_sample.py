"""Reproducible audit sample of complete receipts, stratified by store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count_distinct, greatest, lit
from pyspark.sql.types import StructType

from tillhouse.functions.arithmetic import sum_money, safe_divide
from tillhouse.operators.sampling import stratified_sample
from tillhouse.plans.sales import RECEIPT_KEY, store_receipts
from tillhouse.schemas import LINES, LONG, STRING, TableSpec, columns
from tillhouse.scratch import spool
from tillhouse.sources.tables import Tables

AUDIT_SAMPLE = TableSpec(
    "audit_sample",
    StructType(
        columns(store_code=STRING, store_receipts=LONG).fields + LINES.schema.fields
    ),
    key=LINES.key,
)

MIN_SAMPLE_SIZE = 30
SAMPLE_RATE_DENOMINATOR = 10


def sample_receipt_lines(tables: Tables, seed: int = 0) -> DataFrame:
    """Sample 10% of each store's receipts, or 30 if that is more, and return all their lines."""
    receipts_df = spool(store_receipts(tables).select(*RECEIPT_KEY, "store_code"))
    sample_df = stratified_sample(
        receipts_df, ["store_code"], RECEIPT_KEY, _sample_size, seed
    )
    sample_df = spool(sample_df.withColumnRenamed("stratum_rows", "store_receipts"))
    return tables.lines.join(sample_df, RECEIPT_KEY)


def estimate_turnover(sample_df: DataFrame) -> DataFrame:
    """Estimate each store's turnover as its receipt count times the mean sampled receipt amount."""
    receipt_count = F.max("store_receipts")
    sampled_count = count_distinct(*RECEIPT_KEY)
    return sample_df.groupBy("store_code").agg(
        receipt_count.alias("receipts"),
        sampled_count.alias("sampled"),
        (sum_money("amount") * safe_divide(receipt_count, sampled_count)).alias(
            "estimated_turnover"
        ),
    )


def _sample_size(receipts: Column) -> Column:
    return greatest(lit(MIN_SAMPLE_SIZE), ceil(receipts / SAMPLE_RATE_DENOMINATOR))
