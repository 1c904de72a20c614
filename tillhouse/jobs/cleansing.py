"""Build a cleansed copy of the warehouse: repaired facts, quarantine tables and a rebuilt mart.

The loaded tables keep the raw rows. This job normalizes store codes, fills in missing dates, aligns
lines and coupons with their receipt header, and quarantines invalid rows with a reject reason.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    nullif,
    row_number,
    struct,
    when,
)

from tillhouse.functions import all_not_null
from tillhouse.functions.clock import day_of
from tillhouse.functions.codes import normalize_code
from tillhouse.jobs.loads import load_history
from tillhouse.jobs.mart_loads import rebuild_all
from tillhouse.jobs.warehouse import Warehouse
from tillhouse.operators.joins import union_all
from tillhouse.plans.sales import RECEIPT_KEY
from tillhouse.quality.duplicates import find_duplicate_receipts
from tillhouse.schemas import (
    COUPONS,
    DIMENSIONS,
    HEADS,
    LINES,
    STRING,
    TRAFFIC,
    TableSpec,
)
from tillhouse.scratch import spool
from tillhouse.session import run_concurrently
from tillhouse.sources.stored import StoredTable
from tillhouse.sources.tables import Tables


class RowCountMismatchError(RuntimeError):
    """Raised when a fact's clean and quarantined row counts do not sum to its input row count."""


class _ValidationResult(NamedTuple):
    """A fact's valid rows after repair, and its rejects with original values and a ``reason``."""

    kept: DataFrame
    set_aside: DataFrame


def cleanse(given: Tables, clean: Warehouse) -> dict[str, int]:
    """Populate the ``clean`` warehouse from ``given`` and return quarantined row counts per fact.

    Reject reasons are ``no_store``, ``no_day``, ``bad_count`` (null or negative visitors),
    ``double_posted``, ``no_head`` (a line or coupon without a valid header) and ``repeated``.
    """

    def write_concurrently(
        checked: dict[TableSpec, _ValidationResult],
    ) -> dict[str, int]:
        tasks = {
            f.name: partial(_write_validated, result, f, given, clean)
            for f, result in checked.items()
        }
        return run_concurrently(clean.spark, tasks)

    rejected_counts = write_concurrently(
        {HEADS: _validate_headers(given), TRAFFIC: _validate_readings(given)}
    )
    lines = _validate_lines(given, clean.heads)
    coupons = _validate_coupons(given, clean.heads)
    rejected_counts |= write_concurrently({LINES: lines, COUPONS: coupons})
    load_history(clean, given, DIMENSIONS)
    rebuild_all(clean.mart, clean)
    return rejected_counts


def get_quarantine_table(clean: Warehouse, fact: TableSpec) -> StoredTable:
    """Return the table that stores a fact's rejected rows with their original values."""
    return clean.table(
        fact.named(f"{fact.name}_quarantine").with_columns(reason=STRING)
    )


def _validate_headers(given: Tables) -> _ValidationResult:
    duplicates = spool(
        find_duplicate_receipts(given).select("bill_id", lit(True).alias("doubled"))
    )
    headers = _repair_store_and_day(given, HEADS, "sold_at").join(
        duplicates, "bill_id", "left"
    )
    return _split_valid_and_rejected(
        _with_reject_reason(headers, col("doubled"), "double_posted")
    )


def _validate_readings(given: Tables) -> _ValidationResult:
    has_invalid_count = isnull("visitors") | (col("visitors") < 0)
    readings = _with_reject_reason(
        _repair_store_and_day(given, TRAFFIC, "read_at"), has_invalid_count, "bad_count"
    )
    return _split_valid_and_rejected(spool(_mark_repeats(readings)))


def _validate_lines(given: Tables, heads: DataFrame) -> _ValidationResult:
    """Align each line's date with its header and reject lines that have no header.

    Nearly all lines already match, so they are joined only to the mismatched receipts. As long as
    those are few enough to broadcast, the largest table is written without a shuffle.
    """
    lines = given.lines.filter(all_not_null("bill_id"))
    header_days = heads.select("bill_id", col("calday").alias("head_day"))
    receipt_days = (
        lines.select(RECEIPT_KEY).distinct().join(header_days, "bill_id", "left")
    )
    day_matches = (col("calday") == col("head_day")).eqNullSafe(True)
    mismatched_receipts = spool(
        receipt_days.filter(~day_matches).select("bill_id", "head_day").distinct()
    )
    orphan_ids = spool(mismatched_receipts.filter(isnull("head_day")).select("bill_id"))

    valid_lines = lines.join(orphan_ids, "bill_id", "left_anti").join(
        mismatched_receipts, "bill_id", "left"
    )
    null_key_lines = given.lines.filter(isnull("bill_id"))
    orphan_lines = union_all(
        lines.join(orphan_ids, "bill_id", "left_semi"), null_key_lines
    )
    return _ValidationResult(
        valid_lines.withColumn("calday", coalesce("head_day", "calday")),
        orphan_lines.withColumn("reason", lit("no_head")),
    )


def _validate_coupons(given: Tables, heads: DataFrame) -> _ValidationResult:
    header_cols = ["store_code", "calday"]
    base_df = given.coupons.withColumn("given", struct(*header_cols)).drop(*header_cols)
    joined_df = base_df.join(heads.select("bill_id", *header_cols), "bill_id", "left")
    coupons = joined_df.withColumn("reason", when(isnull("calday"), "no_head"))
    return _split_valid_and_rejected(spool(_mark_repeats(coupons)))


def _repair_store_and_day(given: Tables, fact: TableSpec, time: str) -> DataFrame:
    """Normalize unknown store codes and derive missing dates from the ``time`` column."""
    repair_exprs = {
        "store_code": coalesce("listed", nullif(normalize_code("store_code"), lit(""))),
        fact.day_column: coalesce(fact.day_column, day_of(time)),
    }
    known_stores = given.stores.select("store_code", col("store_code").alias("listed"))
    df = given.read(fact).withColumn("given", struct(*repair_exprs))
    repaired_df = (
        df.join(known_stores, "store_code", "left")
        .withColumns(repair_exprs)
        .drop("listed")
    )
    reason = when(isnull("store_code"), "no_store").when(
        isnull(fact.day_column), "no_day"
    )
    return repaired_df.withColumn("reason", reason)


def _mark_repeats(df: DataFrame) -> DataFrame:
    dedup_window = Window.partitionBy(df.drop("given").columns).orderBy("given")
    return _with_reject_reason(df, row_number().over(dedup_window) > 1, "repeated")


def _with_reject_reason(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    return df.withColumn("reason", coalesce("reason", when(condition, reason)))


def _split_valid_and_rejected(df: DataFrame) -> _ValidationResult:
    """Split valid from rejected rows. ``given`` holds original values of repaired columns only."""
    original_values = {
        name: col("given")[name] for name in df.schema["given"].dataType.names
    }
    rejected_df = df.filter(all_not_null("reason"))
    return _ValidationResult(
        df.filter(isnull("reason")), rejected_df.withColumns(original_values)
    )


def _write_validated(
    checked: _ValidationResult, fact: TableSpec, given: Tables, clean: Warehouse
) -> int:
    table = clean.table(fact)
    quarantine = get_quarantine_table(clean, fact)
    table.create().replace_all(checked.kept)
    quarantine.create().replace_all(checked.set_aside)
    valid_count = table.read().count()
    rejected_count = quarantine.read().count()
    if valid_count + rejected_count != (expected := given.read(fact).count()):
        raise RowCountMismatchError(
            f"{fact.name}: {valid_count} clean and {rejected_count} set aside of {expected}"
        )
    return rejected_count
