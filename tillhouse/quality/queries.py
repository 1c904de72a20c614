"""Data-quality queries over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import LAST_CLOSED_DAY, SOURCE_RETENTION_START
from tillhouse.functions.dates import DayLike
from tillhouse.operators.diff import diff_by_key
from tillhouse.plans.mart import read_stored_mart
from tillhouse.quality.audit import audit_facts, reconcile_mart
from tillhouse.quality.drift import receipt_delays, store_day_drift
from tillhouse.quality.duplicates import find_duplicate_receipts
from tillhouse.schemas import LINES
from tillhouse.sources.tables import read_folder


def fact_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values, broken references and duplicates in the four fact tables, by rule."""
    return audit_facts(read_folder(spark, folder))


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile daily mart totals with the loaded fact tables and break down the difference."""
    return reconcile_mart(read_folder(spark, folder), read_stored_mart(spark, folder))


def double_posted_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Return receipts that duplicate an earlier purchase and inflate turnover."""
    return find_duplicate_receipts(read_folder(spark, folder))


def arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-store delays and counts of receipts that missed the nightly or month-end load."""
    return receipt_delays(read_folder(spark, folder).heads)


def extract_diff(
    spark: SparkSession, folder: str, start_date: DayLike = SOURCE_RETENTION_START
) -> DataFrame:
    """Return receipt lines inserted, updated or deleted in the source since the load."""
    tables = read_folder(spark, folder).between(start_date, None)
    return diff_by_key(tables.lines, tables.external().lines, LINES.key)


def closed_month_drift(
    spark: SparkSession,
    folder: str,
    start_date: DayLike = SOURCE_RETENTION_START,
    end_date: DayLike = LAST_CLOSED_DAY,
) -> DataFrame:
    """Report drift from late rows and corrections in closed months, which the reload skips."""
    tables = read_folder(spark, folder).between(start_date, end_date)
    return store_day_drift(tables, tables.external())
