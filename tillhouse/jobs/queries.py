"""Queries that run the warehouse jobs in isolation.

Each builds a scratch warehouse from a folder of Parquet tables, runs one job on it, and returns
the resulting table contents. The input folder is never modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, count, lit

from tillhouse.defaults import (
    FIRST_REPORTED_DAY,
    LAST_CLOSED_DAY,
    LAST_LOADED_DAY,
    LAST_REPORTED_DAY,
    RUN_DATE,
    SOURCE_RETENTION_START,
)
from tillhouse.functions import null_safe_isin
from tillhouse.functions.dates import DayLike
from tillhouse.jobs import cleansing, loads, mart_loads, merges, nightly, restatement
from tillhouse.jobs.loads import Sources
from tillhouse.jobs.warehouse import ALL_TABLES, Warehouse, create_scratch_warehouse
from tillhouse.operators.joins import union_all
from tillhouse.plans.net_sales import NET_SALES, net_sales
from tillhouse.schemas import (
    COUPON_RECORDS,
    COUPONS,
    DIMENSIONS,
    FACTS,
    HEADS,
    LINES,
    STORES,
    TRAFFIC,
    TableSpec,
)
from tillhouse.scratch import create_scratch_folder
from tillhouse.session import run_concurrently
from tillhouse.sources.slots import VersionedTable
from tillhouse.sources.tables import Tables, read_folder


def warehouse_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Create the seven tables, load the full history and return their summary."""
    return _create_loaded_warehouse(spark, folder).summary()


def table_create(spark: SparkSession, folder: str) -> DataFrame:
    """Create missing tables, preserving existing receipts, and return column and row counts."""
    warehouse = _create_loaded_warehouse(spark, folder, [HEADS]).create()

    def describe_table(spec: TableSpec) -> DataFrame:
        df = warehouse.read(spec)
        return df.agg(
            lit(spec.name).alias("table_name"),
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
        )

    return union_all(*map(describe_table, ALL_TABLES))


def source_external_view(
    spark: SparkSession, folder: str, fact: TableSpec = COUPONS
) -> DataFrame:
    """Register a fact table's source as the view ``<table>_ext`` and query it with SQL."""
    Sources.from_folder(spark, folder).expose(fact)
    return spark.sql(f"SELECT * FROM {fact.external.name}")


def load_month_partition(
    spark: SparkSession, folder: str, fact: TableSpec = LINES, start: DayLike = RUN_DATE
) -> DataFrame:
    """Return a fact table (receipt lines by default) after reloading one monthly partition."""
    table = _create_loaded_warehouse(spark, folder, [fact]).monthly(fact)
    source_df = Sources.from_folder(spark, folder).expose(fact)
    loads.reload_month(table, source_df, fact.day_column, start)
    return table.read()


def load_traffic_month(
    spark: SparkSession, folder: str, start: DayLike = RUN_DATE
) -> DataFrame:
    """Return the traffic table after a monthly reload. It has its own date column and no key."""
    return load_month_partition(spark, folder, TRAFFIC, start)


def load_full(spark: SparkSession, folder: str, fact: TableSpec = HEADS) -> DataFrame:
    """Return a table after a full overwrite, which drops months missing from the source."""
    table = _create_loaded_warehouse(spark, folder, [fact]).table(fact)
    table.replace_all(Sources.from_folder(spark, folder).expose(fact))
    return table.read()


def load_facts(
    spark: SparkSession, folder: str, run_date: DayLike = RUN_DATE
) -> DataFrame:
    """Reload the run date's month in all four fact tables and return their summary."""
    warehouse = _create_loaded_warehouse(spark, folder, FACTS)
    loads.reload_facts(
        warehouse, Tables(Sources.from_folder(spark, folder).expose), run_date
    )
    return warehouse.summary(FACTS)


def load_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the three dimensions and return each row, flagging whether its file was accepted."""
    warehouse = _create_loaded_warehouse(spark, folder, DIMENSIONS)
    rejected = loads.reload_dimensions(
        warehouse, Sources.from_folder(spark, folder).dimension_lines
    )

    def read_with_status(spec: TableSpec) -> DataFrame:
        return warehouse.read(spec).select(
            lit(spec.name).alias("table_name"),
            concat_ws("/", *spec.key).alias("row_key"),
            lit(spec.name not in rejected).alias("replaced"),
            "*",
        )

    return union_all(*map(read_with_status, DIMENSIONS))


def nightly_table_load(
    spark: SparkSession, folder: str, run_date: DayLike = RUN_DATE
) -> DataFrame:
    """Run the nightly load and return the summary of all seven tables."""
    warehouse = _create_loaded_warehouse(spark, folder)
    loads.reload_tables(warehouse, Sources.from_folder(spark, folder), run_date)
    return warehouse.summary()


def load_into_empty(
    spark: SparkSession, folder: str, run_date: DayLike = RUN_DATE
) -> DataFrame:
    """Run the nightly load on an empty warehouse and return its summary."""
    warehouse = create_scratch_warehouse(spark).create()
    loads.reload_tables(warehouse, Sources.from_folder(spark, folder), run_date)
    return warehouse.summary()


def load_coupon_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid coupon file lines as a typed table and quarantine the invalid ones."""
    warehouse = create_scratch_warehouse(spark)
    records_table = warehouse.table(COUPON_RECORDS)
    lines_df = Sources.from_folder(spark, folder).coupon_lines
    loads.ingest_coupon_files(lines_df, records_table, warehouse.quarantine)
    return records_table.read()


def coupon_file_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined coupon file lines with their rejection reasons."""
    warehouse = create_scratch_warehouse(spark)
    loads.set_bad_lines_aside(warehouse, Sources.from_folder(spark, folder))
    return warehouse.quarantine.read()


def mart_load_day(
    spark: SparkSession,
    folder: str,
    day: DayLike = LAST_LOADED_DAY,
    run_date: DayLike = RUN_DATE,
) -> DataFrame:
    """Run the nightly load, rebuild one day of the mart and return the mart."""
    warehouse = _create_warehouse_with_mart(spark, folder)
    loads.reload_tables(warehouse, Sources.from_folder(spark, folder), run_date)
    mart_loads.rebuild_day(warehouse.mart, warehouse, day)
    return warehouse.mart.read()


def mart_backfill(
    spark: SparkSession,
    folder: str,
    start_date: DayLike = FIRST_REPORTED_DAY,
    end_date: DayLike = LAST_REPORTED_DAY,
    num_runs: int = 2,
) -> DataFrame:
    """Return the mart after repeated backfills of one date range, which are idempotent."""
    mart = create_scratch_warehouse(spark).mart.create()
    for _ in range(num_runs):
        mart_loads.backfill(mart, read_folder(spark, folder), start_date, end_date)
    return mart.read()


def mart_combine_days(
    spark: SparkSession, folder: str, day: DayLike = RUN_DATE
) -> DataFrame:
    """Return the mart with one extra day built directly from the sources, skipping the load."""
    tables = read_folder(spark, folder)
    mart = create_scratch_warehouse(spark).mart
    mart_loads.rebuild_all(mart, tables)
    mart_loads.rebuild_day(
        mart, tables.with_facts(Sources.from_folder(spark, folder).expose), day
    )
    return mart.read()


def mart_scan(
    spark: SparkSession,
    folder: str,
    start_date: DayLike | None = FIRST_REPORTED_DAY,
    end_date: DayLike | None = None,
) -> DataFrame:
    """Read a date range from the stored mart, pruning the monthly partitions outside it."""
    mart = create_scratch_warehouse(spark).mart
    mart_loads.rebuild_all(mart, read_folder(spark, folder))
    return mart.read_between(start_date, end_date)


def mart_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the full mart over an older, partial version and return the serving table."""
    mart = create_scratch_warehouse(spark).mart
    serving = _create_serving_table(spark)
    mart_loads.rebuild_all(mart, read_folder(spark, folder))
    serving.replace_all(mart.read_between(FIRST_REPORTED_DAY, LAST_REPORTED_DAY))
    mart_loads.publish(mart, serving)
    return serving.read()


def nightly_run(
    spark: SparkSession, folder: str, run_date: DayLike = RUN_DATE
) -> DataFrame:
    """Run the nightly pipeline (load, daily build, publish) and return the monthly store report."""
    warehouse = _create_warehouse_with_mart(spark, folder)
    sources = Sources.from_folder(spark, folder)
    return nightly.run_nightly_pipeline(
        warehouse, sources, _create_serving_table(spark), run_date
    )


def mart_refresh_changed_days(
    spark: SparkSession, folder: str, run_date: DayLike = RUN_DATE
) -> DataFrame:
    """Reload the fact tables and return the refreshed mart, flagging the rebuilt days."""
    warehouse = _create_warehouse_with_mart(spark, folder)
    days = nightly.refresh_changed_days(
        warehouse, Sources.from_folder(spark, folder), run_date
    )
    return warehouse.mart.read().withColumn("rebuilt", null_safe_isin("calday", days))


def closed_month_catch_up(
    spark: SparkSession,
    folder: str,
    start_date: DayLike = SOURCE_RETENTION_START,
    end_date: DayLike = LAST_CLOSED_DAY,
) -> DataFrame:
    """Reload the closed days still within source retention and return the mart."""
    warehouse = _create_warehouse_with_mart(spark, folder)
    nightly.catch_up(
        warehouse, Sources.from_folder(spark, folder), start_date, end_date
    )
    return warehouse.mart.read()


def warehouse_cleanse(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mart built from cleansed facts, with duplicate and invalid rows removed."""
    clean_warehouse = create_scratch_warehouse(spark)
    cleansing.cleanse(read_folder(spark, folder), clean_warehouse)
    return clean_warehouse.mart.read()


def mart_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the historical mart values changed by a dimension reload."""
    warehouse = _create_warehouse_with_mart(spark, folder)
    restatement.restate_mart(
        warehouse, Sources.from_folder(spark, folder).dimension_lines
    )
    return warehouse.read(restatement.RESTATEMENTS)


def receipts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the source receipts by key and return every stored receipt with its outcome."""
    table = _create_loaded_warehouse(spark, folder, [HEADS]).monthly(HEADS)
    changes_df = merges.upsert(table, read_folder(spark, folder).external().heads)
    return table.read().join(changes_df, "bill_id", "left").fillna({"outcome": "kept"})


def store_name_history(
    spark: SparkSession, folder: str, run_date: DayLike = RUN_DATE
) -> DataFrame:
    """Return the SCD Type 2 history of store names after one reload of the store dimension."""
    warehouse = _create_loaded_warehouse(spark, folder, [STORES])
    history = warehouse.table(merges.STORE_NAME_HISTORY)
    merges.merge_store_names(history, warehouse.stores, effective=None)
    loads.reload_dimensions(
        warehouse, Sources.from_folder(spark, folder).dimension_lines, [STORES]
    )
    merges.merge_store_names(history, warehouse.stores, run_date)
    return history.read()


def net_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sale line with its store, coupon discount and net amount, stored by month."""
    table = create_scratch_warehouse(spark).table(NET_SALES).create()
    table.replace_all(net_sales(read_folder(spark, folder)))
    return table.read()


def _create_serving_table(spark: SparkSession) -> VersionedTable:
    return mart_loads.get_serving_table(spark, create_scratch_folder(spark, "serving"))


def _create_loaded_warehouse(
    spark: SparkSession, folder: str, specs: Sequence[TableSpec] = ALL_TABLES
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    loads.load_history(warehouse, read_folder(spark, folder), specs)
    return warehouse


def _create_warehouse_with_mart(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    history = read_folder(spark, folder)
    run_concurrently(
        spark,
        {
            "tables": partial(loads.load_history, warehouse, history),
            "mart": partial(mart_loads.rebuild_all, warehouse.mart, history),
        },
    )
    return warehouse
