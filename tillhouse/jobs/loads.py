"""Warehouse loads: monthly partition overwrites for facts and full refreshes for dimensions."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from tillhouse.functions import all_not_null
from tillhouse.functions.dates import DayLike, in_month_of
from tillhouse.jobs.warehouse import ALL_TABLES, Warehouse
from tillhouse.schemas import (
    COUPON_FILES,
    COUPONS,
    DIMENSION_FILES,
    DIMENSIONS,
    FACTS,
    TableSpec,
)
from tillhouse.scratch import checkpoint, spool
from tillhouse.session import run_concurrently
from tillhouse.sources.database import Database
from tillhouse.sources.delimited import (
    get_valid_records,
    parse_lines,
    read_lines,
    get_rejected_lines,
)
from tillhouse.sources.stored import MonthlyTable, StoredTable
from tillhouse.sources.tables import Tables, conform_to_schema, read_folder

log = logging.getLogger(__name__)


class Source(Protocol):
    """A source system that exposes tables under their warehouse names."""

    def extract(
        self, spark: SparkSession, spec: TableSpec, run_date: DayLike
    ) -> DataFrame:
        """Extract a full dimension, or at least the run date's month of a fact table."""


class Sources:
    """Load inputs: receipts and foot traffic as tables, coupons and dimensions as text lines."""

    def __init__(self, feeds: Tables):
        self.feeds = feeds
        self._parsed_coupons: DataFrame | None = None
        self._parsing = Lock()

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Sources:
        """Create sources from existing Parquet extracts."""
        return cls(read_folder(spark, folder))

    @classmethod
    def from_systems(
        cls,
        spark: SparkSession,
        database: Database,
        coupon_folder: str,
        dimension_folder: str,
        run_date: DayLike,
    ) -> Sources:
        """Create sources from the POS database (run month only) and two delimited-file folders."""
        folders = {COUPON_FILES: coupon_folder, DIMENSION_FILES: dimension_folder}
        source_tables = {fact.external: fact.name for fact in FACTS}

        def read(feed: TableSpec) -> DataFrame:
            if feed in folders:
                return read_lines(spark, folders[feed])
            return database.read_month(spark, source_tables[feed], feed, run_date)

        return cls(Tables(read))

    @property
    def coupon_lines(self) -> DataFrame:
        return self.feeds.read(COUPON_FILES)

    @property
    def dimension_lines(self) -> DataFrame:
        return self.feeds.read(DIMENSION_FILES)

    @property
    def parsed_coupons(self) -> DataFrame:
        """Coupons parsed once for both the table and the quarantine. Only rejects keep raw text."""
        with self._parsing:
            if self._parsed_coupons is None:
                parsed_df = parse_lines(self.coupon_lines, COUPONS)
                rejected_text = when(all_not_null("reason"), col("line_text"))
                self._parsed_coupons = spool(
                    parsed_df.withColumn("line_text", rejected_text)
                )
        return self._parsed_coupons

    def expose(self, fact: TableSpec) -> DataFrame:
        """Return a fact's source conformed to its schema and register temp view ``<table>_ext``."""
        is_file_source = fact == COUPONS
        df = (
            get_valid_records(self.parsed_coupons)
            if is_file_source
            else self.feeds.read(fact.external)
        )
        source_df = conform_to_schema(df, fact)
        source_df.createOrReplaceTempView(fact.external.name)
        return source_df


@dataclass(frozen=True)
class LoadReport:
    """Per-fact row counts for the loaded month, the rejected line count and the rejected files."""

    month_rows: dict[str, int]
    bad_coupon_lines: int
    refused_files: dict[str, str]


def load_history(
    warehouse: Warehouse, history: Tables, specs: Sequence[TableSpec] = ALL_TABLES
) -> None:
    """Run the initial load: create the tables and copy every row unchanged."""

    def copy(spec: TableSpec) -> None:
        warehouse.table(spec).create().replace_all(history.read(spec))

    run_concurrently(
        warehouse.spark, {spec.name: partial(copy, spec) for spec in specs}
    )


def reload_month(
    table: MonthlyTable,
    source_df: DataFrame,
    date_column: str,
    day: DayLike,
    read_back: bool = True,
) -> int | None:
    """Overwrite the month partition containing ``day``, even if the source has no rows for it.

    Returns the row count read back from the partition, or ``None`` if ``read_back`` is false.
    """
    spec = table.spec
    partitions = [table.partition_of_day(day)]
    if date_column != spec.day_column:
        raise ValueError(
            f"{spec.name} is stored by {spec.day_column}, not {date_column}"
        )
    table.replace_partitions(
        conform_to_schema(source_df, spec).filter(in_month_of(date_column, day)),
        partitions,
    )
    return table.read_partitions(partitions).count() if read_back else None


def extract_month(
    database: Database, source_table: str, table: MonthlyTable, run_date: DayLike
) -> int:
    """Reload the run date's month of one fact table directly from a database table."""
    source_df = database.read_month(table.spark, source_table, table.spec, run_date)
    return reload_month(table, source_df, table.spec.day_column, run_date)


def reload_facts(
    warehouse: Warehouse, external: Tables, run_date: DayLike, read_back: bool = True
) -> dict[str, int | None]:
    """Overwrite the run date's month in all four fact tables, each by its own date column."""

    def reload(fact: TableSpec) -> int | None:
        table = warehouse.monthly(fact)
        source_df = external.read(fact)
        return reload_month(table, source_df, fact.day_column, run_date, read_back)

    return run_concurrently(
        warehouse.spark, {fact.name: partial(reload, fact) for fact in FACTS}
    )


def set_bad_lines_aside(warehouse: Warehouse, sources: Sources) -> int:
    warehouse.quarantine.replace_all(get_rejected_lines(sources.parsed_coupons))
    return warehouse.quarantine.read().count()


def reload_dimensions(
    warehouse: Warehouse, lines: DataFrame, specs: Sequence[TableSpec] = DIMENSIONS
) -> dict[str, str]:
    """Overwrite each dimension with the contents of its ``<table>.csv`` file.

    Returns the reason for each rejected file, keyed by table name. Those tables are left unchanged.
    """

    def reload(spec: TableSpec) -> str | None:
        # Read once so that validation and the write see the same rows.
        file_lines = lines.filter(col("file_name") == f"{spec.name}.csv")
        parsed_df = checkpoint(parse_lines(file_lines, spec))
        if reason := _get_rejection_reason(parsed_df, spec):
            log.warning("refused %s.csv: %s", spec.name, reason)
            warehouse.table(spec).create()
        else:
            warehouse.table(spec).replace_all(get_valid_records(parsed_df))
        return reason

    reasons = run_concurrently(
        warehouse.spark, {spec.name: partial(reload, spec) for spec in specs}
    )
    return {name: reason for name, reason in reasons.items() if reason}


def reload_tables(
    warehouse: Warehouse, sources: Sources, run_date: DayLike
) -> LoadReport:
    """Run the nightly load. Dimensions are reloaded only after every fact table has loaded."""
    results = run_concurrently(
        warehouse.spark,
        {
            "facts": partial(reload_facts, warehouse, Tables(sources.expose), run_date),
            "bad_lines": partial(set_bad_lines_aside, warehouse, sources),
        },
    )
    rejected_files = reload_dimensions(warehouse, sources.dimension_lines)
    return LoadReport(results["facts"], results["bad_lines"], rejected_files)


def load_tables(
    warehouse: Warehouse, table_sources: Mapping[str, Source], run_date: DayLike
) -> None:
    """Reload only the tables in ``table_sources``, each from its own source.

    Facts have the run date's month overwritten, then dimensions are fully refreshed. An unknown
    table name, or a null or duplicate dimension key, raises ``ValueError`` before any write.
    """
    if unknown := sorted(set(table_sources) - {spec.name for spec in ALL_TABLES}):
        raise ValueError(f"the warehouse has no table {', '.join(unknown)}")

    def extract(spec: TableSpec) -> DataFrame:
        return table_sources[spec.name].extract(warehouse.spark, spec, run_date)

    def reload(fact: TableSpec) -> None:
        reload_month(warehouse.monthly(fact), extract(fact), fact.day_column, run_date)

    dimensions = {
        spec: checkpoint(extract(spec))
        for spec in DIMENSIONS
        if spec.name in table_sources
    }
    for spec, df in dimensions.items():
        if df.agg(count("*") > count_distinct(*spec.key)).first()[0]:
            raise ValueError(f"the source of {spec.name} has missing or repeated keys")
    run_concurrently(
        warehouse.spark,
        {f.name: partial(reload, f) for f in FACTS if f.name in table_sources},
    )
    for spec, df in dimensions.items():
        warehouse.table(spec).replace_all(df)


def ingest_coupon_files(
    lines: DataFrame, target: StoredTable, quarantine: StoredTable
) -> None:
    """Write valid lines as typed records with file name and line number; quarantine the rest."""
    parsed_df = parse_lines(lines, COUPONS)
    tasks = {
        "good": partial(target.replace_all, get_valid_records(parsed_df)),
        "bad": partial(quarantine.replace_all, get_rejected_lines(parsed_df)),
    }
    run_concurrently(lines.sparkSession, tasks)


def _get_rejection_reason(parsed_df: DataFrame, spec: TableSpec) -> str | None:
    """Return the reason a dimension file fails validation, or ``None`` if it is valid."""
    parse_error = when(all_not_null("reason"), struct("line_no", "reason"))
    key_stats = parsed_df.groupBy(*spec.key).agg(
        count("*").alias("lines"), F.min(parse_error).alias("fault")
    )
    summary = key_stats.agg(
        count("*").alias("keys"),
        count_if(col("lines") > 1).alias("repeated"),
        F.min("fault").alias("fault"),
    ).first()
    if summary["keys"] == 0:
        return "no data lines"
    if summary["fault"]:
        return f"line {summary['fault'].line_no}: {summary['fault'].reason}"
    if summary["repeated"]:
        return f"{summary['repeated']} key(s) listed more than once"
    return None
