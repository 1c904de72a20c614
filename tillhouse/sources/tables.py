"""Storage-independent access to the seven warehouse tables as DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.functions import null_safe_isin
from tillhouse.functions.dates import DayLike, first_of_month, in_date_range
from tillhouse.schemas import TableSpec

MONTH = "part_month"


class SchemaMismatch(ValueError):
    """A column required by the target table is missing or has an incompatible type."""


class Tables:
    """Loads each table lazily, so a job accesses only the tables it uses."""

    def __init__(self, read: Callable[[TableSpec], DataFrame]):
        self.read = read

    @property
    def heads(self) -> DataFrame:
        return self.read(schemas.HEADS)

    @property
    def lines(self) -> DataFrame:
        return self.read(schemas.LINES)

    @property
    def coupons(self) -> DataFrame:
        return self.read(schemas.COUPONS)

    @property
    def traffic(self) -> DataFrame:
        return self.read(schemas.TRAFFIC)

    @property
    def stores(self) -> DataFrame:
        return self.read(schemas.STORES)

    @property
    def promo_types(self) -> DataFrame:
        return self.read(schemas.PROMO_TYPES)

    @property
    def promos(self) -> DataFrame:
        return self.read(schemas.PROMOS)

    def replacing(self, table: TableSpec, df: DataFrame) -> Tables:
        return Tables(lambda spec: df if spec == table else self.read(spec))

    def with_facts(self, read_fact: Callable[[TableSpec], DataFrame]) -> Tables:
        """Return the same dimension tables, with fact tables loaded by ``read_fact``."""
        return Tables(
            lambda spec: read_fact(spec) if spec.day_column else self.read(spec)
        )

    def between(self, start_date: DayLike | None, end_date: DayLike | None) -> Tables:
        """Filter every fact table to an inclusive date range. Both bounds are optional."""
        return self.with_facts(
            lambda fact: self.read(fact).filter(
                in_date_range(fact.day_column, start_date, end_date)
            )
        )

    def on_days(self, days: Collection[date]) -> Tables:
        return self.with_facts(
            lambda fact: self.read(fact).filter(null_safe_isin(fact.day_column, days))
        )

    def external(self) -> Tables:
        """Read the fact tables from their ``<table>_ext`` sources."""
        return Tables(lambda spec: self.read(spec.external))


class _ParquetTables(Tables):
    """Parquet tables in one folder. Date filters prune fact tables that are partitioned by month."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(self._read)
        self.spark = spark
        self.folder = folder

    def between(self, start_date: DayLike | None, end_date: DayLike | None) -> Tables:
        month_filter = in_date_range(
            MONTH,
            *[None if d is None else first_of_month(d) for d in (start_date, end_date)],
        )
        return self.with_facts(lambda fact: self._read(fact, month_filter)).between(
            start_date, end_date
        )

    def on_days(self, days: Collection[date]) -> Tables:
        month_filter = null_safe_isin(MONTH, set(map(first_of_month, days)))
        return self.with_facts(lambda fact: self._read(fact, month_filter)).on_days(
            days
        )

    def _read(self, spec: TableSpec, month_filter: Column | None = None) -> DataFrame:
        df = self.spark.read.schema(spec.schema).parquet(spec.path_in(self.folder))
        if month_filter is not None and MONTH in df.columns:
            df = df.filter(month_filter)
        return df.selectExpr(spec.columns)


def read_folder(spark: SparkSession, folder: str) -> Tables:
    """Read tables stored as ``<folder>/<table>.parquet``, from plain extracts or a warehouse."""
    return _ParquetTables(spark, folder)


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project ``df`` onto the schema of ``spec``, applying the casts that a SQL insert allows."""
    input_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in spec.columns if name not in input_columns]
    if missing_columns:
        raise SchemaMismatch(
            f"rows for {spec.name} lack the columns {', '.join(missing_columns)}"
        )
    try:
        return df.to(spec.schema)
    except AnalysisException as error:
        raise SchemaMismatch(
            f"rows do not fit {spec.name}: {error.getMessage()}"
        ) from error


def empty_dataframe(spark: SparkSession, spec: TableSpec) -> DataFrame:
    null_exprs = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in spec.schema
    ]
    return spark.range(0).selectExpr(*null_exprs)
