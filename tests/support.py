"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, spark_partition_id, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tillhouse import schemas
from tillhouse.schemas import TableSpec
from tillhouse.sources.tables import Tables

INPUT_SPECS = {
    spec.name: spec
    for spec in (
        *schemas.FACTS,
        *schemas.DIMENSIONS,
        *[fact.external for fact in (schemas.HEADS, schemas.LINES, schemas.TRAFFIC)],
        schemas.COUPON_FILES,
        schemas.DIMENSION_FILES,
    )
}
INJECTED_ERROR_MESSAGE = "the source broke off"


def make_arrow_table(spec: TableSpec, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table for ``spec``. Values may be strings; trailing nulls may be omitted."""
    rows, schema = list(rows), to_arrow_schema(spec.schema)

    def build_column(index: int) -> pa.Array:
        values = [row[index] if index < len(row) else None for row in rows]
        return pa.array(
            [None if value is None else str(value) for value in values], pa.string()
        )

    return pa.table(
        [build_column(index).cast(f.type) for index, f in enumerate(schema)],
        schema=schema,
    )


def make_df(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def make_typed_df(
    spark: SparkSession, rows: Iterable[Sequence], **types: DataType
) -> DataFrame:
    return make_df(spark, TableSpec("rows", schemas.columns(**types)), rows)


def make_tables(spark: SparkSession, **rows_by_table: Iterable[Sequence]) -> Tables:
    """Build ``Tables`` from rows keyed by table name. Unspecified tables are empty."""
    return Tables(lambda spec: make_df(spark, spec, rows_by_table.get(spec.name, [])))


def write_folder(folder: Path, rows_by_table: Mapping[str, Iterable[Sequence]]) -> str:
    folder.mkdir(exist_ok=True)
    for name, spec in INPUT_SPECS.items():
        pq.write_table(
            make_arrow_table(spec, rows_by_table.get(name, [])), spec.path_in(folder)
        )
    return str(folder)


def list_files(folder: str | Path) -> set[str]:
    """Return the relative paths of the Parquet part files under ``folder``.

    Spark generates new file names on each write, so equal sets mean nothing was rewritten.
    """
    return {
        str(file.relative_to(folder)) for file in Path(folder).rglob("part-*.parquet")
    }


def make_file_lines(file_name: str, *lines: str | None) -> list[tuple]:
    return [
        (file_name, line_no, text)
        for line_no, text in enumerate(("header", *lines), start=1)
    ]


def inject_failure(df: DataFrame, column: str) -> DataFrame:
    """Return a copy of ``df`` whose tasks fail when ``column`` is evaluated."""
    failing_col = when(
        spark_partition_id() >= 0, raise_error(INJECTED_ERROR_MESSAGE)
    ).otherwise(col(column))
    return df.repartition(2).withColumn(column, failing_col)


def format_rows(df: DataFrame, *columns: str) -> list[str]:
    """Return the rows as sorted strings such as ``"S001 12.50 None"``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(" ".join(map(str, row)) for row in selected_df.collect())


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def index_by_key(table: DataFrame | pa.Table, *key_columns: str) -> dict[tuple, dict]:
    records = to_records(table)
    by_key = {tuple(row[name] for name in key_columns): row for row in records}
    assert len(by_key) == len(records), f"{key_columns} is not unique"
    return by_key


def merge_by_key(
    actual: DataFrame, expected: pa.Table, *key_columns: str
) -> list[dict]:
    """Join two tables on ``key_columns``, asserting they have the same non-empty set of keys."""
    actual_by_key = index_by_key(actual, *key_columns)
    expected_by_key = index_by_key(expected, *key_columns)
    assert actual_by_key and actual_by_key.keys() == expected_by_key.keys()
    return [{**expected_by_key[key], **row} for key, row in actual_by_key.items()]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name, spec in INPUT_SPECS.items():
            connection.sql(f"CREATE VIEW {name} AS FROM '{spec.path_in(folder)}'")
        return pa.table(connection.sql(sql).arrow())


def assert_same_table(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a small tolerance."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual_table.num_rows == expected_table.num_rows


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-11)
    return ours == theirs
