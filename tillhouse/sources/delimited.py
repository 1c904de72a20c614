"""Readers and validation for semicolon-delimited files.

A field either contains no quotes or semicolons, or is fully double-quoted with inner quotes doubled.
Whitespace is not trimmed, empty fields are null, dates are DD.MM.YYYY and line 1 is a header.

Use :func:`read_csv` for trusted files; it fails on the first malformed value. Use
:func:`parse_lines` for untrusted files. Spark's CSV reader silently repairs stray quotes and cannot
report line numbers or rejection reasons, so lines are validated with regexes built from the schema.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, LongType, StringType

from tillhouse.functions import all_not_null
from tillhouse.functions.dates import DayLike
from tillhouse.operators.running import running_sums
from tillhouse.schemas import QUARANTINE, TableSpec

CSV_DIALECT = {
    "sep": ";",
    "header": "true",
    "escape": '"',
    "dateFormat": "dd.MM.yyyy",
    "timestampNTZFormat": "dd.MM.yyyy HH:mm:ss[.SSSSSS]",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_ANY_FIELD = r'"(?:[^"]++|"")*+"|[^";]*+'
_NOT_EMPTY = r'(?!(?:"")?(?:;|\z))'

# Match valid calendar dates from 1900 onward, allowing 29 February only in leap years.
_CENTURY = r"(?:19|[2-9]\d)"
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
_DAY_AND_MONTH = (
    r"(?:0[1-9]|1\d|2[0-8])\.(?:0[1-9]|1[0-2])"
    r"|(?:29|30)\.(?:0[13-9]|1[0-2])"
    r"|31\.(?:0[13578]|1[02])"
)
_LEAP_YEAR = rf"(?={_CENTURY})(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"
_DATE = rf"(?:{_DAY_AND_MONTH})\.{_CENTURY}\d\d|29\.02\.{_LEAP_YEAR}"


def read_csv(
    spark: SparkSession, path: str, spec: TableSpec, **dialect: str
) -> DataFrame:
    """Read delimited files with the schema of ``spec``. ``dialect`` overrides CSV reader options."""
    options = {**CSV_DIALECT, "mode": "FAILFAST", "enforceSchema": "false", **dialect}
    return spark.read.schema(spec.schema).options(**options).csv(path)


@dataclass(frozen=True)
class TableExports:
    """A folder of trusted exports, with one ``<table>.csv`` file or subfolder per table.

    Quoted empty fields are read as empty strings to match the source table. Set ``multiLine`` in
    ``dialect`` if values contain line breaks; each file is then read by a single task.
    """

    folder: str
    dialect: Mapping[str, str] | None = None

    def extract(
        self, spark: SparkSession, spec: TableSpec, run_date: DayLike
    ) -> DataFrame:
        # Spark reads a quoted empty field as null unless nullValue is set to something else.
        dialect = {"nullValue": "\0", **(self.dialect or {})}
        return read_csv(spark, f"{self.folder}/{spec.name}.csv", spec, **dialect)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read text files as ``file_name, line_no, line_text``. A file may be split across tasks."""
    return number_lines(with_source_metadata(spark.read.text(folder)))


def with_source_metadata(raw_lines: DataFrame) -> DataFrame:
    """Add the source file name and split offset to each line from Spark's text reader."""
    return raw_lines.selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the lines from :func:`with_source_metadata`, which must still be in read order."""
    numbered = running_sums(
        lines.withColumn("position", monotonically_increasing_id()),
        ["file_name"],
        block=col("split_start"),
        order=["position"],
        line_no=lit(1),
    )
    return numbered.select("file_name", col("line_no").cast("int"), "line_text")


def parse_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse data lines into the typed columns of ``spec``, with a ``reason`` that is null if valid.

    The rejection reason is the first that applies of 'empty', 'quoting', 'field_count',
    'missing_id' (an empty key field), 'bad_number' and 'bad_date'.
    """
    text = col("line_text")

    def matches(patterns: Iterable[str]) -> Column:
        return text.rlike(
            r"\A" + ";".join(f"(?:{pattern})" for pattern in patterns) + r"\z"
        )

    def is_well_formed(*types: type[DataType]) -> Column:
        """Check that key fields are non-empty and fields of the given types have a valid format."""
        return matches(
            (_NOT_EMPTY if field.name in spec.key else "")
            + _field_pattern(
                field.dataType if isinstance(field.dataType, types) else StringType()
            )
            for field in spec.schema
        )

    reason = (
        when(text.isNull() | (text == ""), "empty")
        .when(is_well_formed(DataType), None)
        .when(~text.rlike(rf"\A(?:{_ANY_FIELD})(?:;(?:{_ANY_FIELD}))*+\z"), "quoting")
        .when(~matches([_ANY_FIELD] * len(spec.columns)), "field_count")
        .when(~is_well_formed(), "missing_id")
        .when(~is_well_formed(LongType, DecimalType), "bad_number")
        .otherwise("bad_date")
    )
    tokenized = lines.filter(col("line_no") != 1).withColumn(
        "fields", _split_fields(text)
    )
    typed_columns = [
        _cast_field(nullif(get("fields", index), lit("")), field.dataType).alias(
            field.name
        )
        for index, field in enumerate(spec.schema)
    ]
    return tokenized.select(
        "file_name", "line_no", "line_text", *typed_columns, reason.alias("reason")
    )


def get_valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNull()).drop("reason", "line_text")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(all_not_null("reason")).select(QUARANTINE.columns)


def _field_pattern(data_type: DataType) -> str:
    """Return the regex for a field of the given type, allowing empty and quoted values."""
    match data_type:
        case StringType():
            return f"(?:{_ANY_FIELD})"
        case LongType():
            value_pattern = r"\d{1,18}"
        case DecimalType(precision=precision, scale=scale):
            value_pattern = rf"\d{{1,{precision - scale}}}(?:\.\d{{1,{scale}}})?"
        case DateType():
            value_pattern = _DATE
        case _:
            raise TypeError(f"delimited lines cannot hold {data_type.simpleString()}")
    return f'(?:"(?:{value_pattern})?"|(?:{value_pattern})?)'


def _split_fields(text: Column) -> Column:
    """Split a line with valid quoting into an array of unquoted fields."""
    fields = regexp_extract_all(concat(text, lit(";")), lit(f"({_ANY_FIELD});"))
    return when(text.contains('"'), transform(fields, _unquote)).otherwise(
        split(text, ";")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _cast_field(field: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DateType):
        field = concat_ws(
            "-", field.substr(7, 4), field.substr(4, 2), field.substr(1, 2)
        )
    return field.try_cast(data_type)
