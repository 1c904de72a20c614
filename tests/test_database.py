"""Tests for the JDBC reader, using a Derby database embedded in the test JVM."""

import uuid

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_table, make_df, get_query_plan, format_rows
from tillhouse.jobs.loads import extract_month
from tillhouse.schemas import HEADS, STORES, TRAFFIC
from tillhouse.sources.database import Database
from tillhouse.sources.stored import MonthlyTable

MARCH_ROWS = [
    (2**62, "s001 ", "2021-03-01", "2021-03-14 02:30:00.000001", "2021-11-07 01:30:00"),
    (-5, "Юг", "2021-03-31", None, "2021-04-01 00:00:00"),
    *[(n, None, "2021-03-15", None, "2021-03-15 12:00:00") for n in range(10, 40)],
]
OTHER_MONTH_ROWS = [
    (n, "S001", day, None, "2021-03-15 12:00:00")
    for n, day in enumerate(["2021-02-28", "2021-04-01", None])
]


@pytest.fixture
def url():
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"


@pytest.mark.parametrize("connections", [1, 7])
def test_extract_month_is_lossless_regardless_of_connection_count(
    spark, tmp_path, url, connections
):
    make_df(spark, HEADS, MARCH_ROWS + OTHER_MONTH_ROWS).write.jdbc(url, "receipts")
    table = MonthlyTable(spark, str(tmp_path), HEADS)
    row_count = extract_month(
        Database(url, connections=connections), "receipts", table, "2021-03-22"
    )
    assert row_count == len(MARCH_ROWS)
    assert_same_table(table.read(), make_df(spark, HEADS, MARCH_ROWS))


def test_read_month_pushes_down_date_filter_and_reads_in_parallel(spark, url):
    make_df(spark, HEADS, MARCH_ROWS).write.jdbc(url, "receipts")
    database = Database(url, connections=3)
    plan = get_query_plan(database.read_month(spark, "receipts", HEADS, "2021-03-22"))
    assert "numPartitions=3" in plan
    assert (
        "*GreaterThanOrEqual(calday,2021-03-01), *LessThanOrEqual(calday,2021-03-31)"
        in plan
    )
    assert (
        format_rows(database.read_month(spark, "receipts", HEADS, "2020-01-01")) == []
    )


@pytest.mark.parametrize(
    ("spec", "rows"),
    [
        (
            TRAFFIC,
            [
                ("S001", 1, day)
                for day in ("2021-01-01", "2021-01-01", "2021-03-05", None)
            ],
        ),
        (STORES, [("S001", "Север"), ("S002", None)]),
    ],
    ids=["keyless fact", "dimension"],
)
def test_full_table_read_preserves_duplicates_and_null_dates(spark, url, spec, rows):
    make_df(spark, spec, rows).write.jdbc(url, spec.name)
    assert_same_table(
        Database(url).read(spark, spec.name, spec), make_df(spark, spec, rows)
    )


def test_outlier_id_does_not_skew_jdbc_partitions(spark, url):
    headers = [(n, "S001", f"2021-03-{1 + n // 20:02}") for n in range(400)]
    make_df(spark, HEADS, [*headers, (2**62, "S001", "2021-03-03")]).write.jdbc(
        url, "receipts"
    )
    month_df = Database(url, connections=4).read_month(
        spark, "receipts", HEADS, "2021-03-22"
    )
    partition_counts = month_df.groupBy(spark_partition_id()).count().collect()
    assert len(partition_counts) == 4 and all(
        row["count"] < 401 / 3 for row in partition_counts
    )
