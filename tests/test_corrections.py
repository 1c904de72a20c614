"""Tests for jobs that correct closed days: catch-up, restatement and cleansing."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.small_chain import SMALL_CHAIN, SMALL_MART
from tests.support import (
    assert_same_table,
    make_file_lines,
    list_files,
    run_sql,
    make_tables,
    format_rows,
)
from tillhouse.jobs import cleansing
from tillhouse.jobs.duckdb_sql import CLEAN_FACTS, COUPON_FILE_REJECTS
from tillhouse.jobs.loads import Sources, load_history
from tillhouse.jobs.mart_loads import rebuild_all
from tillhouse.jobs.nightly import DaysNotHeld, catch_up
from tillhouse.jobs.restatement import RESTATEMENTS, restate_mart
from tillhouse.jobs.warehouse import Warehouse
from tillhouse.plans.mart import build_mart
from tillhouse.schemas import COUPONS, FACTS, HEADS, LINES, TRAFFIC
from tillhouse.sources.stored import MonthlyTable
from tillhouse.sources.tables import read_folder

DAY = "2021-01-31"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_catch_up_rejects_days_past_source_retention_and_quarantines_malformed_lines(
    spark, warehouse, sample_folder
):
    load_history(warehouse, read_folder(spark, sample_folder))
    sources = Sources.from_folder(spark, sample_folder)
    files_before = list_files(warehouse.root)
    with pytest.raises(DaysNotHeld, match="hold 2021-02-01, .*, 2021-02-21$"):
        catch_up(warehouse, sources, "2021-02-01", "2021-02-28")
    assert list_files(warehouse.root) == files_before

    expected_rejects = run_sql(sample_folder, COUPON_FILE_REJECTS)
    assert (
        catch_up(warehouse, sources, "2021-02-22", "2021-02-28")
        == expected_rejects.num_rows
    )
    assert_same_table(warehouse.quarantine.read(), expected_rejects)


def test_catch_up_fails_on_single_incomplete_source_unless_forced(spark, warehouse):
    headers = [(n, "A", DAY) for n in range(100)]
    traffic = [("A", n, DAY) for n in range(20)]
    load_history(warehouse, make_tables(spark, bills_head=headers, traffic=traffic))
    sources = Sources(
        make_tables(spark, bills_head_ext=headers, traffic_ext=traffic[-1:])
    )
    with pytest.raises(DaysNotHeld, match=DAY):
        catch_up(warehouse, sources, DAY, DAY)
    catch_up(warehouse, sources, DAY, DAY, force=True)
    assert format_rows(warehouse.mart.read(), "traffic") == ["19"]


def test_restatement_recovers_from_interruption_and_is_idempotent(spark, warehouse):
    other_store_coupons = [
        (5, "GONE", 1, 20, 2, DAY),
        (6, None, 2, 30, 3, DAY),
        (7, "IDLE", 1, 20, 2, DAY),
    ]
    rows_by_table = SMALL_CHAIN | {
        "coupons": SMALL_CHAIN["coupons"] + other_store_coupons,
        "traffic": [*SMALL_CHAIN["traffic"], ("IDLE", 0, DAY)],
    }
    load_history(warehouse, make_tables(spark, **rows_by_table))
    rebuild_all(warehouse.mart, warehouse)
    stores = make_file_lines("stores.csv", "S001;Север", "S002;Юг", "S003;Renamed")
    promos = make_file_lines("promos.csv", "1;;1;10;16.00;;", "3;;1;30;1.00;;")
    dimension_lines = Sources(
        make_tables(spark, dimensions_csv=stores + promos)
    ).dimension_lines

    with patch.object(MonthlyTable, "replace_days", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            restate_mart(warehouse, dimension_lines)
    assert set(SMALL_MART) < set(format_rows(warehouse.mart.read()))
    for _ in range(2):
        assert restate_mart(warehouse, dimension_lines) == {
            "promo_types": "no data lines"
        }
        assert format_rows(warehouse.read(RESTATEMENTS)) == [
            "2021-01-31 GONE delete None None 5.00 None 1 None",
            "2021-01-31 IDLE update None None 5.00 0.00 1 0",
            "2021-01-31 None insert None None None 1.00 None 1",
            "2021-01-31 S001 update Север Север 20.00 16.00 2 1",
            "2021-02-01 S003 update Запад Renamed 0.00 0.00 0 0",
        ]
    assert_same_table(warehouse.mart.read(), build_mart(warehouse))


def test_cleansing_repairs_fixable_rows_and_quarantines_the_rest_unmodified(
    spark, warehouse
):
    noon, later = f"{DAY} 12:00:00", f"{DAY} 13:00:00"
    raw_tables = make_tables(
        spark,
        stores=[("S1", "One"), ("s2", "Listed in lower case")],
        bills_head=[
            (1, " s1", None, noon, noon),
            (2, " s1", DAY, noon, later),
            (3, "s2", DAY, None, noon),
            (4, "  ", DAY, noon, noon),
            (5, "S1", None, None, noon),
        ],
        bills_item=[
            (1, 1, 10, 1, 9, "2020-01-01"),
            (2, 1, 10, 1, 9, DAY),
            (3, 1, 10, 1, 4, None),
        ],
        coupons=[
            (1, "elsewhere", 1),
            (1, "elsewhere", 1),
            (2, "S1", 2),
            (3, "S1", None),
        ],
        traffic=[
            ("S1", 3, DAY, noon),
            ("s1", 3, None, noon),
            ("S1", -1, DAY),
            (None, 1, DAY),
        ],
    )
    assert sum(cleansing.cleanse(raw_tables, warehouse).values()) == 10

    def read_quarantine(fact, *columns):
        return format_rows(
            cleansing.get_quarantine_table(warehouse, fact).read(), *columns, "reason"
        )

    assert read_quarantine(HEADS, "bill_id") == [
        "2 double_posted",
        "4 no_store",
        "5 no_day",
    ]
    assert read_quarantine(LINES, "bill_id", "calday") == [f"2 {DAY} no_head"]
    assert read_quarantine(COUPONS, "store_code") == [
        "S1 no_head",
        "S1 no_head",
        "elsewhere repeated",
    ]
    assert read_quarantine(TRAFFIC, "store_code") == [
        "None no_store",
        "S1 bad_count",
        "s1 repeated",
    ]
    assert format_rows(warehouse.coupons, "store_code", "calday") == [f"S1 {DAY}"]
    assert format_rows(warehouse.mart.read(), "store_code", "turnover", "traffic") == [
        "S1 9.00 3",
        "s2 4.00 0",
    ]


def test_cleansing_detects_row_count_mismatch_and_is_safe_to_rerun(
    spark, warehouse, messy_folder
):
    raw_tables = read_folder(spark, messy_folder)
    with patch.object(cleansing, "_mark_repeats", lambda df: df.distinct()):
        with pytest.raises(cleansing.RowCountMismatchError, match="traffic"):
            cleansing.cleanse(raw_tables, warehouse)
    cleansing.cleanse(raw_tables, warehouse)
    for fact in FACTS:
        assert_same_table(
            warehouse.read(fact), run_sql(messy_folder, CLEAN_FACTS[fact.name])
        )


def test_cleansing_does_not_checkpoint_full_lines_table(spark, warehouse):
    valid_lines = [
        (n, line_no, 10, 1, "1.00", DAY) for n in range(20) for line_no in range(50)
    ]
    misdated_lines = [
        (0, 50, 10, 1, "1.00", None),
        (0, 51, 10, 1, "1.00", "2020-01-01"),
    ]
    orphan_lines = [
        (99, 1, 10, 1, "1.00", DAY),
        (99, 2, 10, 1, "1.00"),
        (None, 1, 10, 1, "1.00", DAY),
    ]
    headers = [(n, "S1", DAY) for n in range(20)]
    raw_tables = make_tables(
        spark,
        bills_head=headers,
        bills_item=valid_lines + misdated_lines + orphan_lines,
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = list_files(checkpoint_dir)
    cleansing.cleanse(raw_tables, warehouse)
    row_counts = [
        pq.read_metadata(checkpoint_dir / file).num_rows
        for file in list_files(checkpoint_dir) - files_before
    ]
    assert sum(row_counts) < 10
    assert format_rows(warehouse.lines, "calday") == [DAY] * 1002
    assert format_rows(
        cleansing.get_quarantine_table(warehouse, LINES).read(), "bill_id", "calday"
    ) == [
        f"99 {DAY}",
        "99 None",
        f"None {DAY}",
    ]
