"""The invalid rows and files in this module are synthetic test data."""

import shutil
from pathlib import Path

import pytest

from tests.small_chain import SMALL_CHAIN
from tests.support import (
    INJECTED_ERROR_MESSAGE,
    inject_failure,
    make_file_lines,
    make_df,
    make_tables,
    format_rows,
)
from tillhouse.jobs.loads import (
    LoadReport,
    Sources,
    load_history,
    reload_dimensions,
    reload_month,
    reload_tables,
)
from tillhouse.jobs.merges import STORE_NAME_HISTORY, merge_store_names, upsert
from tillhouse.jobs.warehouse import ALL_TABLES, Warehouse
from tillhouse.schemas import COUPON_FILES, COUPONS, HEADS, LINES, STORES
from tillhouse.sources.tables import SchemaMismatch

STORED_ROWS = [
    (1, "A", "2021-01-31"),
    (2, "A", "2021-02-01"),
    (3, "A", "2021-02-28"),
    (4, "A", None),
]
FORMATTED_STORED_ROWS = [
    "1 A 2021-01-31",
    "2 A 2021-02-01",
    "3 A 2021-02-28",
    "4 A None",
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def heads(spark, warehouse):
    table = warehouse.monthly(HEADS).create()
    table.replace_all(make_df(spark, HEADS, STORED_ROWS))
    return table


def read_formatted_rows(table):
    return format_rows(table.read(), "bill_id", "store_code", "calday")


def list_partition_files(table, month):
    return {path for path in table.read().inputFiles() if f"part_month={month}" in path}


def test_create_applies_schemas_and_preserves_existing_rows(warehouse, heads):
    warehouse.create()
    assert [warehouse.read(spec).schema for spec in ALL_TABLES] == [
        s.schema for s in ALL_TABLES
    ]
    assert format_rows(
        warehouse.summary(), "table_name", "load_period", "row_count"
    ) == [
        "bills_head 2021-01 1",
        "bills_head 2021-02 2",
        "bills_head undated 1",
    ]


def test_full_load_clears_partitions_missing_from_source(spark, heads):
    heads.replace_all(make_df(spark, HEADS, [(9, "B", "2021-02-02")]))
    assert read_formatted_rows(heads) == ["9 B 2021-02-02"]


def test_reload_month_overwrites_only_target_partition(spark, heads):
    january_files = list_partition_files(heads, "2021-01-01")
    source_rows = [
        (1, "B", "2021-01-31"),
        (2, "B", "2021-02-01"),
        (5, "B", "2021-03-01"),
        (6, "B", None),
    ]
    for _ in range(2):
        assert (
            reload_month(
                heads,
                make_df(spark, HEADS, source_rows),
                "calday",
                "2021-02-14 00:00:00",
            )
            == 1
        )
        assert read_formatted_rows(heads) == [
            "1 A 2021-01-31",
            "2 B 2021-02-01",
            "4 A None",
        ]
    assert list_partition_files(heads, "2021-01-01") == january_files != set()


def test_reload_month_clears_partition_missing_from_source(spark, heads):
    reload_month(heads, make_df(spark, HEADS, STORED_ROWS[:1]), "calday", "2021-02-01")
    assert read_formatted_rows(heads) == ["1 A 2021-01-31", "4 A None"]


def test_reload_month_rejects_schema_mismatch_and_wrong_date_column(spark, heads):
    source_df = make_df(spark, HEADS, STORED_ROWS)
    for invalid_df in (
        source_df.drop("sold_at"),
        source_df.withColumn("bill_id", source_df.store_code),
    ):
        with pytest.raises(SchemaMismatch):
            reload_month(heads, invalid_df, "calday", "2021-02-01")
    with pytest.raises(ValueError, match="stored by calday"):
        reload_month(heads, source_df, "sold_at", "2021-02-01")


def test_failed_writes_preserve_existing_rows(spark, warehouse, heads):
    failing_df = inject_failure(make_df(spark, HEADS, STORED_ROWS), "store_code")
    for write in (heads.replace_all, lambda df: upsert(heads, df)):
        with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
            write(failing_df)
    assert read_formatted_rows(heads) == FORMATTED_STORED_ROWS

    stores = warehouse.table(STORES)
    stores.replace_all(make_df(spark, STORES, [("S001", "Old")]))
    with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
        stores.replace_all(
            inject_failure(make_df(spark, STORES, [("S001", "New")]), "store_name")
        )
    assert format_rows(stores.read()) == ["S001 Old"]


def test_recovery_restores_only_missing_partitions_from_completed_staging_writes(heads):
    table_path = Path(heads.path)
    complete_dir = table_path / ".spark-staging-a"
    incomplete_dir = table_path / ".spark-staging-b"
    shutil.copytree(
        table_path / "part_month=2021-01-01", incomplete_dir / "part_month=2021-05-01"
    )
    shutil.copytree(
        table_path / "part_month=2021-02-01", complete_dir / "part_month=2021-01-01"
    )
    (table_path / "part_month=2021-02-01").rename(
        complete_dir / "part_month=2021-02-01"
    )
    (complete_dir / "_SUCCESS").touch()
    assert read_formatted_rows(heads) == [
        FORMATTED_STORED_ROWS[0],
        FORMATTED_STORED_ROWS[3],
    ]
    assert read_formatted_rows(heads.create()) == FORMATTED_STORED_ROWS


@pytest.mark.parametrize(
    ("lines", "reason"),
    [
        ([], "no data lines"),
        (["S001;A", "S002"], "line 3: field_count"),
        ([";A"], "line 2: missing_id"),
        (["S001;A", '"S001";A'], "1 key(s) listed more than once"),
    ],
)
def test_rejected_dimension_file_is_reported_without_blocking_others(
    spark, warehouse, lines, reason
):
    warehouse.table(STORES).replace_all(make_df(spark, STORES, [("S009", "Old")]))
    file_lines = make_file_lines("stores.csv", *lines) + make_file_lines(
        "promo_types.csv", "7;fixed"
    )
    rejected_files = reload_dimensions(
        warehouse, make_df(spark, COUPON_FILES, file_lines)
    )
    assert rejected_files == {"stores": reason, "promos": "no data lines"}
    assert format_rows(warehouse.stores) + format_rows(warehouse.promo_types) == [
        "S009 Old",
        "7 fixed",
    ]


def test_failed_fact_load_skips_dimensions_and_retry_needs_no_cleanup(spark, warehouse):
    load_history(warehouse, make_tables(spark, **SMALL_CHAIN))
    old_lines = format_rows(warehouse.lines)
    old_stores = format_rows(warehouse.stores)
    feeds = make_tables(
        spark,
        bills_item_ext=[(7, 1, 10, 1, "5.00", "2021-02-02")],
        coupons_csv=make_file_lines("c.csv", "8;;;;;02.02.2021;", "cut off"),
        dimensions_csv=make_file_lines("stores.csv", "S001;New"),
    )
    failing_feeds = feeds.replacing(
        LINES.external, inject_failure(feeds.external().lines, "qty")
    )
    with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
        reload_tables(warehouse, Sources(failing_feeds), "2021-02-02")
    assert (format_rows(warehouse.lines), format_rows(warehouse.stores)) == (
        old_lines,
        old_stores,
    )

    assert reload_tables(warehouse, Sources(feeds), "2021-02-02") == LoadReport(
        month_rows={"bills_head": 0, "bills_item": 1, "coupons": 1, "traffic": 0},
        bad_coupon_lines=1,
        refused_files={"promo_types": "no data lines", "promos": "no data lines"},
    )
    assert format_rows(warehouse.lines, "bill_id") == ["1", "1", "1", "2", "7"]
    assert format_rows(warehouse.stores) == ["S001 New"]
    assert format_rows(warehouse.quarantine.read()) == ["c.csv 3 field_count cut off"]
    assert spark.table("coupons_ext").schema == COUPONS.schema


def test_upsert_moves_redated_rows_and_rewrites_only_changed_partitions(spark, heads):
    february_files = list_partition_files(heads, "2021-02-01")
    source_df = make_df(
        spark,
        HEADS,
        [(1, None, None), STORED_ROWS[1], (4, "A", "2021-03-01"), (5, "B", None)],
    )
    assert format_rows(upsert(heads, source_df)) == [
        "1 updated",
        "4 updated",
        "5 inserted",
    ]
    assert format_rows(upsert(heads, source_df)) == []
    assert read_formatted_rows(heads) == [
        "1 None None",
        *FORMATTED_STORED_ROWS[1:3],
        "4 A 2021-03-01",
        "5 B None",
    ]
    assert list_partition_files(heads, "2021-02-01") == february_files != set()


def test_upsert_removes_cross_partition_duplicate_left_by_interrupted_write(
    spark, heads
):
    moved_df = make_df(spark, HEADS, [(1, "A", "2021-03-01")])
    heads.append(moved_df)
    upsert(heads, moved_df)
    assert read_formatted_rows(heads) == ["1 A 2021-03-01", *FORMATTED_STORED_ROWS[1:]]


def test_merge_store_names_tracks_scd2_history_across_reloads(spark, warehouse):
    history = warehouse.table(STORE_NAME_HISTORY)
    snapshots = [
        (None, [("A", "One"), ("B", None), ("C", "Gone")]),
        ("2021-03-01", [("A", "Two"), ("B", None)]),
        ("2021-03-01", [("A", "Two"), ("B", None)]),
        ("2021-04-01", [("A", "One"), ("B", None), ("C", "Gone"), ("D", None)]),
    ]
    for effective_date, stores in snapshots:
        merge_store_names(history, make_df(spark, STORES, stores), effective_date)
    assert format_rows(history.read()) == [
        "A 1 One None 2021-02-28 False",
        "A 2 Two 2021-03-01 2021-03-31 False",
        "A 3 One 2021-04-01 None True",
        "B 1 None None None True",
        "C 1 Gone None 2021-02-28 False",
        "C 2 Gone 2021-04-01 None True",
        "D 1 None 2021-04-01 None True",
    ]
