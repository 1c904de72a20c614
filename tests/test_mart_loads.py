from contextlib import contextmanager
from datetime import date
from unittest.mock import patch

import pytest

from tests.small_chain import SMALL_CHAIN, SMALL_MART
from tests.support import (
    INJECTED_ERROR_MESSAGE,
    inject_failure,
    make_file_lines,
    make_df,
    make_tables,
    format_rows,
    write_folder,
)
from tillhouse.jobs import mart_loads, nightly
from tillhouse.jobs.loads import Sources, load_history, reload_facts
from tillhouse.jobs.mart_loads import (
    BackfillProgress,
    backfill,
    rebuild_day,
    resume_backfill,
)
from tillhouse.jobs.warehouse import Warehouse
from tillhouse.plans.mart import build_mart
from tillhouse.schemas import MART, QUARANTINE
from tillhouse.sources.tables import read_folder

FEBRUARY_COUPONS = make_file_lines(
    "c.csv", "3;S002;4;10;1;01.02.2021;", "4;S001;99;10;1;01.02.2021;"
)
NEW_DAY_ROW = "2021-02-02 S004 Восток 0.00 0.00 0 0 5 0"


@contextmanager
def stopping_at(owner, step):
    with patch.object(owner, step, side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        yield


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory):
    return read_folder(
        spark, write_folder(tmp_path_factory.mktemp("chain"), SMALL_CHAIN)
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse containing only the mart, populated from SMALL_MART."""
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.mart.create().replace_all(
        make_df(spark, MART, [line.split() for line in SMALL_MART])
    )
    return warehouse


@pytest.fixture
def sources(spark):
    """Return SMALL_CHAIN feeds plus a duplicate traffic reading (1 Feb) and a new one (2 Feb)."""
    traffic = [
        *SMALL_CHAIN["traffic"],
        SMALL_CHAIN["traffic"][-1],
        ("S004", 5, "2021-02-02"),
    ]
    feeds = {
        f"{name}_ext": rows
        for name, rows in {**SMALL_CHAIN, "traffic": traffic}.items()
    }
    return Sources(make_tables(spark, **feeds, coupons_csv=FEBRUARY_COUPONS))


def test_daily_rebuilds_in_any_order_match_backfill(spark, tmp_path, chain):
    incremental_mart, backfilled_mart = (
        Warehouse(spark, str(tmp_path / name)).mart for name in "ab"
    )
    for day in ("2021-02-01", "2021-01-31", "2021-02-01"):
        rebuild_day(incremental_mart, chain, day)
    backfill(backfilled_mart, chain, "2021-01-31", "2021-02-01")
    assert (
        format_rows(incremental_mart.read())
        == format_rows(backfilled_mart.read())
        == SMALL_MART
    )


def test_rebuild_clears_day_without_facts_and_reversed_backfill_is_noop(
    spark, warehouse
):
    backfill(warehouse.mart, make_tables(spark), "2021-02-01", "2021-01-31")
    rebuild_day(warehouse.mart, make_tables(spark), "2021-02-02")
    assert format_rows(warehouse.mart.read()) == SMALL_MART
    rebuild_day(warehouse.mart, make_tables(spark), "2021-02-01")
    assert format_rows(warehouse.mart.read()) == SMALL_MART[:1]


def test_failed_rebuild_preserves_existing_mart(warehouse, chain):
    failing_tables = chain.with_facts(
        lambda fact: inject_failure(chain.read(fact), fact.day_column)
    )
    with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
        rebuild_day(warehouse.mart, failing_tables, "2021-02-01")
    assert format_rows(warehouse.mart.read()) == SMALL_MART


def test_resume_backfill_skips_checkpointed_days(spark, tmp_path, chain):
    root = str(tmp_path)
    date_range = ("2021-01-30", "2021-02-01")
    mart = Warehouse(spark, root).mart
    interrupted_progress = BackfillProgress(spark, root)
    resume_backfill(mart, chain, interrupted_progress, "2021-01-30", "2021-01-31")
    with stopping_at(interrupted_progress, "record"):
        resume_backfill(mart, chain, interrupted_progress, *date_range)

    progress = BackfillProgress(spark, root)
    resume_backfill(mart, chain.between("2021-02-01", None), progress, *date_range)
    assert format_rows(mart.read()) == SMALL_MART
    assert format_rows(mart_loads.get_backfill_status(mart, progress)) == [
        "2021-01-30 1 0 0.00 0.00 0",
        "2021-01-31 1 1 400.50 20.00 10",
        "2021-02-01 2 3 112.25 12.25 29",
    ]


def test_publish_replaces_serving_table_atomically(spark, tmp_path, warehouse):
    serving = mart_loads.get_serving_table(spark, str(tmp_path / "serving"))
    mart = warehouse.mart
    serving.replace_all(make_df(spark, MART, [("2020-06-01", "OLD")]))
    with patch.object(
        mart, "read", return_value=inject_failure(mart.read(), "turnover")
    ):
        with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
            mart_loads.publish(mart, serving)
    assert format_rows(serving.read(), "store_code") == ["OLD"]
    mart_loads.publish(mart, serving)
    assert format_rows(serving.read()) == SMALL_MART


def test_publish_interrupted_during_commit_preserves_previous_version(spark, tmp_path):
    serving = mart_loads.get_serving_table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no complete edition"):
        serving.read()
    serving.replace_all(make_df(spark, MART, [(None, 0)]))
    for version in range(1, 5):
        previous_df = serving.read()
        new_df = make_df(spark, MART, [(None, version)])
        with stopping_at(serving, "_seal"):
            serving.replace_all(new_df)
        assert format_rows(serving.read(), "store_code") == [str(version - 1)]
        serving.replace_all(new_df)
        assert format_rows(previous_df, "store_code") == [str(version - 1)]
    assert format_rows(serving.read(), "store_code") == ["4"]
    assert len(list(tmp_path.glob("*/slot-*"))) == 3


def test_nightly_pipeline_can_be_rerun_after_interruption_at_any_stage(
    spark, tmp_path, warehouse, chain, sources
):
    load_history(warehouse, chain)
    serving = mart_loads.get_serving_table(spark, str(tmp_path / "serving"))
    for stage in ("rebuild_day", "publish"):
        with stopping_at(nightly, stage):
            nightly.run_nightly_pipeline(warehouse, sources, serving, "2021-02-02")
    report_df = nightly.run_nightly_pipeline(warehouse, sources, serving, "2021-02-02")
    assert format_rows(serving.read()) == [*SMALL_MART, NEW_DAY_ROW]
    assert format_rows(report_df, "store_code", "traffic") == [
        "S001 22",
        "S002 0",
        "S003 7",
        "S004 5",
    ]


def test_changed_days_persist_when_interrupted_after_reload(warehouse, chain, sources):
    load_history(warehouse, chain)
    with stopping_at(nightly, "rebuild_days"):
        nightly.refresh_changed_days(warehouse, sources, "2021-02-02")
    assert nightly.refresh_changed_days(warehouse, sources, "2021-02-02") == {
        date(2021, 2, 2)
    }
    assert nightly.refresh_changed_days(warehouse, sources, "2021-02-02") == set()
    assert format_rows(warehouse.mart.read()) == [*SMALL_MART, NEW_DAY_ROW]


def test_refresh_skips_fact_table_row_counts(spark, warehouse, chain, sources):
    load_history(warehouse, chain)
    df_class = type(spark.range(0))
    with patch.object(
        df_class, "count", autospec=True, side_effect=df_class.count
    ) as count_spy:
        nightly.refresh_changed_days(warehouse, sources, "2021-02-02")
    assert [call.args[0].columns for call in count_spy.call_args_list] == [
        QUARANTINE.columns
    ]
    assert format_rows(warehouse.mart.read()) == [*SMALL_MART, NEW_DAY_ROW]
    assert list(reload_facts(warehouse, chain, "2021-02-02").values()) == [2, 2, 2, 2]


def march(day):
    return date(2021, 3, day)


def run_refresh(spark, root, initial_tables, **feeds):
    """Refresh March; return the rebuilt day numbers and the rows compared to detect changes."""
    warehouse = Warehouse(spark, str(root))
    load_history(warehouse, make_tables(spark, **initial_tables))
    mart_loads.rebuild_all(warehouse.mart, warehouse)
    compared_rows = []
    original_diff = nightly.symmetric_difference

    def diff_spy(old_df, new_df):
        compared_rows.extend(format_rows(old_df.union(new_df)))
        return original_diff(old_df, new_df)

    with patch.object(nightly, "symmetric_difference", diff_spy):
        rebuilt_days = nightly.refresh_changed_days(
            warehouse, Sources(make_tables(spark, **feeds)), march(9)
        )
    assert format_rows(warehouse.mart.read()) == format_rows(build_mart(warehouse))
    return sorted(day.day for day in rebuilt_days), compared_rows


@pytest.mark.parametrize("new_heads", [[1, 2, 5, 30], list(range(1, 32))])
def test_days_with_changed_headers_are_not_compared_again(spark, tmp_path, new_heads):
    lines = [(n, 1, 10, 1, "5.00", march(n)) for n in range(1, 32)]
    headers = [(n, "S001", march(n)) for n in new_heads]
    rebuilt_days, compared_rows = run_refresh(
        spark,
        tmp_path,
        {"bills_item": lines},
        bills_head_ext=headers,
        bills_item_ext=lines,
    )
    assert rebuilt_days == new_heads
    assert len(compared_rows) == len(headers) + 2 * (len(lines) - len(headers))


def test_refresh_detects_any_fact_change_but_ignores_unchanged_nulls_and_duplicates(
    spark, tmp_path
):
    headers = [(1, None, march(1)), (2, None, march(2))]
    line = (2, 1, None, None, None, march(2))
    reading = (None, None, march(3))
    initial_tables = {
        "bills_head": headers,
        "bills_item": [(1, 1, 10, 1, "5.00", march(1)), line],
        "traffic": [reading, reading, ("S001", 4, march(31))],
    }
    rebuilt_days, _ = run_refresh(
        spark,
        tmp_path,
        initial_tables,
        bills_head_ext=[*headers, (3, "S001", None)],
        bills_item_ext=[(1, 1, 10, 1, None, march(1)), line, line],
        traffic_ext=[reading],
        coupons_csv=make_file_lines("c.csv", "7;;;;;15.03.2021;"),
    )
    assert rebuilt_days == [1, 15, 31]
