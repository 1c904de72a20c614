"""Test that streaming jobs match batch results regardless of batching, duplicates and restarts."""

import random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.small_chain import SMALL_CHAIN
from tests.support import (
    assert_same_table,
    list_files,
    make_df,
    run_sql,
    make_tables,
    format_rows,
)
from tillhouse.jobs.duckdb_sql import COUPON_FILE_REJECTS
from tillhouse.schemas import HEADS, TRAFFIC
from tillhouse.sources.tables import read_folder
from tillhouse.streaming import duckdb_sql as sql
from tillhouse.streaming import mart, sinks
from tillhouse.streaming.coupons import CodeReuseAlerts, CouponFileIngest, PromoSpend
from tillhouse.streaming.footfall import HourlyTraffic, SlidingConversion
from tillhouse.streaming.job import read_inbox, read_text_inbox
from tillhouse.streaming.mart import LiveMart
from tillhouse.streaming.receipts import LateReceipts, ReceiptTotals, TradingSessions

DAY = "2021-01-31"


@pytest.fixture(autouse=True)
def merging_logs_early(monkeypatch):
    monkeypatch.setattr(sinks, "SEGMENTS_PER_MERGE", 2)


def run_micro_batch(job, **rows_by_table):
    inbox = f"{job.root}/inbox"
    for spec in job.inputs:
        input_df = make_df(job.spark, spec, rows_by_table.get(spec.name, []))
        input_df.coalesce(2).write.mode("append").parquet(spec.path_in(inbox))
    query = job.start(read_inbox(job.spark, inbox))
    query.awaitTermination()
    return query.lastProgress


def run_with_batch_replay(job_factory, batches):
    """Run three batches, failing the second between write and commit so a restart replays it."""
    first, second, third = batches
    run_micro_batch(job_factory(), **first)
    failing_job = job_factory()
    original_store = failing_job.store

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise InterruptedError("stopped before the commit")

    with patch.object(failing_job, "store", store_and_crash):
        with pytest.raises(StreamingQueryException, match="stopped before the commit"):
            run_micro_batch(failing_job, **second)
    job = job_factory()
    run_micro_batch(job, **third)
    return job


def split_into_random_batches(tables):
    """Randomly split rows into three batches, so duplicates and a receipt's lines span batches."""
    shuffled = {
        name: random.Random(4).sample(rows, len(rows)) for name, rows in tables.items()
    }
    return [
        {name: rows[offset::3] for name, rows in shuffled.items()}
        for offset in range(3)
    ]


@pytest.mark.parametrize(
    ("job_type", "expected"),
    [
        (CodeReuseAlerts, sql.STREAM_CODE_REUSE_ALERTS),
        (HourlyTraffic, sql.STREAM_HOURLY_TRAFFIC),
        (SlidingConversion, sql.STREAM_SLIDING_CONVERSION),
        (ReceiptTotals, sql.STREAM_RECEIPT_TOTALS),
        (TradingSessions, sql.STREAM_TRADING_SESSIONS),
        (PromoSpend, sql.STREAM_PROMO_SPEND),
        (LiveMart, sql.STREAM_MART_UPSERT),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_out_of_order_with_replay(
    spark, tmp_path, messy_rows, messy_folder, job_type, expected
):
    static_args = (
        [read_folder(spark, messy_folder)] if job_type in (PromoSpend, LiveMart) else []
    )
    job = run_with_batch_replay(
        lambda: job_type(spark, str(tmp_path), *static_args),
        split_into_random_batches(messy_rows),
    )
    assert_same_table(job.result(), run_sql(messy_folder, expected))


def test_file_lines_are_ingested_or_quarantined_exactly_once(
    spark, tmp_path, messy_rows, messy_folder
):
    job = run_with_batch_replay(
        lambda: CouponFileIngest(spark, str(tmp_path)),
        split_into_random_batches(messy_rows),
    )
    assert_same_table(job.result(), run_sql(messy_folder, sql.STREAM_COUPON_FILES))
    assert_same_table(job.quarantine.read(), run_sql(messy_folder, COUPON_FILE_REJECTS))


def test_text_files_are_ingested_with_line_numbers(spark, tmp_path):
    inbox = tmp_path / "inbox"
    job = CouponFileIngest(spark, str(tmp_path))
    inbox.mkdir()
    for name, text in {
        "a.csv": "1;;;;;;\ncut",
        "b.csv": '\n"1";;;;;;\n2;;;;;;',
    }.items():
        (inbox / name).write_text(f"header\n{text}\n")
        job.start(read_text_inbox(spark, str(inbox))).awaitTermination()
    assert format_rows(job.result(), "coupon_id") == ["1", "2"]
    assert format_rows(job.quarantine.read()) == [
        "a.csv 3 field_count cut",
        "b.csv 2 empty ",
    ]


def test_every_receipt_is_either_late_or_on_time(
    spark, tmp_path, messy_rows, messy_folder
):
    heads = sorted(messy_rows["bills_head"], key=lambda head: (head[4], head[0]))
    batches = [
        {"bills_head": rows} for rows in (heads[:700], heads[700:703], heads[703:])
    ]
    job = run_with_batch_replay(lambda: LateReceipts(spark, str(tmp_path)), batches)
    assert_same_table(job.result(), run_sql(messy_folder, sql.STREAM_LATE_RECEIPTS))
    routed_df = job.on_time.read().union(job.result().select(HEADS.columns))
    assert_same_table(routed_df, make_df(spark, HEADS, heads))


def test_running_job_processes_one_file_per_trigger(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    job = HourlyTraffic(spark, str(tmp_path))
    for visitors in (3, 3, 4):
        traffic_df = make_df(
            spark, TRAFFIC, [("S001", visitors, DAY, f"{DAY} 10:30:00", DAY)]
        )
        traffic_df.coalesce(1).write.mode("append").parquet(TRAFFIC.path_in(inbox))
    query = job.start(
        read_inbox(spark, inbox, maxFilesPerTrigger="1"), every="1 second"
    )
    query.processAllAvailable()
    query.stop()
    assert query.lastProgress.batchId >= 2
    assert format_rows(job.result()) == [f"S001 {DAY} 10:00:00 2 0 7"]


def test_late_receipt_merges_sessions_at_exact_thirty_minute_gap(spark, tmp_path):
    job = TradingSessions(spark, str(tmp_path), state_partitions=2)
    for times in (["10:00:00", "11:00:00", "11:30:00.000001"], ["10:30:00"]):
        run_micro_batch(
            job, bills_head=[(1, "S001", DAY, f"{DAY} {time}") for time in times]
        )
    assert format_rows(job.result(), "last_sold_at", "receipts") == [
        f"{DAY} 11:00:00 3",
        f"{DAY} 11:30:00.000001 1",
    ]


def test_late_first_redemption_renumbers_alerts(spark, tmp_path):
    job = CodeReuseAlerts(spark, str(tmp_path), state_partitions=2)
    for ids in ([5], [10**9, -1]):
        run_micro_batch(
            job, coupons=[(n, f"S{n}", None, None, None, DAY, "code") for n in ids]
        )
    alerts = format_rows(
        job.result(), "use_no", "coupon_id", "first_coupon_id", "store_code"
    )
    assert alerts == ["2 5 -1 S5", "3 1000000000 -1 S1000000000"]


def test_late_line_with_lower_number_can_remove_store_day_from_mart(spark, tmp_path):
    job = LiveMart(spark, str(tmp_path), make_tables(spark, **SMALL_CHAIN))
    run_micro_batch(
        job, coupons=SMALL_CHAIN["coupons"][:1], bills_item=[(1, 2, 10, 1, "9.00", DAY)]
    )
    assert format_rows(job.result(), "coupon_discount") == ["9.00"]
    run_micro_batch(job, bills_item=[(1, 1, 10, 1, None, DAY)])
    assert format_rows(job.result()) == []


BUSY_DAY = {
    "bills_head": [(n, "S001", DAY) for n in range(500)],
    "bills_item": [(n, 2, 10, 1, "20.00", DAY) for n in range(500)],
    "coupons": [(n, "S001", n, 10, 1, DAY, f"code-{n // 2}") for n in range(500)],
    "traffic": [("S001", n, DAY, None, DAY) for n in range(500)],
}
LATE_ROWS = {
    "bills_item": [(7, 1, 10, 1, "9.00", DAY)],
    "coupons": [(900, "S001", 7, 10, 1, DAY, "code-3")],
}


@pytest.mark.parametrize("job_type", [ReceiptTotals, CodeReuseAlerts, LiveMart])
def test_late_row_does_not_recompute_or_rewrite_entire_day(spark, tmp_path, job_type):
    static_args = [make_tables(spark, **SMALL_CHAIN)] if job_type is LiveMart else []
    job = job_type(spark, str(tmp_path), *static_args)
    run_micro_batch(job, **BUSY_DAY)
    old_files = list_files(tmp_path)
    with patch.object(
        mart, "sale_entries", wraps=mart.sale_entries
    ) as sale_entries_spy:
        run_micro_batch(job, **LATE_ROWS)
    row_counts = [
        pq.read_metadata(tmp_path / f).num_rows
        for f in list_files(tmp_path) - old_files
    ]
    assert 2 <= sum(row_counts) <= 6
    if job_type is LiveMart:
        assert format_rows(sale_entries_spy.call_args.args[0].lines, "bill_id") == [
            "7",
            "7",
        ]
        assert format_rows(job.result(), "turnover", "coupon_discount") == [
            "10009.00 7503.00"
        ]


def test_mart_upsert_retracts_entries_priced_with_previous_promo_terms(spark, tmp_path):
    for discount, line_no in ((15, 2), (4, 1)):
        tables = make_tables(
            spark, promo_types=[(1, "fixed")], promos=[(1, "", 1, 10, discount)]
        )
        job = LiveMart(spark, str(tmp_path), tables)
        line = (1, line_no, 10, 1, "50.00", DAY)
        run_micro_batch(job, coupons=SMALL_CHAIN["coupons"][:1], bills_item=[line])
        assert format_rows(job.result(), "coupon_discount", "promo_items") == [
            f"{discount}.00 1"
        ]


def test_mart_upsert_stages_only_existing_rows_of_updated_receipts(spark, tmp_path):
    job = LiveMart(spark, str(tmp_path), make_tables(spark, **SMALL_CHAIN))
    run_micro_batch(job, **BUSY_DAY)
    new_lines = [(n, 1, 10, 1, "1.00", DAY) for n in range(500, 900)]
    run_micro_batch(
        job,
        bills_item=new_lines + LATE_ROWS["bills_item"],
        coupons=LATE_ROWS["coupons"],
    )
    staging = job.staging.folder
    assert (
        sum(
            pq.read_metadata(f"{staging}/{file}").num_rows
            for file in list_files(staging)
        )
        == 4
    )
    assert format_rows(job.result(), "turnover", "coupon_discount") == [
        "10009.00 7503.00"
    ]


def test_mart_upsert_collects_batch_and_updated_receipt_key_ranges_once(
    spark, tmp_path
):
    job = LiveMart(spark, str(tmp_path), make_tables(spark, **SMALL_CHAIN))
    assert run_micro_batch(job, **BUSY_DAY).numInputRows == 2 * 2000
    df_class = type(spark.range(0))
    with patch.object(
        df_class, "collect", autospec=True, side_effect=df_class.collect
    ) as spy:
        assert (
            run_micro_batch(
                job, **LATE_ROWS, traffic=BUSY_DAY["traffic"][:1]
            ).numInputRows
            <= 3 * 3
        )
    assert (
        sum("min(bill_id)" in call.args[0].columns for call in spy.call_args_list) == 2
    )
    assert format_rows(job.result(), "turnover", "traffic") == [
        f"10009.00 {sum(range(500))}"
    ]


def test_mart_upsert_handles_null_keys_duplicates_and_empty_batch(spark, tmp_path):
    job = LiveMart(spark, str(tmp_path), make_tables(spark, **SMALL_CHAIN))
    duplicates = {
        "traffic": [
            (None, 3, DAY),
            (None, 4, DAY, None, DAY),
            ("S001", 5, None, None, DAY),
        ]
        * 2,
        "coupons": [(1, None, 1, 10, 1, DAY), (2, None, None, 10, 1, DAY)] * 2,
    }
    lines = [
        (1, 1, 10, 1, "20.00", DAY),
        (1, 2, 10, 1, "7.00"),
        (None, 1, 10, 1, "8.00", DAY),
    ]
    run_micro_batch(job, **duplicates, bills_item=lines)
    run_micro_batch(job)
    assert format_rows(job.result()) == [f"{DAY} None None 0.00 15.00 0 0 7 1"]
    run_micro_batch(job, **duplicates, bills_head=[(1, None, DAY), (None, "S001", DAY)])
    assert format_rows(job.result()) == [f"{DAY} None None 20.00 15.00 1 1 7 1"]
