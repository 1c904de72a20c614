from unittest.mock import patch

import pytest

from tests.support import make_df, get_query_plan, format_rows
from tillhouse.schemas import LINES
from tillhouse.streaming import sinks
from tillhouse.streaming.sinks import BatchLog


def lines(spark, *receipts):
    return make_df(
        spark, LINES, [(bill_id, 1, None, None, None, day) for bill_id, day in receipts]
    ).coalesce(1)


def test_compacts_segments_and_reuses_folders_despite_interrupted_commits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "SEGMENTS_PER_MERGE", 2)
    log = BatchLog(spark, str(tmp_path), LINES)
    original_commit = log._seal

    def fail_before_commit(marker):
        if marker.endswith(("-3-3", "-2-3")):
            raise InterruptedError
        original_commit(marker)

    for batch_id in range(12):
        batch_df = lines(
            spark, (batch_id, f"2021-0{1 + batch_id % 2}-01" if batch_id else None)
        )
        if batch_id in (3, 4):
            with patch.object(log, "_seal", fail_before_commit), pytest.raises(
                InterruptedError
            ):
                log.write(batch_df, batch_id)
            assert log.read().count() == {3: 3, 4: 5}[batch_id]
        log.write(batch_df, batch_id)
        assert format_rows(log.read_latest_batch(), "bill_id") == [str(batch_id)]
    assert sorted(row.bill_id for row in log.read().collect()) == list(range(12))
    assert len(log.segments()) <= 4
    assert len(list(tmp_path.glob("*/slot-*"))) <= 6


def test_read_near_prunes_month_partitions_and_filters_by_daily_id_range(
    spark, tmp_path
):
    log = BatchLog(spark, str(tmp_path), LINES)
    days = ["2021-01-05", "2021-02-05", "2021-02-06"]
    log.write(lines(spark, *[(n, day) for n in range(5) for day in [*days, None]]), 0)
    result_df = log.read_near(
        lines(spark, (0, days[1]), (3, days[2]), (4, days[2]), (2, None))
    )
    assert format_rows(result_df, "bill_id", "calday") == [
        "0 2021-02-05",
        "2 None",
        "3 2021-02-06",
        "4 2021-02-06",
    ]
    assert not any("2021-01" in file for file in result_df.inputFiles())


def test_read_near_caps_range_predicates_for_many_days_without_losing_rows(
    spark, tmp_path
):
    days = [
        None,
        *[f"2021-0{month}-{day:02}" for month in (1, 2, 3) for day in range(1, 29)],
    ]
    lookup_df = lines(spark, *enumerate(days))
    log = BatchLog(spark, str(tmp_path), LINES)
    log.write(lookup_df.union(lines(spark, (1000, days[1]), (30, "2021-01-30"))), 0)
    result_df = log.read_near(lookup_df)
    assert format_rows(result_df) == format_rows(lookup_df)
    condition = next(
        line
        for line in get_query_plan(result_df).splitlines()
        if line.startswith("Condition")
    )
    assert 1 <= condition.count(">=") <= 8
