import math

import pytest

from tests.support import index_by_key, to_records, run_sql, write_folder
from tillhouse.promotions.abuse import SIGNALS
from tillhouse.promotions.queries import coupon_abuse_score

DAY = "2021-03-01"


def make_abuse_signal_data():
    """Build synthetic receipts: 1 to 8 each trigger one signal, 9 triggers two, the rest none."""
    bill_ids = range(1, 301)
    headers = {n: (n, "S001", DAY, f"{DAY} 12:00:00") for n in bill_ids}
    lines = [(n, 1, 10, 1, "50.00", DAY) for n in bill_ids]
    coupons = {n: (1000 - n, "S001", n, 10, 1, DAY, f"CODE-{n}") for n in bill_ids}
    coupons[1] = (*coupons[1][:6], " code-300")
    coupons[-2] = (2000, "S001", 2, 10, 1, DAY, "ANOTHER")
    lines.append((3, 2, 10, -1, "-50.00", DAY))
    coupons[4] = (996, "S001", 4, 10, 2, DAY, None)
    coupons[5] = (995, "S002", 5, 10, 1, DAY, None)
    headers[6] = (6, "S001", DAY, f"{DAY} 03:00:00")
    coupons[7] = (993, "S001", 7, 11, 1, DAY, None)
    del headers[8]
    coupons[9] = (991, "S002", 9, 10, 2, DAY, None)
    for n, malformed_store_code in {10: "s001 ", 11: None, 12: ""}.items():
        coupons[n] = (1000 - n, malformed_store_code, *coupons[n][2:])
    return {
        "bills_head": headers.values(),
        "bills_item": lines,
        "coupons": [*coupons.values(), coupons[20]],
        "promo_types": [(1, "fixed")],
        "promos": [(1, "", 1, 10, 5), (2, "over", 1, 10, 5, None, "2021-02-28")],
    }


def test_flags_each_abuse_signal_and_scores_legitimate_receipts_zero(spark, tmp_path):
    rows = to_records(
        coupon_abuse_score(spark, write_folder(tmp_path, make_abuse_signal_data()))
    )
    flagged = {row["bill_id"]: row["main_signal"] for row in rows if row["score"] > 0}
    assert flagged.pop(9) in ("out_of_period", "other_store")
    assert (len(rows), flagged) == (300, dict(enumerate(SIGNALS, start=1)))
    scores = {row["bill_id"]: row["score"] for row in rows}
    assert scores[9] == pytest.approx(scores[4] + scores[5])


def test_score_is_sum_of_signal_surprisals(spark, messy_folder):
    receipts = index_by_key(coupon_abuse_score(spark, messy_folder), "bill_id")
    coupon_bill_ids = run_sql(
        messy_folder, "SELECT DISTINCT bill_id FROM coupons WHERE bill_id IS NOT NULL"
    )
    assert receipts.keys() == index_by_key(coupon_bill_ids, "bill_id").keys()
    rows = list(receipts.values())
    surprisals = {
        (name, level): -math.log2(sum(row[name] >= level for row in rows) / len(rows))
        for name in SIGNALS
        for level in {row[name] for row in rows}
    }
    for row in rows:
        assert row["score"] == pytest.approx(
            sum(surprisals[n, row[n]] for n in SIGNALS), abs=1e-6
        )
