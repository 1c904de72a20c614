from unittest.mock import patch

from tests.small_chain import SMALL_CHAIN
from tests.support import get_query_plan, format_rows, write_folder
from tillhouse.promotions import misuse
from tillhouse.sources.tables import read_folder

DAY = "2021-01-31"


def test_lines_without_coupons_are_not_sorted_or_priced(spark, tmp_path):
    sale_lines = [(n, 1, 10, 2, "40.00", DAY) for n in range(300)]
    rows = {
        "bills_item": [*sale_lines, (7, 2, 10, -1, "-20.00", DAY)],
        "coupons": [(n, "S001", 7, 10, 1, DAY) for n in (1, 2, 2)],
    }
    tables = read_folder(spark, write_folder(tmp_path, SMALL_CHAIN | rows))
    with (
        patch.object(
            misuse, "priced_coupons", wraps=misuse.priced_coupons
        ) as pricing_spy,
        patch.object(misuse, "spool", wraps=misuse.spool) as spool_spy,
    ):
        assert format_rows(misuse.find_stacked_coupons(tables)) == [
            f"{DAY} 7 10 2 1 30.00 1 20.00"
        ]
    assert format_rows(pricing_spy.call_args.args[0].lines, "bill_id") == ["7", "7"]
    plan = get_query_plan(spool_spy.call_args.args[0])
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
