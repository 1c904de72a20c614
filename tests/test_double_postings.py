from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from tests.support import make_tables, format_rows
from tillhouse.quality import duplicates
from tillhouse.quality.duplicates import find_duplicate_receipts

NOON = "2021-03-01 12:00:00"
A = (1, 1, "5.00")
B = (2, 1, "5.00")
NO_PRODUCT = (None, 1, "5.00")
NO_QTY = (1, None, "5.00")
RECEIPTS = {
    1: [A, A, B],
    2: [B, A, A],
    3: [A, B, B],
    4: [B, B, A],
    5: [A, A, NO_PRODUCT],
    6: [A, A, NO_QTY],
    7: [NO_QTY, A, A],
}


@pytest.mark.parametrize(
    "colliding", [False, True], ids=["hashed", "every fingerprint collides"]
)
def test_duplicate_receipts_require_same_multiset_of_lines(spark, colliding):
    tables = make_tables(
        spark,
        bills_head=[
            (n, "S001", None, NOON, "2021-03-01" if n == 4 else NOON) for n in RECEIPTS
        ],
        bills_item=[
            (n, i, *line)
            for n, lines in RECEIPTS.items()
            for i, line in enumerate(lines)
        ],
    )
    duplicates_df = find_duplicate_receipts(tables, lit(0) if colliding else None)
    assert format_rows(duplicates_df, "bill_id", "original_bill_id") == [
        "2 1",
        "3 4",
        "7 6",
    ]


def test_unique_receipts_skip_full_comparison(spark):
    tables = make_tables(
        spark,
        bills_head=[(n, "S001", None, NOON, NOON) for n in range(100)],
        bills_item=[(n, 1, n or 1, 1, "5.00") for n in range(100)],
    )
    with patch.object(duplicates, "lookup", wraps=duplicates.lookup) as lookup_spy:
        assert format_rows(
            find_duplicate_receipts(tables), "bill_id", "original_bill_id"
        ) == ["1 0"]
    assert format_rows(lookup_spy.call_args.args[0], "bill_id") == ["0", "1"]
