"""Synthetic test data for a small store chain, with a wide range of data quality issues.

Low-cardinality stores, products and prices force key collisions. Most timestamps fall on a
half-hour grid, so gaps of exactly 30 minutes, one hour and one day are common, including in the
hour skipped by daylight saving time.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import make_file_lines

FIRST_DAY, DAY_COUNT = date(2020, 12, 1), 111
STORE_CODES = (
    ["S001"] * 6 + ["S002"] * 4 + ["S003", "S003", "s001", "S001 ", "Я01", "", None]
)
PRODUCTS = [2**40 + n for n in range(1, 100)]
LEAKED_CODES = [
    "LEAK-1",
    " leak-1 ",
    "ßé-1",
    "SSÉ-1",
    "\tLEAK-1",
    "",
    "  ",
    None,
    "x" * 2000,
]

BAD_COUPON_LINES = [
    None,
    "",
    "   ",
    "1;S001;2",
    "1;S001;2;3;4;01.03.2021;A;extra",
    '1;S0"01;2;3;4;01.03.2021;A',
    '1;"S001"x;2;3;4;01.03.2021;A',
    '1;S001;2;3;4;01.03.2021;"open',
    '"";S001;2;3;4;01.03.2021;A',
    "1;S001;-2;3;4;01.03.2021;A",
    "1;S001;2 ;3;4;99.03.2021;A",
    "١;S001;2;3;4;01.03.2021;A",
    "1234567890123456789;S001;2;3;4;01.03.2021;A",
    "1;S001;2;3;4;29.02.2021;A",
    "1;S001;2;3;4;1.3.2021;A",
    "1;S001;2;3;4;31.12.1899;A",
]


class MessyDataGenerator:
    def __init__(self, seed: int, receipts: int = 2500):
        self.random = random.Random(seed)
        self.promos = self._promos()
        self.heads, self.lines = self._receipts(receipts)
        self.coupons = self._coupons()
        self.traffic = self._traffic(receipts // 2)

    def tables(self) -> dict[str, list[tuple]]:
        stores = [
            ("S001", 'Маркет "Юг"; 5'),
            ("S002", None),
            ("S003", " Юг "),
            ("S004", " Юг "),
        ]
        renamed_stores = [
            ("S001", "Север"),
            ("S002", None),
            ("S004", None),
            ("Я01", "Новый"),
        ]
        updated_promos = [
            (*row[:4], "12.5", *row[5:]) if self._one_in(9) else row
            for row in self.promos
        ]
        coupon_lines = [
            _to_csv_line(row)
            for row in self._source(self.coupons, day_at=5, changed_at=3)
        ]
        return {
            "stores": stores,
            "promo_types": [(1, "fixed"), (2, "percent"), (3, "Fixed"), (4, None)],
            "promos": self.promos,
            "bills_head": self._loaded(self.heads, day_at=2),
            "bills_item": self._loaded(self.lines, day_at=5),
            "coupons": self._loaded(self.coupons, day_at=5),
            "traffic": self._loaded(self.traffic, day_at=2),
            "bills_head_ext": self._source(self.heads, day_at=2, changed_at=1),
            "bills_item_ext": self._source(self.lines, day_at=5, changed_at=4),
            "traffic_ext": self._source(self.traffic, day_at=2, changed_at=1),
            "coupons_csv": make_file_lines(
                "a.csv", *coupon_lines[::2], *BAD_COUPON_LINES
            )
            + make_file_lines("b.csv", *coupon_lines[1::2])
            + make_file_lines("resent.csv", *coupon_lines[::7]),
            "dimensions_csv": make_file_lines(
                "stores.csv", *map(_to_csv_line, renamed_stores)
            )
            + make_file_lines("promos.csv", *map(_to_csv_line, updated_promos[1:]))
            + make_file_lines("promo_types.csv", "1;percent", "01;fixed"),
        }

    def _promos(self) -> list[tuple]:
        rows = []
        for promo_id in range(1, 13):
            start = self._day() - timedelta(days=10)
            end = start + timedelta(days=self.random.randint(-1, 40))
            promo_type = self.random.choice([1, 1, 1, 2, 2, 2, 3, 4, 9])
            for product in self.random.sample(PRODUCTS[:10], 3):
                value = self.random.choice(["7.50", "15.00", "33.33", "120.00"])
                name, *terms = self._dent(
                    (f"Акция {product % 3}", promo_type, value, start, end), 10
                )
                rows.append((promo_id, name, terms[0], product, *terms[1:]))
        return rows

    def _receipts(self, count: int) -> tuple[list[tuple], list[tuple]]:
        headers, lines, purchase = [], [], None
        for bill_id in self.random.sample(range(2**33, 2**33 + 2 * count), count):
            if purchase is None or not self._one_in(15):
                basket_size = (
                    150
                    if self._one_in(500)
                    else self.random.choice([0, 1, 1, 2, 3, 4, 7])
                )
                basket = [
                    self._line(wide=basket_size > 100) for _ in range(basket_size)
                ]
                purchase = self.random.choice(STORE_CODES), self._time(), basket
            store, sold_at, basket = purchase
            if not self._one_in(50):
                header = self._dent((store, sold_at.date(), sold_at))
                headers.append((bill_id, *header, self._arrival(sold_at)))
            for line_no, line in enumerate(
                self.random.sample(basket, len(basket)), start=1
            ):
                other_day = self.random.choice([self._day(), None])
                day = other_day if self._one_in(30) else sold_at.date()
                lines.append((bill_id, line_no, *line, day))
        return headers, lines

    def _line(self, wide: bool) -> tuple:
        product = self.random.choice(
            PRODUCTS[: 99 if wide else self.random.choice([3, 10, 30])]
        )
        qty = self.random.choice([1, 1, 1, 2, 2, 3, 8, 0, -1, -2])
        price = Decimal(
            self.random.choice(["0.01", "10.05", "10.05", "33.35", "99.99", "-4.45"])
        )
        return self._dent(
            (product, qty, price * qty + self.random.choice([0, 0, Decimal("0.01")]))
        )

    def _coupons(self) -> list[tuple]:
        store_by_bill = {header[0]: header[1] for header in self.heads}
        rows = []
        coupon_ids = iter(self.random.sample(range(10**6), 10**5))
        for bill_id, _, product, _, _, day in self.lines:
            promo_ids = [promo[0] for promo in self.promos if promo[3] == product] or [
                99
            ]
            while self._one_in(4):
                store = (
                    self.random.choice(STORE_CODES)
                    if self._one_in(10)
                    else store_by_bill.get(bill_id)
                )
                random_code = f"c-{self.random.randrange(len(self.lines))}"
                code = (
                    self.random.choice(LEAKED_CODES)
                    if self._one_in(20)
                    else random_code
                )
                redemption = (
                    store,
                    bill_id,
                    product,
                    self.random.choice(promo_ids),
                    day,
                    code,
                )
                rows += [
                    (next(coupon_ids), *self._dent(redemption))
                ] * self.random.choice([1, 1, 1, 1, 2, 3])
        return rows

    def _traffic(self, count: int) -> list[tuple]:
        rows = []
        for _ in range(count):
            store = self.random.choice(STORE_CODES)
            read_at = self._time()
            for _ in range(self.random.randint(1, 3)):
                read_at += timedelta(minutes=self.random.choice([0, 30, 60]))
                visitors = self.random.choice([-1, 0, 1, 2, 2, 5, 8, 80])
                reading = self._dent((store, visitors, read_at.date(), read_at))
                rows += [(*reading, self._arrival(read_at))] * self.random.choice(
                    [1, 1, 1, 2]
                )
        return rows

    def _loaded(self, rows: list[tuple], day_at: int) -> list[tuple]:
        loaded_rows = [
            r for r in rows if r[day_at] != date(2021, 3, 22) and not self._one_in(400)
        ]
        return self.random.sample(loaded_rows, len(loaded_rows))

    def _source(self, rows: list[tuple], day_at: int, changed_at: int) -> list[tuple]:
        """Extract the last month of ``rows``, randomly dropping, nulling a field in or redating a few."""
        source_rows = []
        for row in map(list, rows):
            if (row[day_at] or date.max) < date(2021, 2, 22) or self._one_in(400):
                continue
            if self._one_in(300):
                row[changed_at] = None
            if self._one_in(200):
                row[day_at] = self.random.choice(
                    [date(2021, 2, 28), date(2021, 3, 1), date(2021, 4, 1)]
                )
            source_rows.append(tuple(row))
        return source_rows

    def _day(self) -> date:
        return FIRST_DAY + timedelta(days=self.random.randint(0, DAY_COUNT))

    def _time(self) -> datetime:
        day = date(2021, 3, 14) if self._one_in(30) else self._day()
        jitter_micros = self.random.choice([0, 0, 0, 1, 999_999, 1_200_000_000])
        offset = timedelta(
            minutes=30 * self.random.randrange(48), microseconds=jitter_micros
        )
        return datetime.combine(day, datetime.min.time()) + offset

    def _arrival(self, event_time: datetime) -> datetime:
        delay_seconds = self.random.choice(
            [0, 0, 0.5, 7, -1.5, 1200, 3600, 86_400, 90_000, 900_000]
        )
        return event_time + timedelta(seconds=delay_seconds)

    def _dent(self, values: tuple, null_one_in: int = 40) -> tuple:
        return tuple(None if self._one_in(null_one_in) else value for value in values)

    def _one_in(self, n: int) -> bool:
        return self.random.randrange(n) == 0


def _to_csv_line(row: tuple) -> str:
    def format_field(value: object) -> str:
        if value is None:
            return ""
        text = f"{value:%d.%m.%Y}" if isinstance(value, date) else str(value)
        needs_quotes = '"' in text or ";" in text or text.endswith("7")
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ";".join(map(format_field, row))
