"""A four-receipt test dataset and its expected mart rows, small enough to verify by hand."""

SMALL_CHAIN = {
    "stores": [
        ("S001", "Север"),
        ("S002", "Юг"),
        ("S003", "Запад"),
        ("S004", "Восток"),
    ],
    "promo_types": [(1, "fixed"), (2, "percent")],
    "promos": [(1, "Fifteen off", 1, 10, "15.00"), (2, "Ten percent", 2, 20, "10.00")],
    "bills_head": [
        (1, "S001", "2021-01-31"),
        (2, "S001", "2021-01-31"),
        (3, "S001", "2021-02-01"),
        (4, "S002", "2021-02-01"),
    ],
    "bills_item": [
        (1, 1, 10, 2, "200.00", "2021-01-31"),
        (1, 2, 20, 1, "50.00", "2021-01-31"),
        (1, 3, 20, 1, "60.00", "2021-01-31"),
        (2, 1, 30, 4, "90.50", "2021-01-31"),
        (3, 1, 30, 8, "100.00", "2021-02-01"),
        (4, 1, 10, 1, "12.25", "2021-02-01"),
    ],
    "coupons": [
        (1, "S001", 1, 10, 1, "2021-01-31"),
        (2, "S001", 1, 20, 2, "2021-01-31"),
        (3, "S002", 4, 10, 1, "2021-02-01"),
        (4, "S001", 99, 10, 1, "2021-02-01"),
    ],
    "traffic": [
        ("S001", 6, "2021-01-31"),
        ("S001", 4, "2021-01-31"),
        ("S001", 22, "2021-02-01"),
        ("S003", 7, "2021-02-01"),
    ],
}

SMALL_MART = [
    "2021-01-31 S001 Север 400.50 20.00 8 2 10 2",
    "2021-02-01 S001 Север 100.00 0.00 8 1 22 0",
    "2021-02-01 S002 Юг 12.25 12.25 1 1 0 1",
    "2021-02-01 S003 Запад 0.00 0.00 0 0 7 0",
]
