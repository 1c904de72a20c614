"""Explicit schemas for the warehouse tables. The library never uses schema inference."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(17, 2)
MONEY_TOTAL = DecimalType(27, 2)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and column roles.

    ``key`` identifies a row and ``day_column`` holds its business date. ``arrival_column`` is
    never null and increases, at least approximately, in arrival order.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    day_column: str | None = None
    arrival_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def external(self) -> TableSpec:
        """The spec of the upstream source table, ``<table>_ext``, which has the same schema."""
        return self.named(f"{self.name}_ext")

    def named(self, name: str) -> TableSpec:
        return replace(self, name=name)

    def with_columns(self, **types: DataType) -> TableSpec:
        return replace(self, schema=StructType([*self.schema, *columns(**types)]))

    def path_in(self, folder: str) -> str:
        return f"{folder}/{self.name}.parquet"


def columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


STORES = TableSpec(
    "stores", columns(store_code=STRING, store_name=STRING), key=("store_code",)
)

PROMO_TYPES = TableSpec(
    "promo_types", columns(promo_type_id=LONG, kind=STRING), key=("promo_type_id",)
)

PROMOS = TableSpec(
    "promos",
    columns(
        promo_id=LONG,
        promo_name=STRING,
        promo_type_id=LONG,
        product_id=LONG,
        discount_value=DecimalType(9, 2),
        starts_on=DATE,
        ends_on=DATE,
    ),
    key=("promo_id", "product_id"),
)

HEADS = TableSpec(
    "bills_head",
    columns(
        bill_id=LONG,
        store_code=STRING,
        calday=DATE,
        sold_at=TIMESTAMP_NTZ,
        received_at=TIMESTAMP_NTZ,
    ),
    key=("bill_id",),
    day_column="calday",
    arrival_column="received_at",
)

LINES = TableSpec(
    "bills_item",
    columns(
        bill_id=LONG, line_no=INT, product_id=LONG, qty=LONG, amount=MONEY, calday=DATE
    ),
    key=("bill_id", "line_no"),
    day_column="calday",
    arrival_column="bill_id",
)

COUPONS = TableSpec(
    "coupons",
    columns(
        coupon_id=LONG,
        store_code=STRING,
        bill_id=LONG,
        product_id=LONG,
        promo_id=LONG,
        calday=DATE,
        coupon_code=STRING,
    ),
    key=("coupon_id",),
    day_column="calday",
    arrival_column="coupon_id",
)

TRAFFIC = TableSpec(
    "traffic",
    columns(
        store_code=STRING,
        visitors=LONG,
        visit_date=DATE,
        read_at=TIMESTAMP_NTZ,
        received_at=TIMESTAMP_NTZ,
    ),
    day_column="visit_date",
    arrival_column="received_at",
)

FACTS = (HEADS, LINES, COUPONS, TRAFFIC)
DIMENSIONS = (STORES, PROMO_TYPES, PROMOS)

MART = TableSpec(
    "store_day_mart",
    columns(
        calday=DATE,
        store_code=STRING,
        store_name=STRING,
        turnover=MONEY,
        coupon_discount=MONEY,
        items_sold=LONG,
        receipts=LONG,
        traffic=LONG,
        promo_items=LONG,
    ),
    key=("calday", "store_code"),
    day_column="calday",
)

COUPON_FILES = TableSpec(
    "coupons_csv",
    columns(file_name=STRING, line_no=INT, line_text=STRING),
    key=("file_name", "line_no"),
)
DIMENSION_FILES = COUPON_FILES.named("dimensions_csv")

COUPON_RECORDS = TableSpec(
    "coupon_records",
    StructType(columns(file_name=STRING, line_no=INT).fields + COUPONS.schema.fields),
    key=("file_name", "line_no"),
    day_column="calday",
)

QUARANTINE = TableSpec(
    "coupon_quarantine",
    columns(file_name=STRING, line_no=INT, reason=STRING, line_text=STRING),
    key=("file_name", "line_no"),
)
