"""Independent DuckDB reference queries used to test the output of the warehouse jobs."""

from collections.abc import Mapping

from tillhouse.plans.duckdb_sql import (
    LINES_WITH_STORE,
    MART_BETWEEN,
    MART_BUILD,
    MART_FROM,
    PRICED_COUPONS,
    sum_money,
    store_report_sql,
)
from tillhouse.quality.duckdb_sql import DOUBLE_POSTED_RECEIPTS

DAY_COLUMNS = {
    "bills_head": "calday",
    "bills_item": "calday",
    "coupons": "calday",
    "traffic": "visit_date",
}
BASE_TABLES = {
    name: f"SELECT * FROM {name}"
    for name in (*DAY_COLUMNS, "stores", "promo_types", "promos")
}

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^";]*'
# In both sets of templates, @ is a placeholder for the field expression.
_VALIDATION_TEMPLATES = {
    "text": "true",
    "id": "regexp_full_match(@, '[0-9]{1,18}')",
    "value": r"regexp_full_match(@, '[0-9]{1,7}(\.[0-9]{1,2})?')",
    "date": r"regexp_full_match(@, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')"
    " AND coalesce(year(try_strptime(@, '%d.%m.%Y')) >= 1900, false)",
}
_CAST_TEMPLATES = {
    "text": "@",
    "id": "TRY_CAST(@ AS BIGINT)",
    "value": "TRY_CAST(@ AS DECIMAL(9, 2))",
    "date": "CAST(try_strptime(@, '%d.%m.%Y') AS DATE)",
}


def _build_parse_sql(relation: str, key: list[str], **column_types: str) -> str:
    fields = {name: f"f[{index}]" for index, name in enumerate(column_types, start=1)}

    def build_invalid_predicate(*types_to_check: str) -> str:
        conditions = [
            f"(@ IS NOT NULL AND NOT ({_VALIDATION_TEMPLATES[col_type]}))".replace(
                "@", fields[name]
            )
            for name, col_type in column_types.items()
            if col_type in types_to_check
        ]
        return " OR ".join(conditions) or "false"

    casts = [
        f"{_CAST_TEMPLATES[col_type].replace('@', fields[name])} AS {name}"
        for name, col_type in column_types.items()
    ]
    return f"""
    SELECT file_name, line_no, line_text, {", ".join(casts)},
           CASE WHEN coalesce(line_text, '') = '' THEN 'empty'
                WHEN NOT regexp_full_match(line_text, '({_FIELD_PATTERN})(;({_FIELD_PATTERN}))*') THEN 'quoting'
                WHEN len(f) <> {len(column_types)} THEN 'field_count'
                WHEN {" OR ".join(f"{fields[name]} IS NULL" for name in key)} THEN 'missing_id'
                WHEN {build_invalid_predicate("id", "value")} THEN 'bad_number'
                WHEN {build_invalid_predicate("date")} THEN 'bad_date' END AS reason
    FROM (
        SELECT *, [NULLIF(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
                   FOR x IN regexp_extract_all(line_text || ';', '({_FIELD_PATTERN});', 1)] AS f
        FROM {relation} WHERE line_no <> 1
    )
    """


def _build_dimension_sql(table: str, key: list[str], **column_types: str) -> str:
    lines_sql = f"(SELECT * FROM dimensions_csv WHERE file_name = '{table}.csv')"
    row_key = f"concat_ws('/', {', '.join(key)})"
    select_list = f"'{table}' AS table_name, {row_key} AS row_key, replaced, {', '.join(column_types)}"
    return f"""
    WITH file AS ({_build_parse_sql(lines_sql, key, **column_types)}),
    outcome AS (
        SELECT count(*) > 0 AND count(reason) = 0
               AND count(DISTINCT {row_key}) = count(*) AS replaced
        FROM file
    )
    SELECT {select_list} FROM file JOIN outcome ON replaced
    UNION ALL SELECT {select_list} FROM {table} JOIN outcome ON NOT replaced
    """


def _build_march_reload_sql(table: str, source: str) -> str:
    in_march = (
        f"coalesce({DAY_COLUMNS[table]} BETWEEN '2021-03-01' AND '2021-03-31', false)"
    )
    return f"""
    SELECT * FROM {table} WHERE NOT {in_march} UNION ALL SELECT * FROM ({source}) WHERE {in_march}
    """


def _with_table_overrides(overrides: Mapping[str, str], query: str) -> str:
    """Wrap ``query`` in CTEs that shadow the named tables with their override queries."""
    outer_ctes = ", ".join(f"new_{name} AS ({sql})" for name, sql in overrides.items())
    inner_ctes = ", ".join(
        f"{name} AS (SELECT * FROM new_{name})" for name in overrides
    )
    return (
        f"WITH {outer_ctes} SELECT * FROM (WITH {inner_ctes} SELECT * FROM ({query}))"
    )


def _with_days_rebuilt(overrides: Mapping[str, str], days: str) -> str:
    return f"""
    SELECT * FROM ({MART_BUILD}) WHERE calday NOT IN ({days})
    UNION ALL SELECT * FROM ({_with_table_overrides(overrides, MART_BUILD)}) WHERE calday IN ({days})
    """


def build_summary_sql(tables: Mapping[str, str]) -> str:
    def build_table_summary(name: str) -> str:
        day_expr = DAY_COLUMNS.get(name, "CAST(NULL AS DATE)")
        control_expr = {"bills_item": "amount", "traffic": "visitors"}.get(name, "0")
        default_period = "undated" if name in DAY_COLUMNS else "all"
        return f"""
        SELECT '{name}' AS table_name,
               coalesce(strftime({day_expr}, '%Y-%m'), '{default_period}') AS load_period,
               count(*) AS row_count, count(DISTINCT {day_expr}) AS day_count,
               {sum_money(control_expr)} AS control_total
        FROM ({tables[name]}) GROUP BY load_period HAVING count(*) > 0
        """

    return " UNION ALL ".join(map(build_table_summary, tables))


_COUPON_LINES = _build_parse_sql(
    "coupons_csv",
    ["coupon_id"],
    coupon_id="id",
    store_code="text",
    bill_id="id",
    product_id="id",
    promo_id="id",
    calday="date",
    coupon_code="text",
)
LOAD_COUPON_FILES = f"""
SELECT * EXCLUDE (line_text, reason) FROM ({_COUPON_LINES}) WHERE reason IS NULL
"""
COUPON_FILE_REJECTS = f"""
SELECT file_name, line_no, reason, line_text FROM ({_COUPON_LINES}) WHERE reason IS NOT NULL
"""
SOURCE_EXTERNAL_VIEW = (
    f"SELECT * EXCLUDE (file_name, line_no) FROM ({LOAD_COUPON_FILES})"
)

_DIMENSION_LISTINGS = {
    "stores": _build_dimension_sql(
        "stores", ["store_code"], store_code="text", store_name="text"
    ),
    "promo_types": _build_dimension_sql(
        "promo_types", ["promo_type_id"], promo_type_id="id", kind="text"
    ),
    "promos": _build_dimension_sql(
        "promos",
        ["promo_id", "product_id"],
        promo_id="id",
        promo_name="text",
        promo_type_id="id",
        product_id="id",
        discount_value="value",
        starts_on="date",
        ends_on="date",
    ),
}
LOAD_DIMENSIONS = " UNION ALL BY NAME ".join(
    f"({sql})" for sql in _DIMENSION_LISTINGS.values()
)

SOURCES = {name: f"SELECT * FROM {name}_ext" for name in DAY_COLUMNS}
SOURCES["coupons"] = SOURCE_EXTERNAL_VIEW
RELOADED_FACTS = {
    name: _build_march_reload_sql(name, source) for name, source in SOURCES.items()
}
RELOADED_TABLES = RELOADED_FACTS | {
    name: f"SELECT * EXCLUDE (table_name, row_key, replaced) FROM ({sql})"
    for name, sql in _DIMENSION_LISTINGS.items()
}

WAREHOUSE_FIRST_LOAD = build_summary_sql(BASE_TABLES)
LOAD_FACTS = build_summary_sql(RELOADED_FACTS)
NIGHTLY_TABLE_LOAD = build_summary_sql(RELOADED_TABLES)
LOAD_INTO_EMPTY = _with_table_overrides(
    {n: f"{sql} WHERE false" for n, sql in BASE_TABLES.items()}, NIGHTLY_TABLE_LOAD
)
LOAD_MONTH_PARTITION = RELOADED_TABLES["bills_item"]
LOAD_TRAFFIC_MONTH = RELOADED_TABLES["traffic"]
LOAD_FULL = SOURCES["bills_head"]

TABLE_CREATE = """
SELECT 'bills_head' AS table_name, 5 AS column_count, count(*) AS row_count FROM bills_head
UNION ALL VALUES ('bills_item', 6, 0), ('coupons', 7, 0), ('traffic', 5, 0), ('stores', 2, 0),
                 ('promo_types', 2, 0), ('promos', 7, 0)
"""

MART_BACKFILL = MART_BETWEEN
MART_SCAN = MART_FROM
MART_PUBLISH = MART_BUILD
MART_LOAD_DAY = _with_days_rebuilt(RELOADED_TABLES, "DATE '2021-03-21'")
MART_COMBINE_DAYS = _with_days_rebuilt(SOURCES, "DATE '2021-03-22'")
CLOSED_MONTH_CATCH_UP = _with_days_rebuilt(
    SOURCES, ", ".join(f"DATE '2021-02-{day}'" for day in range(22, 29))
)
NIGHTLY_RUN = store_report_sql(
    _with_days_rebuilt(RELOADED_TABLES, "DATE '2021-03-22'"),
    "calday BETWEEN '2021-03-01' AND '2021-03-22'",
)

_CHANGED_DAYS = " UNION ".join(f"""
    SELECT {DAY_COLUMNS[name]} FROM (
        (SELECT * FROM {name} EXCEPT ({sql})) UNION (({sql}) EXCEPT SELECT * FROM {name})
    )
    """ for name, sql in RELOADED_FACTS.items())
MART_REFRESH_CHANGED_DAYS = f"""
WITH changed AS ({_CHANGED_DAYS})
SELECT *, calday IN (SELECT * FROM changed) AS rebuilt
FROM ({_with_days_rebuilt(RELOADED_FACTS, "SELECT * FROM changed")})
"""

_REPAIRED_STORE_CODE = """
if(store_code IN (SELECT store_code FROM stores), store_code, NULLIF(translate(
    trim(store_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
), '')) AS store_code
"""
_CLEAN_HEADERS = f"""
SELECT * FROM (
    SELECT * REPLACE ({_REPAIRED_STORE_CODE}, coalesce(calday, CAST(sold_at AS DATE)) AS calday)
    FROM bills_head ANTI JOIN ({DOUBLE_POSTED_RECEIPTS}) USING (bill_id)
) WHERE store_code IS NOT NULL AND calday IS NOT NULL
"""
CLEAN_FACTS = {
    "bills_head": _CLEAN_HEADERS,
    "bills_item": f"""
    SELECT DISTINCT i.* REPLACE (h.calday AS calday)
    FROM bills_item i JOIN ({_CLEAN_HEADERS}) h ON h.bill_id = i.bill_id
    """,
    "coupons": f"""
    SELECT DISTINCT c.* REPLACE (h.calday AS calday, h.store_code AS store_code)
    FROM coupons c JOIN ({_CLEAN_HEADERS}) h ON h.bill_id = c.bill_id
    """,
    "traffic": f"""
    SELECT DISTINCT * FROM (
        SELECT * REPLACE ({_REPAIRED_STORE_CODE}, coalesce(visit_date, read_at::DATE) AS visit_date)
        FROM traffic
    ) WHERE store_code IS NOT NULL AND visit_date IS NOT NULL AND visitors >= 0
    """,
}
WAREHOUSE_CLEANSE = _with_table_overrides(CLEAN_FACTS, MART_BUILD)

MART_RESTATEMENT = f"""
SELECT coalesce(o.calday, n.calday) AS calday, coalesce(o.store_code, n.store_code) AS store_code,
       if(o.calday IS NULL, 'insert', if(n.calday IS NULL, 'delete', 'update')) AS change_type,
       o.store_name AS old_store_name, n.store_name AS new_store_name,
       o.coupon_discount AS old_coupon_discount, n.coupon_discount AS new_coupon_discount,
       o.promo_items AS old_promo_items, n.promo_items AS new_promo_items
FROM ({MART_BUILD}) o
FULL JOIN ({_with_table_overrides({name: RELOADED_TABLES[name] for name in _DIMENSION_LISTINGS}, MART_BUILD)}) n
  ON o.calday = n.calday AND o.store_code IS NOT DISTINCT FROM n.store_code
WHERE o IS DISTINCT FROM n
"""

RECEIPTS_UPSERT = """
SELECT *, 'kept' AS outcome FROM bills_head ANTI JOIN bills_head_ext USING (bill_id)
UNION ALL SELECT *, 'kept' FROM (FROM bills_head_ext INTERSECT FROM bills_head)
UNION ALL SELECT *, if(bill_id IN (SELECT bill_id FROM bills_head), 'updated', 'inserted')
FROM (FROM bills_head_ext EXCEPT FROM bills_head)
"""

STORE_NAME_HISTORY = f"""
WITH loaded AS ({RELOADED_TABLES["stores"]})
SELECT store_code, 1 AS version_no, store_name, CAST(NULL AS DATE) AS valid_from,
       CAST(NULL AS DATE) AS valid_to, true AS is_current
FROM (FROM stores INTERSECT FROM loaded)
UNION ALL
SELECT store_code, 1, store_name, NULL, DATE '2021-03-21', false
FROM (FROM stores EXCEPT FROM loaded)
UNION ALL
SELECT store_code, if(store_code IN (SELECT store_code FROM stores), 2, 1), store_name,
       DATE '2021-03-22', NULL, true
FROM (FROM loaded EXCEPT FROM stores)
"""

NET_SALES_LINES = f"""
SELECT l.bill_id, l.line_no, l.calday, l.store_code, s.store_name, l.product_id, l.qty, l.amount,
       count(c.coupon_id) AS coupon_count, {sum_money("c.discount", 17)} AS discount,
       CAST(l.amount - {sum_money("c.discount")} AS DECIMAL(17, 2)) AS net_amount
FROM ({LINES_WITH_STORE}) l
LEFT JOIN stores s ON s.store_code = l.store_code
LEFT JOIN ({PRICED_COUPONS}) c ON c.bill_id = l.bill_id AND c.line_no = l.line_no
GROUP BY l.bill_id, l.line_no, l.calday, l.store_code, s.store_name, l.product_id, l.qty, l.amount
"""
