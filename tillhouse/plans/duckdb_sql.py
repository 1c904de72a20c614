"""Independent DuckDB reference SQL for testing the mart and report queries."""

from tillhouse.plans.dashboard import CHARTS
from tillhouse.plans.report import LABELS, MEASURES


def rounded_quotient(
    numerator: str, denominator: str, scale: int, precision: int = 20
) -> str:
    """Return SQL for exact division using 128-bit integers, rounding half away from zero."""
    dividend = f"CAST(CAST({numerator} AS DECIMAL(32, 4)) * 10000 AS HUGEINT)"
    divisor = f"NULLIF(CAST({denominator} AS HUGEINT) * 10000, 0)"
    magnitude = (
        f"(2 * abs({dividend}) * {10**scale} + abs({divisor})) // (2 * abs({divisor}))"
    )
    unscaled = (
        f"CAST(sign({dividend}) * sign({divisor}) * ({magnitude}) AS DECIMAL(30, 0))"
    )
    return f"CAST({unscaled} * {10**-scale} AS DECIMAL({precision}, {scale}))"


def sum_money(expr: str, precision: int = 27) -> str:
    return f"CAST(coalesce(sum({expr}), 0) AS DECIMAL({precision}, 2))"


def sum_counts(expr: str) -> str:
    return f"CAST(coalesce(sum({expr}), 0) AS BIGINT)"


MONTH_START = "CAST(date_trunc('month', calday) AS DATE)"
WEEK_START = "CAST(date_trunc('week', calday) AS DATE)"
REPORTED_DAYS = "calday BETWEEN DATE '2021-01-01' AND DATE '2021-02-28'"

LINES_WITH_STORE = """
SELECT i.bill_id, i.calday, i.* EXCLUDE (bill_id, calday), h.store_code, h.sold_at
FROM bills_item i JOIN bills_head h ON h.bill_id = i.bill_id AND h.calday = i.calday
"""

FIRST_SALE_LINES = """
SELECT * FROM bills_item WHERE qty > 0
QUALIFY row_number() OVER (PARTITION BY calday, bill_id, product_id ORDER BY line_no) = 1
"""

PRICED_COUPONS = f"""
SELECT c.*, l.line_no, l.qty, l.amount, t.kind, p.discount_value,
       CASE t.kind
           WHEN 'fixed' THEN least(p.discount_value, {rounded_quotient("l.amount", "l.qty", 2, 17)})
           ELSE {rounded_quotient("CAST(l.amount AS DECIMAL(27, 2)) * discount_value", "l.qty * 100", 2, 17)}
       END AS discount
FROM (SELECT DISTINCT * FROM coupons) c
JOIN ({FIRST_SALE_LINES}) l
  ON l.calday = c.calday AND l.bill_id = c.bill_id AND l.product_id = c.product_id
JOIN promos p ON p.promo_id = c.promo_id AND p.product_id = c.product_id
JOIN promo_types t ON t.promo_type_id = p.promo_type_id
WHERE t.kind IN ('fixed', 'percent') AND l.amount IS NOT NULL AND p.discount_value IS NOT NULL
"""

COUPON_PRICING = f"""
SELECT coupon_id, calday, store_code, bill_id, line_no, product_id, promo_id, kind, discount
FROM ({PRICED_COUPONS})
"""

DAILY_SALES = f"""
SELECT calday, store_code, {sum_money("amount", 17)} AS turnover, {sum_counts("qty")} AS items_sold,
       count(DISTINCT bill_id) AS receipts
FROM ({LINES_WITH_STORE}) GROUP BY calday, store_code
"""

DAILY_DISCOUNTS = f"""
SELECT calday, store_code, {sum_money("discount", 17)} AS coupon_discount, count(*) AS promo_items
FROM ({PRICED_COUPONS}) GROUP BY calday, store_code
"""

DAILY_TRAFFIC = f"""
SELECT visit_date AS calday, store_code, {sum_counts("visitors")} AS traffic
FROM (SELECT DISTINCT * FROM traffic) WHERE visit_date IS NOT NULL GROUP BY visit_date, store_code
"""

DAILY_MEASURES = f"""
WITH s AS ({DAILY_SALES}), d AS ({DAILY_DISCOUNTS}), t AS ({DAILY_TRAFFIC}),
k AS (
    SELECT calday, store_code FROM s
    UNION SELECT calday, store_code FROM d
    UNION SELECT calday, store_code FROM t
)
SELECT k.calday, k.store_code, coalesce(s.turnover, 0) AS turnover,
       coalesce(d.coupon_discount, 0) AS coupon_discount, coalesce(s.items_sold, 0) AS items_sold,
       coalesce(s.receipts, 0) AS receipts, coalesce(t.traffic, 0) AS traffic,
       coalesce(d.promo_items, 0) AS promo_items
FROM k
LEFT JOIN s ON s.calday = k.calday AND s.store_code IS NOT DISTINCT FROM k.store_code
LEFT JOIN d ON d.calday = k.calday AND d.store_code IS NOT DISTINCT FROM k.store_code
LEFT JOIN t ON t.calday = k.calday AND t.store_code IS NOT DISTINCT FROM k.store_code
"""

MART_BUILD = f"""
SELECT calday, store_code, store_name, m.* EXCLUDE (calday, store_code)
FROM ({DAILY_MEASURES}) m LEFT JOIN stores USING (store_code)
"""

MART_VIEW = f"""
SELECT calday AS "дата", store_code AS "Код завода", store_name AS "Завод", turnover AS "Оборот",
       coupon_discount AS "Скидки по купонам", items_sold AS "Кол-во проданных товаров",
       receipts AS "Количество чеков", m.traffic AS "Трафик",
       promo_items AS "Кол-во товаров по акции"
FROM ({MART_BUILD}) m
"""

REPORT_MEASURES = f"""
{sum_money("m.turnover")} AS turnover,
{sum_money("m.coupon_discount")} AS coupon_discount,
{sum_money("m.turnover - m.coupon_discount")} AS net_turnover,
{sum_counts("m.items_sold")} AS items_sold,
{sum_counts("m.receipts")} AS receipts,
{sum_counts("m.traffic")} AS traffic,
{sum_counts("m.promo_items")} AS promo_items,
{rounded_quotient("100 * sum(m.promo_items)", "sum(m.items_sold)", 1)} AS promo_share_pct,
{rounded_quotient("sum(m.items_sold)", "sum(m.receipts)", 2)} AS items_per_receipt,
{rounded_quotient("100 * sum(m.receipts)", "sum(m.traffic)", 2)} AS conversion_pct,
{rounded_quotient("sum(m.turnover)", "sum(m.receipts)", 1)} AS avg_receipt,
{rounded_quotient("sum(m.turnover)", "sum(m.traffic)", 1)} AS revenue_per_visitor
"""

STORE_ORDER = "store_code NULLS LAST, store_name NULLS LAST"


def store_report_sql(mart_sql: str, date_filter: str = "true") -> str:
    return f"""
    SELECT store_code, store_name, {REPORT_MEASURES} FROM ({mart_sql}) m WHERE {date_filter}
    GROUP BY store_code, store_name ORDER BY {STORE_ORDER}
    """


STORE_REPORT = store_report_sql(MART_BUILD)

_LABELLED_COLUMNS = ", ".join(f'{name} AS "{label}"' for name, label in LABELS.items())
LABELLED_REPORT = f"SELECT {_LABELLED_COLUMNS} FROM ({STORE_REPORT})"

REPORT_VIEW = f"WITH r AS ({store_report_sql(MART_BUILD, REPORTED_DAYS)})" + " UNION ALL ".join(
    f"""
    SELECT store_code, store_name, {column_no} AS column_no, '{LABELS[name]}' AS label,
           CAST({name} AS DECIMAL(27, 2)) AS measure
    FROM r
    """ for column_no, name in enumerate(MEASURES, start=3)
)

REPORT_DATE_BOUNDS = f"""
WITH requests(request, first_day, last_day) AS (
    VALUES ('none', DATE '-infinity', DATE 'infinity'),
           ('from', DATE '2021-01-31', DATE 'infinity'),
           ('to', DATE '-infinity', DATE '2021-01-30'),
           ('both', DATE '2021-01-01', DATE '2021-02-28'),
           ('reversed', DATE '2021-02-28', DATE '2021-01-01')
)
SELECT request, row_number() OVER (PARTITION BY request ORDER BY {STORE_ORDER}) AS row_no,
       store_code, store_name, {REPORT_MEASURES}
FROM ({MART_BUILD}) m JOIN requests ON calday BETWEEN first_day AND last_day
GROUP BY request, store_code, store_name
"""

GROUPING_LEVEL = """
CASE WHEN grouping(store_code) = 0 AND grouping(month_start) = 0 THEN 'store_month'
     WHEN grouping(store_code) = 0 THEN 'store'
     WHEN grouping(month_start) = 0 THEN 'month'
     ELSE 'chain' END AS grouping_level
"""

REPORT_SUBTOTALS = f"""
SELECT {GROUPING_LEVEL}, store_code, month_start, {REPORT_MEASURES}
FROM (SELECT *, {MONTH_START} AS month_start FROM ({DAILY_MEASURES})) m
GROUP BY CUBE (store_code, month_start) HAVING count(*) > 0
"""

REPORT_DAILY_TREND = f"""
SELECT calday, count(store_code) FILTER (m.receipts > 0) AS selling_stores,
       count(store_code) FILTER (m.promo_items > 0) AS coupon_stores, {REPORT_MEASURES}
FROM ({DAILY_MEASURES}) m GROUP BY calday
"""

DASHBOARD_CHARTS = f"""
WITH mart AS ({MART_BUILD}),
placed AS (
    SELECT *, 'chain' AS axis, 'all' AS position, NULL AS caption FROM mart
    UNION ALL SELECT *, 'store', store_code, store_name FROM mart
    UNION ALL SELECT *, 'day', CAST(calday AS VARCHAR), NULL FROM mart
    UNION ALL SELECT *, 'week', CAST({WEEK_START} AS VARCHAR), NULL FROM mart
    UNION ALL SELECT *, 'month', CAST({MONTH_START} AS VARCHAR), NULL FROM mart
    UNION ALL SELECT *, 'weekday', CAST(isodow(calday) AS VARCHAR), NULL FROM mart
),
totals AS (
    SELECT axis, position, caption, {REPORT_MEASURES} FROM placed m GROUP BY axis, position, caption
)
""" + " UNION ALL ".join(
    f"""
    SELECT '{chart.name}' AS chart, axis, position, caption, '{series}' AS series,
           '{LABELS[series]}' AS label, CAST({series} AS DECIMAL(27, 2)) AS value
    FROM totals WHERE axis = '{chart.axis}'
    """ for chart in CHARTS for series in chart.series
)

SOURCE_LINES_OF_MONTH = (
    f"SELECT * FROM bills_item_ext WHERE {MONTH_START} = DATE '2021-03-01'"
)

LINE_UNIT_PRICES = f"""
SELECT bill_id, line_no, {rounded_quotient("amount", "qty", 2, 17)} AS unit_price FROM bills_item
"""

COUPONS_WITH_TERMS = f"""
SELECT coupon_id, kind, discount_value, qty, amount, discount FROM ({PRICED_COUPONS})
"""

DAILY_SALES_WITH_NAMES = f"""
SELECT store_code, s.* EXCLUDE (store_code), store_name
FROM ({DAILY_SALES}) s LEFT JOIN stores USING (store_code)
"""

DAILY_RATIOS = f"""
SELECT calday, store_code, turnover - coupon_discount AS net_turnover,
       items_sold / NULLIF(receipts, 0) AS items_per_receipt,
       receipts * 100 / NULLIF(m.traffic, 0) AS conversion_pct
FROM ({DAILY_MEASURES}) m
"""

MONTHLY_LINE_TOTALS = f"""
SELECT {MONTH_START} AS month_start, count(*) AS line_count, {sum_money("amount")} AS amount
FROM bills_item GROUP BY month_start
"""

RECEIPTS_BY_TILL_DAY = """
SELECT calday, CAST(sold_at AS DATE) AS till_day, count(*) AS receipts FROM bills_head GROUP BY ALL
"""

STORE_CALENDAR = """
SELECT store_code,
       CAST(unnest(generate_series(min(calday), max(calday), INTERVAL 1 DAY)) AS DATE) AS calday
FROM bills_head GROUP BY store_code
"""

MART_BETWEEN = f"SELECT * FROM ({MART_BUILD}) WHERE {REPORTED_DAYS}"
MART_FROM = f"SELECT * FROM ({MART_BUILD}) WHERE calday >= DATE '2021-01-01'"
MART_UNTIL = f"SELECT * FROM ({MART_BUILD}) WHERE calday <= DATE '2021-02-28'"

REPORTED_STORES = f"""
SELECT store_code, store_name, count(*) AS day_count FROM ({MART_BUILD}) GROUP BY ALL
"""
REPORTED_STORES_IN_ORDER = f"{REPORTED_STORES} ORDER BY {STORE_ORDER}"


def _store_measure_sql(measure: str) -> str:
    return f"SELECT store_code, store_name, r.{measure} FROM ({STORE_REPORT}) r"


TURNOVER_BY_STORE = _store_measure_sql("turnover")
COUPON_DISCOUNT_BY_STORE = _store_measure_sql("coupon_discount")
NET_TURNOVER_BY_STORE = _store_measure_sql("net_turnover")
ITEMS_SOLD_BY_STORE = _store_measure_sql("items_sold")
RECEIPTS_BY_STORE = _store_measure_sql("receipts")
TRAFFIC_BY_STORE = _store_measure_sql("traffic")
PROMO_ITEMS_BY_STORE = _store_measure_sql("promo_items")
PROMO_SHARE_BY_STORE = _store_measure_sql("promo_share_pct")
ITEMS_PER_RECEIPT_BY_STORE = _store_measure_sql("items_per_receipt")
CONVERSION_BY_STORE = _store_measure_sql("conversion_pct")
AVG_RECEIPT_BY_STORE = _store_measure_sql("avg_receipt")
REVENUE_PER_VISITOR_BY_STORE = _store_measure_sql("revenue_per_visitor")
