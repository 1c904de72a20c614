"""Independent DuckDB reference queries used to test the data-quality checks."""

from tillhouse.plans.duckdb_sql import DAILY_MEASURES, sum_counts, sum_money

EXTRACT_DIFF = """
SELECT bill_id, line_no,
       CASE WHEN o.calday IS NULL THEN 'insert' WHEN n.calday IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       o.product_id AS old_product_id, n.product_id AS new_product_id,
       o.qty AS old_qty, n.qty AS new_qty, o.amount AS old_amount, n.amount AS new_amount,
       o.calday AS old_calday, n.calday AS new_calday
FROM (FROM bills_item WHERE calday >= '2021-02-22') o
FULL JOIN (FROM bills_item_ext WHERE calday >= '2021-02-22') n USING (bill_id, line_no)
WHERE o.product_id IS DISTINCT FROM n.product_id OR o.qty IS DISTINCT FROM n.qty
   OR o.amount IS DISTINCT FROM n.amount OR o.calday IS DISTINCT FROM n.calday
"""


def _sales_entries_sql(side: str, suffix: str) -> str:
    return f"""
    SELECT calday, store_code, amount AS {side}_amount, bill_id AS {side}_bill
    FROM bills_item{suffix} JOIN bills_head{suffix} USING (bill_id, calday)
    UNION ALL BY NAME
    SELECT visit_date AS calday, store_code, visitors AS {side}_visitors
    FROM (SELECT DISTINCT * FROM traffic{suffix})
    """


CLOSED_MONTH_DRIFT = f"""
SELECT calday, store_code,
       {sum_money("stored_amount", 17)} AS stored_turnover,
       {sum_money("source_amount", 17)} AS source_turnover,
       count(DISTINCT stored_bill) AS stored_receipts,
       count(DISTINCT source_bill) AS source_receipts,
       {sum_counts("stored_visitors")} AS stored_traffic,
       {sum_counts("source_visitors")} AS source_traffic
FROM ({_sales_entries_sql("stored", "")} UNION ALL BY NAME {_sales_entries_sql("source", "_ext")})
WHERE calday BETWEEN '2021-02-22' AND '2021-02-28'
GROUP BY calday, store_code
HAVING stored_turnover <> source_turnover OR stored_receipts <> source_receipts
    OR stored_traffic <> source_traffic
"""

_UNKNOWN_STORE = "NOT EXISTS (FROM stores s WHERE s.store_code = t.store_code)"
_RULES = [
    ("bills_head", "no_day", "calday IS NULL"),
    ("bills_head", "unknown_store", _UNKNOWN_STORE),
    ("bills_head", "no_lines", "bill_id NOT IN (SELECT bill_id FROM bills_item)"),
    ("bills_item", "no_day", "calday IS NULL"),
    ("bills_item", "no_head", "bill_id NOT IN (SELECT bill_id FROM bills_head)"),
    (
        "bills_item",
        "other_day",
        "EXISTS (FROM bills_head h WHERE h.bill_id = t.bill_id AND h.calday <> t.calday)",
    ),
    (
        "bills_item",
        "missing_value",
        "product_id IS NULL OR qty IS NULL OR amount IS NULL",
    ),
    ("coupons", "no_day", "calday IS NULL"),
    ("coupons", "unknown_store", _UNKNOWN_STORE),
    ("coupons", "repeated", "row_number() OVER (PARTITION BY t) > 1"),
    ("traffic", "no_day", "visit_date IS NULL"),
    ("traffic", "unknown_store", _UNKNOWN_STORE),
    ("traffic", "repeated", "row_number() OVER (PARTITION BY t) > 1"),
    ("traffic", "bad_count", "visitors IS NULL OR visitors < 0"),
]
FACT_QUALITY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule_name, count(*) AS checked_rows,
           count(*) FILTER (broken) AS failed_rows
    FROM (SELECT {failure_condition} AS broken FROM {table} t)
    """ for table, rule, failure_condition in _RULES)

MART_RECONCILIATION = f"""
SELECT calday, {sum_money("amount")} AS line_amount, {sum_money("headless")} AS headless_amount,
       {sum_money("misdated")} AS misdated_amount, {sum_money("turnover")} AS mart_turnover,
       count(coupon_id) AS coupon_rows, count(DISTINCT coupon_id) AS distinct_coupons,
       {sum_counts("promo_items")} AS mart_promo_items, {sum_counts("visitors")} AS raw_visitors,
       {sum_counts("e.traffic")} AS mart_traffic
FROM (
    SELECT i.calday, amount, if(h.bill_id IS NULL, amount, 0) AS headless,
           if(h.bill_id IS NOT NULL AND h.calday IS DISTINCT FROM i.calday, amount, 0) AS misdated
    FROM bills_item i LEFT JOIN bills_head h ON h.bill_id = i.bill_id
    UNION ALL BY NAME SELECT calday, coupon_id FROM coupons
    UNION ALL BY NAME SELECT visit_date AS calday, visitors FROM traffic
    UNION ALL BY NAME ({DAILY_MEASURES})
) e
WHERE calday IS NOT NULL GROUP BY calday
"""

DOUBLE_POSTED_RECEIPTS = f"""
SELECT bill_id,
       first_value(bill_id) OVER (
           PARTITION BY store_code, sold_at, content ORDER BY received_at, bill_id
       ) AS original_bill_id,
       store_code, sold_at, line_count, amount
FROM bills_head JOIN (
    SELECT bill_id, count(*) AS line_count, {sum_money("i.amount")} AS amount,
           list_sort(list(concat(product_id, '/', qty, '/', i.amount))) AS content
    FROM bills_item i GROUP BY bill_id
) USING (bill_id)
WHERE store_code IS NOT NULL AND sold_at IS NOT NULL
QUALIFY bill_id <> original_bill_id
"""

ARRIVAL_DELAYS = """
SELECT store_code, count(*) AS receipts,
       count(*) FILTER (received_at >= calday + TIME '23:50') AS missed_night,
       count(*) FILTER (received_at >= last_day(calday) + TIME '23:50') AS missed_month,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM (
    SELECT *, CAST(floor((epoch_us(received_at) - epoch_us(sold_at)) / 1e6) AS BIGINT) AS delay
    FROM bills_head WHERE store_code IS NOT NULL AND calday IS NOT NULL AND sold_at IS NOT NULL
)
GROUP BY store_code
"""
