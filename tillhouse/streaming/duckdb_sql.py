"""Independent DuckDB batch reference queries for testing the streaming jobs' final results."""

from tillhouse.jobs.duckdb_sql import SOURCE_EXTERNAL_VIEW
from tillhouse.plans.duckdb_sql import MART_BUILD, PRICED_COUPONS, sum_counts, sum_money
from tillhouse.promotions.duckdb_sql import CODED_USES
from tillhouse.stores.duckdb_sql import CONVERSION, VISITS_AND_SALES

STREAM_MART_UPSERT = MART_BUILD

STREAM_COUPON_FILES = f"SELECT DISTINCT * FROM ({SOURCE_EXTERNAL_VIEW})"

STREAM_PROMO_SPEND = f"""
SELECT c.promo_id, c.calday, count(discount) AS priced_coupons,
       count(*) - count(discount) AS unpriced_coupons, {sum_money("p.discount")} AS discount
FROM (SELECT DISTINCT * FROM coupons) c LEFT JOIN ({PRICED_COUPONS}) p USING (coupon_id)
WHERE c.promo_id IS NOT NULL AND c.calday IS NOT NULL GROUP BY c.promo_id, c.calday
"""

STREAM_CODE_REUSE_ALERTS = f"""
SELECT coupon_id, code, min(coupon_id) OVER (PARTITION BY code) AS first_coupon_id,
       row_number() OVER (PARTITION BY code ORDER BY coupon_id) AS use_no, store_code, calday
FROM ({CODED_USES}) QUALIFY use_no > 1
"""

STREAM_HOURLY_TRAFFIC = f"""
SELECT store_code, date_trunc('hour', read_at) AS hour_start, count(*) AS readings,
       count(*) FILTER (t.visitors IS NULL OR t.visitors < 0) AS bad_readings,
       {sum_counts("greatest(t.visitors, 0)")} AS visitors
FROM (SELECT DISTINCT * FROM traffic) t
WHERE store_code IS NOT NULL AND read_at IS NOT NULL GROUP BY store_code, hour_start
"""

STREAM_SLIDING_CONVERSION = f"""
SELECT store_code, date_trunc('hour', time) - to_hours(back) AS window_start, {CONVERSION}
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM ({VISITS_AND_SALES}))
GROUP BY store_code, window_start
"""

STREAM_RECEIPT_TOTALS = f"""
SELECT bill_id, calday,
       CASE WHEN count(received_at) = 0 THEN 'no_head' WHEN count(line_no) = 0 THEN 'no_lines'
            ELSE 'matched' END AS status,
       store_code, count(line_no) AS line_count, {sum_counts("qty")} AS items,
       {sum_money("amount")} AS amount
FROM (FROM bills_head FULL JOIN bills_item USING (bill_id, calday))
WHERE calday IS NOT NULL GROUP BY bill_id, calday, store_code
"""

STREAM_TRADING_SESSIONS = """
SELECT store_code, min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at, count(*) AS receipts
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY store_code ORDER BY sold_at) AS spell
    FROM (
        SELECT *, sold_at - INTERVAL 30 MINUTE
                  > lag(sold_at) OVER (PARTITION BY store_code ORDER BY sold_at) AS after_pause
        FROM bills_head WHERE store_code IS NOT NULL AND sold_at IS NOT NULL
    )
)
GROUP BY store_code, spell
"""

STREAM_LATE_RECEIPTS = """
SELECT *, max(sold_at) OVER (
    PARTITION BY store_code ORDER BY received_at, bill_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) AS newest_sold_at
FROM bills_head WHERE store_code IS NOT NULL
QUALIFY sold_at < newest_sold_at - INTERVAL 24 HOUR
"""
