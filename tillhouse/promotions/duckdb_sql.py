"""Independent DuckDB reference queries for testing the promotion analyses."""

from tillhouse.plans.duckdb_sql import (
    FIRST_SALE_LINES,
    LINES_WITH_STORE,
    MONTH_START,
    PRICED_COUPONS,
    sum_counts,
    sum_money,
    rounded_quotient,
)

PROMO_PERFORMANCE = f"""
WITH priced AS ({PRICED_COUPONS}),
p AS (SELECT promo_id, min(promo_name) AS promo_name, count(*) AS products FROM promos GROUP BY ALL)
SELECT p.promo_id, promo_name, products AS product_count, count(coupon_id) AS coupon_count,
       count(DISTINCT bill_id) AS receipts, count(DISTINCT store_code) AS store_count,
       {sum_money("c.discount")} AS discount,
       (SELECT {sum_money("i.amount")} FROM bills_item i SEMI JOIN
           (FROM priced WHERE priced.promo_id = p.promo_id) USING (bill_id, line_no)
       ) AS line_turnover,
       (SELECT {sum_money("i.amount")} FROM bills_item i SEMI JOIN
           (FROM priced WHERE priced.promo_id = p.promo_id) USING (bill_id)
       ) AS receipt_turnover,
       min(calday) AS first_day, max(calday) AS last_day
FROM p LEFT JOIN priced c ON c.promo_id = p.promo_id GROUP BY p.promo_id, promo_name, products
"""

PROMO_TYPE_MIX = f"""
SELECT store_code, {MONTH_START} AS month_start,
       count(*) FILTER (kind = 'fixed') AS fixed_coupons,
       count(*) FILTER (kind = 'percent') AS percent_coupons,
       {sum_money("if(kind = 'fixed', discount, 0)")} AS fixed_discount,
       {sum_money("if(kind = 'percent', discount, 0)")} AS percent_discount,
       count(*) FILTER (kind = 'fixed' AND discount < discount_value) AS capped_coupons
FROM ({PRICED_COUPONS}) GROUP BY store_code, month_start
"""

PROMO_REDEMPTION_CURVE = f"""
WITH priced AS ({PRICED_COUPONS}),
calendar AS (
    SELECT promo_id,
           CAST(unnest(generate_series(min(calday), max(calday), INTERVAL 1 DAY)) AS DATE) AS calday
    FROM priced GROUP BY promo_id
)
SELECT *, CAST(sum(coupon_count) OVER so_far AS BIGINT) AS running_coupons,
       CAST(sum(discount) OVER so_far AS DECIMAL(27, 2)) AS running_discount,
       running_coupons / sum(coupon_count) OVER (PARTITION BY promo_id) AS running_share
FROM (
    SELECT promo_id, calday, count(coupon_id) AS coupon_count, {sum_money("discount")} AS discount
    FROM calendar LEFT JOIN priced USING (promo_id, calday) GROUP BY promo_id, calday
)
WINDOW so_far AS (PARTITION BY promo_id ORDER BY calday)
"""

OFFERS = f"""
SELECT *, EXISTS (
    FROM coupons c WHERE c.promo_id = o.promo_id AND c.bill_id = o.bill_id
                     AND c.product_id = o.product_id AND c.calday = o.calday
) AS taken
FROM (
    SELECT DISTINCT promo_id, bill_id, product_id, store_code, calday
    FROM ({LINES_WITH_STORE}) JOIN promos USING (product_id)
    WHERE qty > 0 AND store_code IS NOT NULL
      AND (starts_on IS NULL OR starts_on <= calday) AND (ends_on IS NULL OR calday <= ends_on)
) o
"""

PROMO_TAKE_UP = f"""
SELECT promo_id, store_code, count(*) AS offers, count(*) FILTER (o.taken) AS taken,
       count(*) FILTER (o.taken) / count(*) AS take_up
FROM ({OFFERS}) o GROUP BY promo_id, store_code
"""

_BEFORE = "calday BETWEEN before_start AND starts_on - 1"
_DURING = "calday BETWEEN starts_on AND ends_on"
PROMO_BEFORE_DURING = f"""
SELECT promo_id, product_id, ends_on - starts_on + 1 AS day_count,
       {sum_counts(f"if({_BEFORE}, qty, 0)")} AS units_before,
       {sum_counts(f"if({_DURING}, qty, 0)")} AS units_during,
       {sum_money(f"if({_BEFORE}, amount, 0)")} AS turnover_before,
       {sum_money(f"if({_DURING}, amount, 0)")} AS turnover_during,
       if(units_before > 0, units_during / units_before, NULL) AS unit_ratio,
       coalesce(before_start >= (SELECT min(calday) FROM bills_item)
                AND ends_on <= (SELECT max(calday) FROM bills_item), false) AS fully_observed
FROM (
    SELECT *, starts_on - CAST(ends_on - starts_on + 1 AS INT) AS before_start
    FROM promos WHERE starts_on <= ends_on
) LEFT JOIN bills_item USING (product_id)
GROUP BY promo_id, product_id, starts_on, ends_on, before_start
"""

STORE_RECEIPTS = f"""
SELECT bill_id, calday, store_code, {sum_money("amount")} AS value, {sum_counts("qty")} AS items
FROM ({LINES_WITH_STORE}) WHERE store_code IS NOT NULL GROUP BY bill_id, calday, store_code
"""

COUPON_BASKET_COMPARISON = f"""
SELECT store_code, coupons_worth IS NOT NULL AS with_coupon, count(*) AS receipts,
       {sum_money("value")} AS turnover, {sum_counts("items")} AS items_sold,
       {sum_money("coupons_worth")} AS discount, {rounded_quotient("sum(value)", "count(*)", 1)} AS avg_receipt,
       list(value ORDER BY value)[(count(*) + 1) // 2] AS median_receipt
FROM ({STORE_RECEIPTS}) LEFT JOIN (
    SELECT bill_id, sum(discount) AS coupons_worth FROM ({PRICED_COUPONS}) GROUP BY bill_id
) USING (bill_id)
GROUP BY store_code, with_coupon
"""

COUPON_EXCEPTIONS = f"""
SELECT c.coupon_id, c.calday, c.store_code, c.promo_id,
       CASE WHEN c.calday IS NULL OR c.bill_id IS NULL OR c.product_id IS NULL
              OR c.promo_id IS NULL THEN 'incomplete'
            WHEN l.line_no IS NULL THEN 'no_line'
            WHEN p.promo_id IS NULL THEN 'no_promotion'
            WHEN coalesce(kind, '') NOT IN ('fixed', 'percent') THEN 'unknown_kind'
            WHEN l.amount IS NULL OR discount_value IS NULL THEN 'no_value'
            WHEN c.calday < starts_on OR c.calday > ends_on THEN 'outside_period'
            WHEN h.bill_id IS NULL THEN 'no_receipt'
            WHEN c.store_code IS DISTINCT FROM h.store_code THEN 'other_store' END AS reason,
       c.coupon_id IN (SELECT coupon_id FROM ({PRICED_COUPONS})) AS priced
FROM (SELECT DISTINCT * FROM coupons) c
LEFT JOIN ({FIRST_SALE_LINES}) l
  ON l.calday = c.calday AND l.bill_id = c.bill_id AND l.product_id = c.product_id
LEFT JOIN promos p ON p.promo_id = c.promo_id AND p.product_id = c.product_id
LEFT JOIN promo_types t ON t.promo_type_id = p.promo_type_id
LEFT JOIN bills_head h ON h.bill_id = c.bill_id AND h.calday = c.calday
WHERE reason IS NOT NULL
"""

COUPON_STACKING = f"""
SELECT * FROM (
    SELECT calday, bill_id, product_id, count(*) AS coupon_count,
           count(DISTINCT promo_id) AS promo_count, {sum_money("discount")} AS discount
    FROM ({PRICED_COUPONS}) GROUP BY calday, bill_id, product_id
) JOIN (
    SELECT calday, bill_id, product_id, {sum_counts("qty")} AS units, {sum_money("amount")} AS amount
    FROM bills_item GROUP BY calday, bill_id, product_id
) USING (calday, bill_id, product_id)
WHERE coupon_count > units
"""

CODED_USES = """
SELECT DISTINCT *, translate(
    trim(coupon_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
) AS code
FROM coupons WHERE code <> ''
"""

COUPON_CODE_REUSE = f"""
SELECT code, count(DISTINCT coupon_id) AS uses, count(DISTINCT bill_id) AS receipts,
       count(DISTINCT store_code) AS store_count, min(calday) AS first_day, max(calday) AS last_day
FROM ({CODED_USES}) GROUP BY code HAVING uses >= 2
"""

COUPON_SHARING_RINGS = f"""
WITH RECURSIVE shared AS (
    SELECT * FROM (SELECT DISTINCT bill_id, code FROM ({CODED_USES}) WHERE bill_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY code) >= 2
),
neighbours AS (
    SELECT DISTINCT a.code, b.code AS other FROM shared a JOIN shared b USING (bill_id)
),
reachable(code, other) AS (
    SELECT code, other FROM neighbours
    UNION SELECT r.code, n.other FROM reachable r JOIN neighbours n ON n.code = r.other
),
rings AS (
    SELECT r.code, min(bill_id) AS ring_id, count(DISTINCT bill_id) AS ring_receipts,
           count(DISTINCT other) AS ring_codes
    FROM reachable r JOIN shared s ON s.code = r.other GROUP BY r.code
)
SELECT DISTINCT bill_id, ring_id, ring_receipts, ring_codes FROM shared JOIN rings USING (code)
"""
