"""Independent DuckDB reference queries for testing the product analyses."""

from tillhouse.plans.duckdb_sql import (
    LINES_WITH_STORE,
    MONTH_START,
    sum_counts,
    sum_money,
    rounded_quotient,
)

STORE_PRODUCT_LINES = f"""
SELECT * FROM ({LINES_WITH_STORE}) WHERE store_code IS NOT NULL AND product_id IS NOT NULL
"""

TOP_PRODUCTS_PER_STORE = f"""
SELECT store_code, month_start,
       CAST(row_number() OVER (
           PARTITION BY store_code, month_start ORDER BY turnover DESC, product_id
       ) AS INT) AS place,
       product_id, turnover, units, receipts
FROM (
    SELECT store_code, {MONTH_START} AS month_start, product_id, {sum_money("amount")} AS turnover,
           {sum_counts("qty")} AS units, count(DISTINCT bill_id) AS receipts
    FROM ({STORE_PRODUCT_LINES}) GROUP BY store_code, month_start, product_id
)
QUALIFY place <= 10
"""

PRODUCT_ABC_CLASSES = f"""
SELECT store_code, product_id, turnover, place, CAST(running AS DOUBLE) / whole AS running_share,
       CASE WHEN running - turnover < 0.80 * whole THEN 'A'
            WHEN running - turnover < 0.95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER so_far AS place, sum(turnover) OVER so_far AS running,
           sum(turnover) OVER (PARTITION BY store_code) AS whole
    FROM (
        SELECT store_code, product_id, {sum_money("amount")} AS turnover
        FROM ({STORE_PRODUCT_LINES}) GROUP BY store_code, product_id HAVING turnover > 0
    )
    WINDOW so_far AS (PARTITION BY store_code ORDER BY turnover DESC, product_id)
)
"""

_PAID_LINES = """
SELECT * FROM bills_item
WHERE product_id IS NOT NULL AND calday IS NOT NULL AND qty > 0 AND amount > 0
"""

PRICE_PERIODS = f"""
WITH daily AS (
    SELECT product_id, calday, price
    FROM (SELECT *, {rounded_quotient("amount", "qty", 2, 17)} AS price FROM ({_PAID_LINES}))
    GROUP BY product_id, calday, price
    QUALIFY row_number() OVER (
        PARTITION BY product_id, calday ORDER BY count(*) DESC, price DESC
    ) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY calday)
              - row_number() OVER (PARTITION BY product_id, price ORDER BY calday) AS run
    FROM daily
)
SELECT product_id, min(calday) AS first_day, max(calday) AS last_day, count(*) AS selling_days,
       price, lag(price) OVER (PARTITION BY product_id ORDER BY min(calday)) AS previous_price
FROM runs GROUP BY product_id, price, run
"""

RETURN_PRICE_CHECK = f"""
WITH lines AS (
    SELECT *, {rounded_quotient("amount", "qty", 2, 17)} AS price
    FROM ({STORE_PRODUCT_LINES}) WHERE amount IS NOT NULL AND sold_at IS NOT NULL
)
SELECT r.bill_id, r.line_no, r.store_code, r.product_id, r.price AS refund_price,
       s.bill_id AS sale_bill_id, s.line_no AS sale_line_no, s.price AS sale_price,
       CAST(CAST(r.price - s.price AS DECIMAL(27, 2)) * -r.qty AS DECIMAL(27, 2)) AS excess
FROM (FROM lines WHERE qty < 0) r LEFT JOIN (FROM lines WHERE qty > 0) s
  ON s.store_code = r.store_code AND s.product_id = r.product_id AND s.sold_at < r.sold_at
QUALIFY row_number() OVER (
    PARTITION BY r.bill_id, r.line_no ORDER BY s.sold_at DESC, s.bill_id DESC, s.line_no DESC
) = 1
"""

PRICE_ELASTICITY = f"""
SELECT product_id, day_count, if(abs(slope) < 1e-9, 0, slope) AS elasticity,
       if(abs(height) < 1e-9, 0, height) AS intercept, if(abs(fit) < 1e-9, 0, fit) AS r_squared
FROM (
    SELECT product_id, count(*) AS day_count, regr_slope(ln(units), ln(price)) AS slope,
           regr_intercept(ln(units), ln(price)) AS height,
           if(min(units) < max(units), regr_r2(ln(units), ln(price)), NULL) AS fit
    FROM (
        SELECT product_id, sum(qty) AS units, {rounded_quotient("sum(amount)", "sum(qty)", 2)} AS price
        FROM ({_PAID_LINES}) GROUP BY product_id, calday HAVING price > 0
    )
    GROUP BY product_id HAVING count(*) >= 20 AND max(price) >= 1.05 * min(price)
)
"""

_BASKETS = """
SELECT DISTINCT bill_id, product_id FROM bills_item WHERE qty > 0 AND product_id IS NOT NULL
"""

BASKET_PAIRS = f"""
WITH members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS reach FROM ({_BASKETS}))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       a.reach AS baskets_a, b.reach AS baskets_b,
       count(*) / a.reach AS confidence_ab, count(*) / b.reach AS confidence_ba,
       count(*) * (SELECT count(DISTINCT bill_id) FROM members) / (a.reach * b.reach) AS lift
FROM members a JOIN members b ON a.bill_id = b.bill_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.reach, b.reach HAVING count(*) >= 3
"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE members AS ({_BASKETS}),
everything AS (SELECT count(DISTINCT bill_id) AS n FROM members),
sets(items, bills) AS (
    SELECT [product_id], list(bill_id) FROM members
    GROUP BY product_id HAVING count(*) >= (SELECT greatest(10, n / 1000) FROM everything)
    UNION ALL
    SELECT list_append(items, product_id), list(bill_id)
    FROM (SELECT items, unnest(bills) AS bill_id FROM sets) JOIN members USING (bill_id)
    WHERE product_id > items[-1]
    GROUP BY items, product_id HAVING count(*) >= (SELECT greatest(10, n / 1000) FROM everything)
)
SELECT array_to_string(items, ',') AS products, CAST(len(items) AS INT) AS set_size,
       len(bills) AS baskets, len(bills) / (SELECT n FROM everything) AS support
FROM sets WHERE len(items) >= 2
"""

_RANKING_STEPS = ", ".join(f"""
    step_{step} AS MATERIALIZED (
        SELECT target AS product_id,
               0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score * share) AS score
        FROM shares JOIN step_{step - 1} USING (product_id) GROUP BY target
    )
    """ for step in range(1, 21))
ANCHOR_PRODUCT_RANK = f"""
WITH pairs AS ({BASKET_PAIRS}),
arcs AS (
    SELECT product_a AS product_id, product_b AS target, baskets FROM pairs
    UNION ALL SELECT product_b, product_a, baskets FROM pairs
),
nodes AS MATERIALIZED (
    SELECT product_id, count(*) AS neighbours, {sum_counts("baskets")} AS strength
    FROM arcs GROUP BY product_id
),
shares AS MATERIALIZED (
    SELECT product_id, target, baskets / strength AS share FROM arcs JOIN nodes USING (product_id)
),
step_0 AS (SELECT product_id, 1 / count(*) OVER () AS score FROM nodes), {_RANKING_STEPS}
SELECT * FROM nodes JOIN step_20 USING (product_id)
"""
