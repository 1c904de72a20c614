"""Independent DuckDB reference queries for testing the store analyses."""

from tillhouse.plans.duckdb_sql import (
    DAILY_MEASURES,
    DAILY_SALES,
    MONTH_START,
    REPORT_MEASURES,
    WEEK_START,
    sum_counts,
    sum_money,
    rounded_quotient,
)

_STORE_DAYS = f"SELECT * FROM ({DAILY_MEASURES}) WHERE store_code IS NOT NULL"

REPORT_WEEKLY_CHANGE = f"""
WITH weeks AS (
    SELECT store_code, {WEEK_START} AS week_start, {REPORT_MEASURES}
    FROM ({_STORE_DAYS}) m GROUP BY store_code, week_start
)
SELECT w.store_code, w.week_start, w.net_turnover, w.coupon_discount, w.traffic,
       CAST(w.net_turnover AS DOUBLE) / NULLIF(b.net_turnover, 0) AS net_turnover_ratio,
       CAST(w.coupon_discount AS DOUBLE) / NULLIF(b.coupon_discount, 0) AS discount_ratio,
       w.traffic / NULLIF(b.traffic, 0) AS traffic_ratio
FROM weeks w LEFT JOIN weeks b ON b.store_code = w.store_code AND b.week_start = w.week_start - 7
"""

_IN_MONTH = "m.calday >= date_trunc('month', d.calday)"
_IN_WEEK = "m.calday >= d.calday - 6"
REPORT_RUNNING_TOTALS = f"""
WITH m AS ({_STORE_DAYS}),
d AS (
    SELECT store_code,
           CAST(unnest(generate_series(min(calday), max(calday), INTERVAL 1 DAY)) AS DATE) AS calday
    FROM m GROUP BY store_code
)
SELECT *, {rounded_quotient("100 * week_receipts", "week_traffic", 2)} AS week_conversion_pct FROM (
    SELECT d.store_code, d.calday,
           {sum_money("if(m.calday = d.calday, m.turnover, 0)", 17)} AS turnover,
           {sum_money(f"if({_IN_MONTH}, m.turnover, 0)")} AS month_turnover,
           {sum_money(f"if({_IN_MONTH}, m.coupon_discount, 0)")} AS month_discount,
           {sum_counts(f"if({_IN_WEEK}, m.receipts, 0)")} AS week_receipts,
           {sum_counts(f"if({_IN_WEEK}, m.traffic, 0)")} AS week_traffic
    FROM d JOIN m ON m.store_code = d.store_code AND m.calday <= d.calday
    GROUP BY d.store_code, d.calday
)
"""

STORE_RANKING = f"""
WITH months AS (
    SELECT {MONTH_START} AS month_start, store_code, {REPORT_MEASURES}
    FROM ({_STORE_DAYS}) m GROUP BY month_start, store_code HAVING sum(m.receipts) > 0
),
ranked AS (
    SELECT s.month_start, s.store_code, s.net_turnover, s.conversion_pct,
           1 + count(*) FILTER (o.net_turnover > s.net_turnover) AS turnover_rank,
           if(s.conversion_pct IS NULL, NULL,
              1 + count(*) FILTER (o.conversion_pct > s.conversion_pct)) AS conversion_rank
    FROM months s JOIN months o ON o.month_start = s.month_start
    GROUP BY s.month_start, s.store_code, s.net_turnover, s.conversion_pct
)
SELECT r.*, b.turnover_rank - r.turnover_rank AS places_gained
FROM ranked r LEFT JOIN ranked b
  ON b.store_code = r.store_code AND b.month_start = r.month_start - INTERVAL 1 MONTH
"""

LIKE_FOR_LIKE_GROWTH = f"""
WITH days AS (FROM ({_STORE_DAYS}) m WHERE turnover > 0 AND receipts > 0 AND m.traffic > 0)
SELECT d.store_code, CAST(date_trunc('month', d.calday) AS DATE) AS month_start,
       count(*) AS day_pairs, {sum_money("d.turnover")} AS turnover,
       {sum_money("b.turnover")} AS base_turnover,
       CAST(sum(d.turnover) AS DOUBLE) / sum(b.turnover) AS turnover_factor,
       sum(d.traffic) / sum(b.traffic) AS traffic_factor,
       (sum(d.receipts) / sum(d.traffic)) / (sum(b.receipts) / sum(b.traffic)) AS conversion_factor,
       (CAST(sum(d.turnover) AS DOUBLE) / sum(d.receipts))
           / (CAST(sum(b.turnover) AS DOUBLE) / sum(b.receipts)) AS receipt_factor
FROM days d JOIN days b ON b.store_code = d.store_code AND b.calday = d.calday - 28
GROUP BY d.store_code, month_start
"""

STORE_DAY_ANOMALIES = f"""
WITH days AS (
    SELECT *, count(*) OVER weekday AS n,
           median(CAST(turnover AS DECIMAL(25, 4))) OVER weekday AS usual
    FROM ({DAILY_SALES}) WHERE store_code IS NOT NULL
    WINDOW weekday AS (PARTITION BY store_code, isodow(calday))
),
spread AS (
    SELECT *, median(abs(turnover - usual)) OVER (PARTITION BY store_code, isodow(calday)) AS mad
    FROM days
)
SELECT store_code, calday, turnover, CAST(usual AS DOUBLE) AS usual_turnover,
       CAST(mad AS DOUBLE) AS usual_deviation, CAST(turnover - usual AS DOUBLE) / mad AS score
FROM spread WHERE n >= 8 AND mad > 0 AND abs(turnover - usual) > 5 * mad
"""

VISITS_AND_SALES = """
SELECT * FROM (
    SELECT store_code, sold_at AS time, 1 AS receipt, 0 AS visits FROM bills_head
    UNION ALL SELECT store_code, read_at, 0, visitors FROM (SELECT DISTINCT * FROM traffic)
) WHERE store_code IS NOT NULL AND time IS NOT NULL
"""

CONVERSION = f"""
{sum_counts("receipt")} AS receipts, {sum_counts("visits")} AS visitors,
{rounded_quotient("100 * sum(receipt)", "sum(visits)", 2)} AS conversion_pct
"""

HOURLY_CONVERSION = f"""
SELECT store_code, CAST(isodow(time) AS INT) AS weekday_no, CAST(hour(time) AS INT) AS hour_of_day,
       {CONVERSION}
FROM ({VISITS_AND_SALES}) GROUP BY store_code, weekday_no, hour_of_day
"""

PEAK_TRAFFIC_HOUR = f"""
SELECT store_code, CAST(read_at AS DATE) AS read_day,
       first(read_at ORDER BY hour_load DESC, read_at) AS peak_end,
       CAST(max(hour_load) AS BIGINT) AS peak_visitors, {sum_counts("visitors")} AS day_visitors
FROM (
    SELECT *, sum(visitors) OVER (
        PARTITION BY store_code ORDER BY epoch_us(read_at)
        RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
    ) AS hour_load
    FROM (SELECT DISTINCT * FROM traffic)
    WHERE store_code IS NOT NULL AND read_at IS NOT NULL AND visitors >= 0
)
GROUP BY store_code, read_day
"""

COUNTER_OUTAGES = f"""
WITH blind AS (FROM ({_STORE_DAYS}) m WHERE receipts > 0 AND m.traffic <= 0),
starts AS (
    SELECT store_code, calday AS first_day FROM blind b
    WHERE NOT EXISTS (FROM blind p WHERE p.store_code = b.store_code AND p.calday = b.calday - 1)
)
SELECT b.store_code, first_day, max(calday) AS last_day, count(*) AS day_count,
       {sum_counts("receipts")} AS receipts, {sum_money("turnover")} AS turnover
FROM blind b ASOF JOIN starts s ON s.store_code = b.store_code AND b.calday >= s.first_day
GROUP BY b.store_code, first_day
"""

_FITTING_STEPS = ", ".join(f"""
    store_{step} AS MATERIALIZED (
        SELECT store_code, sum(o.traffic) / sum(factor) AS factor
        FROM observed o JOIN day_{step - 1} USING (calday) GROUP BY store_code
    ),
    day_{step} AS MATERIALIZED (
        SELECT calday, sum(o.traffic) / sum(factor) AS factor
        FROM observed o JOIN store_{step} USING (store_code) GROUP BY calday
    )
    """ for step in range(1, 21))
TRAFFIC_GAP_FILL = f"""
WITH m AS ({_STORE_DAYS}), observed AS MATERIALIZED (FROM m WHERE m.traffic > 0),
day_0 AS (SELECT DISTINCT calday, 1e0 AS factor FROM observed), {_FITTING_STEPS}
SELECT store_code, calday, receipts, s.factor * d.factor AS estimated_traffic
FROM m LEFT JOIN store_20 s USING (store_code) LEFT JOIN day_20 d USING (calday)
WHERE receipts > 0 AND m.traffic <= 0
"""
