"""DuckDB reference SQL for the history queries."""

from shelfcast.plans.shop_sql import CORRECTED_DAYS, DAYS, REQUESTS

DAILY_HISTORY_BUILD = f"""
WITH {DAYS}
SELECT days.*, reports
FROM days JOIN (SELECT sku, date, count(*) AS reports FROM reports GROUP BY ALL) USING (sku, date)
"""

HISTORY_CORRECTIONS_MERGE = f"WITH {CORRECTED_DAYS} SELECT * FROM corrected"

HISTORY_DATE_SPINE = f"""
WITH {DAYS},
spine AS (
    SELECT sku, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM days GROUP BY sku
),
missing AS (SELECT * FROM spine ANTI JOIN days USING (sku, date))
SELECT *, false AS is_filled FROM days
UNION ALL
SELECT m.date, m.sku, 0, 0, 0, r.price, true
FROM missing m ASOF LEFT JOIN (SELECT * FROM days WHERE is_promo = 0 AND price IS NOT NULL) r
  ON m.sku = r.sku AND m.date > r.date
"""

SKU_HISTORY_VIEW = f"""
WITH {DAYS}, {REQUESTS}
SELECT sku, count(date) AS days,
       coalesce(list(struct_pack(date, sales, is_promo, discount, price) ORDER BY date)
                FILTER (date IS NOT NULL), []) AS history
FROM (SELECT DISTINCT sku FROM promos) LEFT JOIN days USING (sku)
GROUP BY sku
"""

HISTORY_COVERAGE_BY_SKU = f"""
WITH {DAYS}
SELECT sku, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
       count(*) FILTER (sales IS NULL) AS null_sales_days,
       count(*) FILTER (sales = 0) AS zero_sales_days,
       max(date) - min(date) + 1 - count(*) AS missing_days,
       ((SELECT max(date) FROM days) - max(date))::INT AS stale_days,
       max(date) >= min(date) + INTERVAL 6 MONTH AS has_six_months,
       has_six_months AND missing_days = 0 AS is_ready
FROM days GROUP BY sku
"""

HISTORY_GAP_RANGES = f"""
SELECT sku, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS gap_days
FROM (SELECT *, date - (row_number() OVER (PARTITION BY sku ORDER BY date))::INT AS gap
      FROM ({HISTORY_DATE_SPINE}) WHERE is_filled)
GROUP BY sku, gap
"""

HISTORY_REPEATED_DAYS = f"""
WITH {DAYS}
SELECT sku, date, count(*) AS raw_rows, count(DISTINCT record_id) AS reports,
       sum(h.sales)::BIGINT AS raw_sales, max(days.sales) AS merged_sales,
       greatest(count(DISTINCT h.is_promo), count(DISTINCT h.discount), count(DISTINCT h.price)) > 1
           AS has_conflict
FROM sales_history h JOIN days USING (sku, date)
GROUP BY sku, date HAVING count(*) > 1
"""

_INVALID_PROMO_FLAG = "(is_promo IN (0, 1)) IS NOT TRUE"
_INVALID_DISCOUNT = "(discount BETWEEN 0 AND 50) IS NOT TRUE"
_DISCOUNT_WITHOUT_PROMO = "discount > 0 AND is_promo IS DISTINCT FROM 1"

HISTORY_READINESS_REPORT = f"""
WITH {DAYS},
coverage AS ({HISTORY_COVERAGE_BY_SKU}),
checks(check_name, checked, failed) AS (
    SELECT 'missing_key', count(*), count(*) FILTER (sku IS NULL OR date IS NULL) FROM reports
    UNION ALL
    SELECT 'repeated_day', count(*), (SELECT count(*) FROM ({HISTORY_REPEATED_DAYS})) FROM days
    UNION ALL SELECT 'promo_flag', count(*), count(*) FILTER ({_INVALID_PROMO_FLAG}) FROM days
    UNION ALL SELECT 'discount_range', count(*), count(*) FILTER ({_INVALID_DISCOUNT}) FROM days
    UNION ALL SELECT 'unmarked_promo', count(*), count(*) FILTER ({_DISCOUNT_WITHOUT_PROMO}) FROM days
    UNION ALL SELECT 'short_history', count(*), count(*) FILTER (NOT has_six_months) FROM coverage
    UNION ALL SELECT 'gaps', count(*), count(*) FILTER (missing_days > 0) FROM coverage
    UNION ALL SELECT 'few_skus', 1, (count(*) < 3)::BIGINT FROM coverage
)
SELECT *, failed = 0 AS passed FROM checks
"""

HISTORY_VALUE_VIOLATIONS = " UNION ".join(
    f"SELECT record_id, '{rule}' AS rule, sku, date FROM sales_history WHERE {condition}"
    for rule, condition in {
        "missing_sku": "sku IS NULL",
        "missing_date": "date IS NULL",
        "missing_sales": "sales IS NULL",
        "missing_price": "price IS NULL",
        "negative_sales": "sales < 0",
        "bad_flag": _INVALID_PROMO_FLAG,
        "bad_discount": _INVALID_DISCOUNT,
        "unmarked_promo": _DISCOUNT_WITHOUT_PROMO,
    }.items()
)

LATE_ARRIVAL_PROFILE = """
SELECT date, count(*) AS reports, count(*) FILTER (delay > 1) AS late_reports,
       max(delay)::INT AS max_delay, coalesce(sum(sales), 0)::BIGINT AS final_sales,
       coalesce(sum(sales) FILTER (delay <= 1), 0)::BIGINT AS sales_by_day_1,
       coalesce(sum(sales) FILTER (delay <= 7), 0)::BIGINT AS sales_by_day_7,
       count(DISTINCT sku) FILTER (delay > 1) AS late_skus
FROM (SELECT DISTINCT *, loaded_at::DATE - date AS delay FROM sales_history)
WHERE sku IS NOT NULL AND date IS NOT NULL
GROUP BY date
"""

PROMO_PRICE_CHECK = f"""
WITH {DAYS},
priced AS (
    SELECT p.sku, p.date, p.price, p.discount, r.price AS base_price,
           r.price * (1 - p.discount / 100) AS expected_price
    FROM (SELECT * FROM days WHERE is_promo = 1) p
    ASOF LEFT JOIN (SELECT * FROM days WHERE is_promo = 0 AND price > 0) r
      ON p.sku = r.sku AND p.date > r.date
)
SELECT *, CASE WHEN price IS NULL OR expected_price IS NULL THEN 'unknown'
               WHEN round(abs(price - expected_price), 6) <= round(base_price / 100, 6) THEN 'ok'
               WHEN price > expected_price THEN 'too_high' ELSE 'too_low' END AS status
FROM priced
"""

SALES_SPIKE_FLAGS = f"""
WITH {DAYS}
SELECT sku, date, sales, avg(sales) OVER w AS rolling_mean_7,
       stddev_samp(sales) OVER w AS rolling_std_7,
       (sales - rolling_mean_7) / rolling_std_7 AS z_score,
       is_promo IS NOT DISTINCT FROM 1 AS on_promo
FROM days
WINDOW w AS (PARTITION BY sku ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(sales) OVER w = 7 AND min(sales) OVER w < max(sales) OVER w
    AND round(abs(z_score), 6) > 3
"""

ZERO_SALES_RUNS = f"""
WITH {DAYS},
runs AS (
    SELECT sku, min(date) AS run_start, max(date) AS run_end, count(*)::INT AS run_days,
           (count(*) FILTER (is_promo = 1))::INT AS promo_days
    FROM (SELECT *, date - (row_number() OVER (PARTITION BY sku ORDER BY date))::INT AS run
          FROM days WHERE sales = 0)
    GROUP BY sku, run
)
SELECT runs.*, avg(sales) AS prior_mean, avg(sales) * any_value(run_days) AS lost_sales
FROM runs LEFT JOIN days ON days.sku = runs.sku AND date BETWEEN run_start - 28 AND run_start - 1
GROUP BY ALL
"""
