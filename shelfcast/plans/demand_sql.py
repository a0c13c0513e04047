"""DuckDB reference SQL for the demand queries."""

from shelfcast.plans.shop_sql import DAYS, IS_HOLIDAY, IS_SCHEDULED, REQUESTS

_EPISODE_DAYS = """
episode_days AS (
    SELECT *, date - (row_number() OVER (PARTITION BY sku ORDER BY date))::INT AS episode
    FROM days WHERE is_promo = 1
)"""

PROMO_EPISODE_UPLIFT = f"""
WITH {DAYS}, {_EPISODE_DAYS},
episodes AS (
    SELECT sku, min(date) AS promo_start, max(date) AS promo_end, count(*)::INT AS promo_days,
           sum(sales)::BIGINT AS promo_sales, avg(discount) AS mean_discount, avg(sales) AS during
    FROM episode_days GROUP BY sku, episode
),
framed AS (
    SELECT e.*, avg(sales) FILTER (date < promo_start) AS baseline,
           avg(sales) FILTER (date > promo_end) AS afterwards
    FROM episodes e LEFT JOIN (SELECT * FROM days WHERE is_promo = 0) r
      ON r.sku = e.sku AND date BETWEEN promo_start - 28 AND promo_end + 7
    GROUP BY ALL
)
SELECT * EXCLUDE (during, afterwards), if(baseline > 0, during / baseline, NULL) AS lift,
       if(baseline > 0, afterwards / baseline, NULL) AS after_ratio
FROM framed
"""

PROMO_LIFT_BY_DISCOUNT = f"""
WITH {DAYS},
compared AS (
    SELECT *, avg(if(is_promo = 0, sales, NULL)) OVER (PARTITION BY sku, isodow(date)) AS baseline
    FROM days WHERE sales IS NOT NULL
)
SELECT (floor(discount / 5) * 5)::INT AS discount_band, count(*) AS promo_days,
       count(DISTINCT sku) AS skus, sum(sales)::BIGINT AS promo_sales,
       sum(baseline) AS baseline_sales, sum(sales) / sum(baseline) AS lift,
       sum(baseline * (1 + 2 * discount / 100)) / sum(baseline) AS rule_lift
FROM compared WHERE is_promo = 1 AND discount BETWEEN 0 AND 50 AND baseline > 0
GROUP BY discount_band
"""

PROMO_CALENDAR_ADHERENCE = f"""
WITH {DAYS}
SELECT sku, count(*) FILTER (due AND ran) AS kept_days,
       count(*) FILTER (due AND NOT ran) AS skipped_days,
       count(*) FILTER (ran AND NOT due) AS extra_days,
       count(*) FILTER (NOT due AND NOT ran) AS regular_days,
       kept_days / nullif(kept_days + skipped_days + extra_days, 0) AS adherence
FROM (SELECT sku, {IS_SCHEDULED} AS due, is_promo IS NOT DISTINCT FROM 1 AS ran FROM days)
GROUP BY sku
"""

PROMO_RECENCY_FEATURES = f"""
WITH {DAYS}, {_EPISODE_DAYS},
numbered AS (
    SELECT sku, date, row_number() OVER (PARTITION BY sku, episode ORDER BY date) AS day_no
    FROM episode_days
)
SELECT d.sku, d.date,
       (min(d.date - p.date) FILTER (p.date <= d.date))::INT AS days_since_last_promo,
       (min(p.date - d.date) FILTER (p.date >= d.date))::INT AS days_to_next_promo,
       coalesce(max(day_no) FILTER (p.date = d.date), 0)::INT AS promo_day_no,
       (count(*) FILTER (d.date - p.date BETWEEN 1 AND 28))::INT AS promo_days_28
FROM days d LEFT JOIN numbered p ON p.sku = d.sku GROUP BY d.sku, d.date
"""

PLANNED_VS_ACTUAL_PROMOS = f"""
WITH {DAYS}, {REQUESTS},
counted AS (
    SELECT request_id, item_ix, p.sku,
           greatest(promo_end - promo_start + 1, 0)::INT AS planned_days,
           count(date)::INT AS recorded_days, (count(*) FILTER (is_promo = 1))::INT AS promo_days,
           (count(*) FILTER (is_promo = 1 AND d.discount = p.discount))::INT AS same_discount_days,
           sum(sales)::BIGINT AS actual_sales
    FROM promos p LEFT JOIN days d ON d.sku = p.sku AND date BETWEEN promo_start AND promo_end
    GROUP BY ALL
)
SELECT *, CASE WHEN recorded_days = 0 THEN 'no_data' WHEN promo_days = 0 THEN 'not_run'
               WHEN promo_days = planned_days THEN 'run' ELSE 'partly_run' END AS outcome
FROM counted
"""

CALENDAR_DEMAND_INDICES = f"""
WITH {DAYS},
regular AS (
    SELECT *, avg(sales) OVER (PARTITION BY sku) AS overall
    FROM days WHERE is_promo = 0 AND sales IS NOT NULL
)
SELECT sku, factor, level, count(*) AS days, avg(sales) AS mean_sales,
       if(max(overall) > 0, avg(sales) / max(overall), NULL) AS demand_index
FROM (SELECT *, unnest(['month', 'day_of_week', 'is_holiday']) AS factor,
             unnest([month(date), isodow(date) - 1, ({IS_HOLIDAY})::INT])::INT AS level
      FROM regular)
GROUP BY sku, factor, level
"""

SALES_PERIOD_TOTALS = f"""
WITH {DAYS},
totals AS (
    SELECT sku, grain, date_trunc(grain, date)::DATE AS period_start, count(*)::INT AS days,
           (count(*) FILTER (is_promo = 1))::INT AS promo_days,
           coalesce(sum(sales), 0)::BIGINT AS units,
           coalesce(sum(sales) FILTER (is_promo = 1), 0)::BIGINT AS promo_units,
           round(coalesce(sum(sales * price), 0), 2) AS revenue
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM days) GROUP BY ALL
)
SELECT t.*, p.units AS previous_units
FROM totals t LEFT JOIN totals p ON p.sku = t.sku AND p.grain = t.grain
 AND p.period_start = t.period_start - if(t.grain = 'week', INTERVAL 7 DAY, INTERVAL 1 MONTH)
"""

SKU_PROMO_RESPONSE_FIT = f"""
WITH {DAYS},
points AS (
    SELECT sku, if(is_promo = 0, 0, discount) AS x, sales::DOUBLE AS y FROM days
    WHERE sales IS NOT NULL AND (is_promo = 0 OR is_promo = 1 AND discount BETWEEN 0 AND 50)
),
lines AS (
    SELECT sku, count(*) AS n, if(min(x) < max(x), covar_pop(x, y) / var_pop(x), NULL) AS b,
           avg(y) - b * avg(x) AS a, if(min(y) < max(y), b * b * var_pop(x) / var_pop(y), NULL) AS r
    FROM points GROUP BY sku
)
SELECT sku, n AS days, if(abs(a) < 1e-9, 0, a) AS intercept, if(abs(b) < 1e-9, 0, b) AS slope,
       if(r < 1e-9, 0, r) AS r_squared
FROM lines
"""

# Underlying sales values for validating the approximate quantiles.
SALES_BY_MONTH_AND_PROMO = f"""
WITH {DAYS}
SELECT date_trunc('month', date)::DATE AS month_start, is_promo IS NOT DISTINCT FROM 1 AS on_promo,
       list(sales) AS sales
FROM days WHERE sales IS NOT NULL GROUP BY ALL
"""

# Exact distinct counts for validating the sketch estimates.
EXACT_ACTIVE_SKUS = """
WITH keyed AS (SELECT * FROM sales_history WHERE sku IS NOT NULL AND date IS NOT NULL)
SELECT window_end AS date, count(DISTINCT sku) FILTER (sales > 0) AS selling_skus,
       count(DISTINCT sku) FILTER (is_promo = 1) AS promoted_skus
FROM (SELECT *, date + unnest(range(28))::INT AS window_end FROM keyed)
WHERE window_end IN (SELECT date FROM keyed) GROUP BY window_end
"""
