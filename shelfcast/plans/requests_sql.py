"""DuckDB reference SQL for the request queries."""

from shelfcast.plans.shop_sql import (
    DAYS,
    HORIZON,
    INPUT_NAMES,
    INPUTS_WITHOUT_SKU,
    MODEL_MATRIX,
    REQUESTS,
    SERVING,
    SERVING_FEATURE_EXPRS,
    feature_table_sql,
    serving_inputs_sql,
)

REQUEST_BOUNDS_CHECK = f"""
WITH {REQUESTS},
counted AS (
    SELECT request_id, len(any_value(items))::INT AS item_count,
           (count(item_ix) FILTER (item.sku IS NULL OR item.discount IS NULL
               OR item.promo_start IS NULL OR item.promo_end IS NULL))::INT AS incomplete_items,
           (count(*) FILTER (item.promo_start IS NOT NULL AND promo_start IS NULL
               OR item.promo_end IS NOT NULL AND promo_end IS NULL))::INT AS bad_date_items,
           (count(*) FILTER (item.discount < 5 OR item.discount > 50))::INT AS bad_discount_items,
           (count(*) FILTER (promo_end < promo_start))::INT AS inverted_items,
           coalesce(any_value(forecast_days), 14) BETWEEN 7 AND 30 AS days_in_range
    FROM calls LEFT JOIN dated_items USING (request_id) GROUP BY request_id
)
SELECT *, item_count IS NOT NULL AND incomplete_items + bad_date_items = 0 AS answerable,
       answerable AND days_in_range AND bad_discount_items + inverted_items = 0 AS within_bounds
FROM counted
"""

_COVERED_DATES = """
covered AS (
    SELECT *, promo_start + unnest(range(promo_end - promo_start + 1))::INT AS date FROM promos
)"""

PROMO_SCHEDULE_BY_SKU = f"""
WITH {REQUESTS}, {_COVERED_DATES},
lists AS (
    SELECT request_id, sku,
           list(struct_pack(item_ix, promo_start, promo_end, discount) ORDER BY item_ix) AS listed
    FROM promos GROUP BY request_id, sku
)
SELECT request_id, sku, any_value(listed) AS promos, count(DISTINCT date) AS covered_days,
       min(date) AS first_day, max(date) AS last_day
FROM lists LEFT JOIN covered USING (request_id, sku) GROUP BY request_id, sku
"""

FORECAST_HORIZON_PROMOS = f"WITH {HORIZON} SELECT * FROM horizon"

PROMO_OVERLAP_CONFLICTS = f"""
WITH {REQUESTS}, {_COVERED_DATES}
SELECT request_id, a.item_ix AS first_ix, b.item_ix AS second_ix, sku, min(date) AS overlap_start,
       max(date) AS overlap_end, count(*)::INT AS overlap_days, a.discount AS first_discount,
       b.discount AS second_discount
FROM covered a JOIN covered b USING (request_id, sku, date)
WHERE a.item_ix < b.item_ix GROUP BY ALL
"""

APPROX_TOP_REQUESTED_SKUS = f"""
WITH {REQUESTS}
SELECT sku, count(*) AS estimated_items, (SELECT count(*) FROM promos) AS total_items
FROM promos GROUP BY sku HAVING count(*) >= 0.005 * (SELECT count(*) FROM promos)
"""

SERVING_FEATURES_BY_SKU = f"WITH {DAYS}, {SERVING} SELECT * FROM serving"

STOCK_BEFORE_PROMO = f"""
WITH {DAYS}, {REQUESTS},
found AS (
    SELECT request_id, item_ix, sku, max(date) FILTER (date < promo_start) AS earlier,
           coalesce(earlier, max(date)) AS stock_date
    FROM promos LEFT JOIN days USING (sku) GROUP BY request_id, item_ix, sku
)
SELECT request_id, item_ix, found.sku,
       CASE WHEN earlier IS NOT NULL THEN 'before' WHEN stock_date IS NOT NULL THEN 'fallback'
            ELSE 'none' END AS source,
       stock_date, sales AS stock
FROM found LEFT JOIN days ON days.sku = found.sku AND date = stock_date
"""

POINT_IN_TIME_SERVING_FEATURES = f"""
WITH {DAYS}, {REQUESTS},
known AS (
    SELECT request_id, a.sku, first_day, date, sum(sales) AS sales,
           row_number() OVER (PARTITION BY request_id, a.sku ORDER BY date DESC) AS age
    FROM (SELECT DISTINCT request_id, sku, received_at, first_day FROM promos) a
    LEFT JOIN (SELECT * FROM reports WHERE date IS NOT NULL) r
      ON r.sku = a.sku AND loaded_at <= received_at
    GROUP BY request_id, a.sku, first_day, date
)
SELECT request_id, sku, count(date) AS history_days, max(date) AS last_date,
       (first_day - max(date))::INT AS stale_days, {SERVING_FEATURE_EXPRS}
FROM known GROUP BY request_id, sku, first_day
"""

_CONSISTENT_FEATURES = f"""{MODEL_MATRIX}, {HORIZON},
continued AS (
    SELECT request_id, item_ix, false AS is_future, days.*
    FROM promos JOIN days ON days.sku = promos.sku AND date < first_day
    UNION ALL
    SELECT request_id, item_ix, true, date, sku, NULL, is_promo::INT, discount, NULL FROM horizon
),
consistent AS (
    SELECT request_id, item_ix, date, sku, {INPUTS_WITHOUT_SKU}, coalesce(code, -1) AS sku_encoded
    FROM ({feature_table_sql("continued", "request_id, item_ix", "request_id, item_ix, is_future,")})
    LEFT JOIN codes USING (sku) WHERE is_future
)"""

CONSISTENT_SERVING_FEATURES = f"WITH {_CONSISTENT_FEATURES} SELECT * FROM consistent"

TRAIN_SERVE_SKEW_REPORT = f"""
WITH {_CONSISTENT_FEATURES}, {SERVING},
pairs AS (
    SELECT unnest({INPUT_NAMES}) AS feature, unnest(inputs) AS served,
           unnest([{INPUTS_WITHOUT_SKU}, sku_encoded]::DOUBLE[]) AS wanted
    FROM consistent
    JOIN (SELECT request_id, item_ix, date, inputs FROM ({serving_inputs_sql("horizon")}))
    USING (request_id, item_ix, date)
)
SELECT feature, count(served) AS compared_rows,
       count(*) FILTER (abs(served - wanted) > 1e-6) AS differing_rows, avg(served) AS served_mean,
       avg(wanted) AS consistent_mean, avg(abs(served - wanted)) AS mean_abs_diff
FROM (SELECT unnest({INPUT_NAMES[5:]}) AS feature) LEFT JOIN pairs USING (feature) GROUP BY feature
"""
