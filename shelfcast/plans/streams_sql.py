"""DuckDB batch queries that compute each stream's final output from its full input."""

from shelfcast.plans.forecasts_sql import RESPONSE_CTES, POINT_IN_TIME_DAILY_FORECASTS
from shelfcast.plans.shop_sql import (
    CORRECTED_DAYS,
    DAYS,
    ERROR_MEASURES,
    REQUESTS,
    SCORED_FORECASTS,
    SERVING,
)

STREAM_DAILY_HISTORY = f"""
WITH {DAYS}
SELECT days.*, count(*) AS reports, max(loaded_at) AS last_loaded_at
FROM days JOIN reports USING (sku, date) GROUP BY ALL
"""

STREAM_CORRECTIONS_UPSERT = (
    f"WITH {CORRECTED_DAYS} SELECT * EXCLUDE (action) FROM corrected"
)

STREAM_SERVING_FEATURES = (
    f"WITH {DAYS}, {SERVING} SELECT * EXCLUDE (history_days) FROM serving"
)

STREAM_REQUEST_ORDERS = f"""
WITH RECURSIVE {RESPONSE_CTES}
SELECT request_id, if(forecast IS NULL, 'rejected', 'answered') AS status,
       len(forecast) AS forecast_rows, total_forecast, actual_stock, order_quantity, model_mape
FROM calls LEFT JOIN answers USING (request_id)
"""

STREAM_LIVE_HISTORY_ORDERS = f"""
WITH outcomes AS MATERIALIZED ({STREAM_REQUEST_ORDERS}),
asked AS (
    SELECT request_id, received_at, generate_subscripts(items, 1) AS place, unnest(items) AS item
    FROM (SELECT DISTINCT * FROM forecast_requests) JOIN outcomes USING (request_id)
    WHERE status = 'answered'
),
seen_days AS (
    SELECT request_id, place, date, date < try_cast(item.promo_start AS DATE) AS is_before,
           coalesce(sum(sales), 0)::DOUBLE AS units
    FROM asked JOIN (SELECT DISTINCT * FROM sales_history) ON sku = item.sku
    WHERE date IS NOT NULL AND loaded_at <= received_at GROUP BY ALL
),
seen_stocks AS (
    SELECT request_id, max(date) AS last_date, arg_max(units, (place, is_before, date)) AS units
    FROM seen_days GROUP BY request_id
),
seen_totals AS (
    SELECT request_id, round(sum(predicted_sales), 2) AS total
    FROM ({POINT_IN_TIME_DAILY_FORECASTS}) WHERE is_promo GROUP BY request_id
),
figures AS (
    SELECT request_id, last_date, coalesce(total, 0) AS total, coalesce(units, 0) AS units,
           round(greatest(coalesce(total, 0) - coalesce(units, 0), 0), 2) AS to_order
    FROM outcomes LEFT JOIN seen_stocks USING (request_id) LEFT JOIN seen_totals USING (request_id)
    WHERE status = 'answered'
)
SELECT request_id, status, last_date, forecast_rows, total AS total_forecast,
       units AS actual_stock, to_order AS order_quantity, model_mape
FROM outcomes LEFT JOIN figures USING (request_id)
"""

STREAM_FORECAST_ERROR_MONITOR = f"""
WITH {SCORED_FORECASTS}
SELECT model_tag, date_trunc('week', date)::DATE AS week_start, count(*) AS scored,
       {ERROR_MEASURES}, round(mape, 6) <= 10 AS on_target
FROM scored GROUP BY model_tag, week_start
"""

STREAM_REQUEST_TRAFFIC = f"""
WITH {REQUESTS}
SELECT window_start, sku, count(DISTINCT request_id) AS requests, count(*) AS item_count,
       max(discount) AS max_discount
FROM (SELECT *, first_day - unnest(range(7))::INT AS window_start FROM promos)
GROUP BY window_start, sku
"""
