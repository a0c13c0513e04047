"""DuckDB reference SQL for the forecast queries."""

from shelfcast.plans.requests_sql import (
    CONSISTENT_SERVING_FEATURES,
    POINT_IN_TIME_SERVING_FEATURES,
    STOCK_BEFORE_PROMO,
)
from shelfcast.plans.shop_sql import (
    DAYS,
    HORIZON,
    INPUTS_WITHOUT_SKU,
    SERVING,
    model_scores_sql,
    serving_inputs_sql,
)

_ACTIVE_MODEL = "SELECT * FROM supplied_models ORDER BY model_id DESC LIMIT 1"

_SCORED = f"""{model_scores_sql("served", _ACTIVE_MODEL)},
forecasts AS (
    SELECT request_id, item_ix, date, sku, round_even(score, 2) AS predicted_sales, is_promo,
           discount
    FROM served JOIN scores USING (inputs)
)"""

_FORECASTS = f"{DAYS}, {HORIZON}, {SERVING}, served AS ({serving_inputs_sql('horizon')}), {_SCORED}"

RESPONSE_CTES = f"""{_FORECASTS},
stocks AS (
    SELECT request_id, arg_max(coalesce(stock, 0), item_ix) AS stock
    FROM ({STOCK_BEFORE_PROMO}) WHERE source <> 'none' GROUP BY request_id
),
answers AS (
    SELECT request_id,
           coalesce(list(struct_pack(sku, date := date::TEXT, predicted_sales, is_promo, discount)
                         ORDER BY item_ix, date) FILTER (date IS NOT NULL), []) AS forecast,
           (SELECT test_mape FROM ({_ACTIVE_MODEL})) AS model_mape,
           round(coalesce(sum(predicted_sales) FILTER (is_promo), 0), 2) AS total_forecast,
           coalesce(any_value(stock), 0)::DOUBLE AS actual_stock,
           round(greatest(total_forecast - actual_stock, 0), 2) AS order_quantity,
           round(coalesce(sum(predicted_sales), 0), 2) AS horizon_total
    FROM requests LEFT JOIN forecasts USING (request_id) LEFT JOIN stocks USING (request_id)
    GROUP BY request_id
)"""

REQUEST_DAILY_FORECASTS = f"WITH RECURSIVE {_FORECASTS} SELECT * FROM forecasts"

FORECAST_CSV_EXPORT = REQUEST_DAILY_FORECASTS

CONSISTENT_DAILY_FORECASTS = f"""
WITH RECURSIVE served AS (
    SELECT request_id, item_ix, date, sku, c.is_promo = 1 AS is_promo, discount,
           [{INPUTS_WITHOUT_SKU}, sku_encoded]::DOUBLE[] AS inputs
    FROM ({CONSISTENT_SERVING_FEATURES}) c
), {_SCORED}
SELECT * FROM forecasts
"""

POINT_IN_TIME_DAILY_FORECASTS = f"""
WITH RECURSIVE {HORIZON}, serving AS ({POINT_IN_TIME_SERVING_FEATURES}),
served AS ({serving_inputs_sql("horizon", "request_id, sku")}), {_SCORED}
SELECT * FROM forecasts
"""

# The run timestamp is omitted because it is non-deterministic.
UNDATED_RESPONSES = (
    f"WITH RECURSIVE {RESPONSE_CTES} SELECT * EXCLUDE (horizon_total) FROM answers"
)

POOLED_STOCK_ORDERS = f"""
WITH RECURSIVE {RESPONSE_CTES},
sku_stocks AS (
    SELECT request_id, arg_max(coalesce(stock, 0), item_ix) AS stock
    FROM ({STOCK_BEFORE_PROMO}) GROUP BY request_id, sku
)
SELECT request_id, total_forecast, coalesce(sum(stock), 0)::DOUBLE AS actual_stock,
       round(greatest(total_forecast - coalesce(sum(stock), 0), 0), 2) AS order_quantity
FROM answers LEFT JOIN sku_stocks USING (request_id) GROUP BY request_id, total_forecast
"""

FORECAST_KPI_CARDS = f"""
WITH RECURSIVE {RESPONSE_CTES}
SELECT request_id, total_forecast, actual_stock, order_quantity,
       if(order_quantity > 0, round(order_quantity - actual_stock, 2), NULL) AS order_delta,
       horizon_total,
       format('{{:,}}', round_even(total_forecast, 0)::BIGINT) AS forecast_label,
       format('{{:,}}', round_even(actual_stock, 0)::BIGINT) AS stock_label,
       format('{{:,}}', round_even(order_quantity, 0)::BIGINT) AS order_label,
       format('{{:,}}', round_even(order_delta, 0)::BIGINT) AS delta_label,
       format('{{:,}}', round_even(horizon_total, 0)::BIGINT) AS horizon_label,
       format('{{:.2f}}%', model_mape) AS mape_label
FROM answers
"""

ORDER_PLAN_FROM_STOCK_COUNTS = f"""
WITH RECURSIVE {_FORECASTS},
demand AS (
    SELECT request_id, sku, sum(predicted_sales) AS units
    FROM (SELECT DISTINCT request_id, sku, date, predicted_sales FROM forecasts WHERE is_promo)
    GROUP BY request_id, sku
),
counted AS (
    SELECT request_id, p.sku, count_id, on_hand
    FROM (SELECT request_id, sku, min(promo_start) AS opening FROM promos GROUP BY ALL) p
    LEFT JOIN (SELECT * FROM stock_counts WHERE on_hand IS NOT NULL) c
      ON c.sku = p.sku AND counted_at::DATE < opening
    QUALIFY row_number()
        OVER (PARTITION BY request_id, p.sku ORDER BY counted_at DESC, count_id DESC) = 1
)
SELECT request_id, sku, round(coalesce(units, 0), 2) AS promo_total, count_id, on_hand,
       round(greatest(promo_total - coalesce(on_hand, 0), 0), 2) AS order_quantity
FROM counted LEFT JOIN demand USING (request_id, sku)
"""

ORDER_OUTCOME_REVIEW = f"""
WITH RECURSIVE {RESPONSE_CTES},
planned AS (SELECT DISTINCT request_id, sku, date FROM horizon WHERE is_promo),
sold AS (
    SELECT request_id, order_quantity, actual_stock, count(date) AS promo_days,
           count(sales) AS recorded_days, coalesce(sum(sales), 0)::BIGINT AS actual_sales
    FROM answers LEFT JOIN planned USING (request_id) LEFT JOIN days USING (sku, date)
    GROUP BY request_id, order_quantity, actual_stock
)
SELECT *, if(promo_days > 0 AND promo_days = recorded_days,
             round(actual_stock + order_quantity - actual_sales, 2), NULL) AS balance,
       CASE WHEN promo_days = 0 THEN 'no_promo' WHEN balance IS NULL THEN 'incomplete'
            WHEN balance < 0 THEN 'short' ELSE 'covered' END AS outcome
FROM sold
"""

RULE_BASELINE_FORECAST = f"""
WITH {DAYS}, {HORIZON}, {SERVING}
SELECT request_id, item_ix, date, sku, is_promo, discount, coalesce(lag_7, 0)::BIGINT AS base_sales,
       round(greatest(0, base_sales::DOUBLE
           * CASE WHEN month(date) IN (12, 1) THEN 1.3 WHEN month(date) IN (6, 7) THEN 0.8
                  ELSE 1 END
           * if(isodow(date) >= 6, 1.2, 1) * if(is_promo, 1 + 2 * discount / 100, 1)
       ), 6) AS expected_sales,
       trunc(expected_sales)::BIGINT AS units
FROM horizon LEFT JOIN serving USING (sku)
"""

DISCOUNT_SCENARIO_GRID = f"""
WITH RECURSIVE {DAYS}, {SERVING},
scenarios AS (
    SELECT *, discount > 0 AS is_promo,
           (SELECT max(date) FROM days) + unnest(range(1, 15))::INT AS date
    FROM (SELECT sku, lag_1 AS stock, unnest(range(0, 55, 5))::INT AS discount FROM serving)
),
served AS ({serving_inputs_sql("scenarios")}),
{model_scores_sql("served", _ACTIVE_MODEL)},
totals AS (
    SELECT sku, stock, discount, round(sum(round_even(score, 2)), 2) AS total
    FROM served JOIN scores USING (inputs) GROUP BY sku, stock, discount
)
SELECT sku, p.discount, p.total AS total_forecast, r.total AS regular_forecast,
       round(p.total - r.total, 2) AS extra_units,
       round(greatest(p.total - p.stock, 0), 2) AS order_quantity
FROM totals p JOIN totals r USING (sku) WHERE p.discount > 0 AND r.discount = 0
"""
