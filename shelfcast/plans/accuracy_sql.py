"""DuckDB reference SQL for the accuracy queries."""

from shelfcast.plans.shop_sql import (
    ERROR_MEASURES,
    INPUT_NAMES,
    INPUTS_WITHOUT_SKU,
    MODEL_MATRIX,
    SCORED_FORECASTS,
    model_scores_sql,
)

_SPLITS = "splits AS (SELECT model_id, unnest(nodes).feature_ix AS feature_ix FROM model_trees)"

SUPPLIED_MODEL_IMPORT = f"""
WITH {_SPLITS},
examined AS (
    SELECT *, (SELECT count(*) FROM model_trees t WHERE t.model_id = m.model_id) AS trees,
           list_filter(feature_cols, lambda name: (name IN {INPUT_NAMES}) IS NOT TRUE)
               AS unknown_features,
           EXISTS (SELECT 1 FROM splits s WHERE s.model_id = m.model_id
                   AND feature_ix NOT BETWEEN 0 AND len(feature_cols) - 1) AS strays
    FROM supplied_models m
)
SELECT model_id, trees, unknown_features,
       CASE WHEN trees = 0 THEN 'no_model'
            WHEN len(unknown_features) > 0 OR strays THEN 'bad_features' ELSE 'ok' END AS status,
       if(status = 'ok', test_mape, NULL) AS model_mape,
       model_id = max(model_id) OVER () AS is_active
FROM examined
"""

SUPPLIED_MODEL_SPLIT_COUNTS = f"""
WITH {_SPLITS},
counted AS (
    SELECT f.*, (SELECT count(*) FROM splits s
                 WHERE s.model_id = f.model_id AND s.feature_ix = f.feature_ix) AS importance
    FROM (SELECT model_id, (generate_subscripts(feature_cols, 1) - 1)::INT AS feature_ix,
                 unnest(feature_cols) AS feature FROM supplied_models) f
)
SELECT *, (rank() OVER (PARTITION BY model_id ORDER BY importance DESC, feature_ix))::INT
              AS importance_rank,
       importance_rank <= 10 AS in_top_10
FROM counted
"""

_USABLE_MODELS = f"""
SELECT m.* FROM supplied_models m JOIN ({SUPPLIED_MODEL_IMPORT}) USING (model_id)
WHERE status = 'ok'"""

SUPPLIED_MODEL_HOLDOUT_SCORES = f"""
WITH RECURSIVE {MODEL_MATRIX},
held_out AS (
    SELECT sales, [{INPUTS_WITHOUT_SKU}, sku_encoded]::DOUBLE[] AS inputs,
           unnest(['all', if(is_promo = 1, 'promo', 'regular')]) AS segment
    FROM matrix WHERE split = 'test'
),
{model_scores_sql("held_out", _USABLE_MODELS)}
SELECT model_id, segment, count(*) AS test_rows, {ERROR_MEASURES}, test_mape AS stated_mape
FROM (SELECT *, score AS predicted_sales FROM held_out JOIN scores USING (inputs))
JOIN supplied_models USING (model_id)
GROUP BY model_id, segment, test_mape
"""

FORECAST_ACCURACY_BY_LEAD = f"""
WITH {SCORED_FORECASTS}
SELECT model_tag, lead_days, is_promo, count(*) AS forecasts, count(sales) AS scored,
       {ERROR_MEASURES}
FROM issued GROUP BY model_tag, lead_days, is_promo
"""

BEST_MODEL_PER_SKU = f"""
WITH {SCORED_FORECASTS},
errors AS (SELECT sku, model_tag, count(*) AS n, {ERROR_MEASURES} FROM scored GROUP BY ALL),
field AS (SELECT sku, min(mape) AS lowest, count(*)::INT AS candidates FROM errors GROUP BY sku)
SELECT DISTINCT ON (sku) sku, model_tag, n AS scored, mape, mae, candidates
FROM errors JOIN field USING (sku) WHERE mape - lowest <= 1e-9 * lowest ORDER BY sku, model_tag
"""

WORST_FORECAST_SKUS = f"""
WITH {SCORED_FORECASTS},
errors AS (
    SELECT date_trunc('month', date)::DATE AS month_start, sku, count(*) AS n,
           round(sum(abs(sales - predicted_sales)), 2) AS abs_error
    FROM scored GROUP BY ALL
)
SELECT month_start, sku,
       (rank() OVER (PARTITION BY month_start ORDER BY abs_error DESC, sku))::INT AS error_rank,
       n AS scored, abs_error,
       abs_error / nullif(sum(abs_error) OVER (PARTITION BY month_start), 0) AS error_share
FROM errors QUALIFY error_rank <= 10
"""

# The raw forecast errors that the approximate error bands summarize.
FORECAST_ERRORS_BY_LEAD_WEEK = f"""
WITH {SCORED_FORECASTS}
SELECT model_tag, floor(lead_days / 7)::INT AS lead_week, is_promo,
       list(round(sales - predicted_sales, 2)) AS errors
FROM scored GROUP BY ALL
"""
