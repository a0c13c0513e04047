"""DuckDB common table expressions (CTEs) shared across SQL queries."""

DAYS = """
reports AS (SELECT DISTINCT * FROM sales_history),
days AS (
    SELECT date, sku, sum(sales)::BIGINT AS sales, max(is_promo) AS is_promo,
           max(discount) AS discount, max(price) AS price
    FROM reports WHERE sku IS NOT NULL AND date IS NOT NULL GROUP BY date, sku
)"""

IS_HOLIDAY = (
    "strftime(date, '%m-%d') IN ('01-01', '01-07', '03-08', '05-01', '12-01', '12-31')"
)

IS_SCHEDULED = "(weekofyear(date) % 2 = 0 AND isodow(date) IN (4, 5, 6))"

ERROR_MEASURES = """
    avg(abs(sales - predicted_sales)) AS mae,
    100 * avg(abs(sales - predicted_sales) / greatest(abs(sales), pow(2, -52))) AS mape,
    100 * sum(abs(sales - predicted_sales)) / nullif(sum(abs(sales)), 0) AS wape"""


def iso_date_sql(expr: str) -> str:
    """Return SQL that parses `expr` as a strict yyyy-MM-dd date, yielding null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END"""


REQUESTS = f"""
calls AS (SELECT DISTINCT * FROM forecast_requests),
logged_items AS (
    SELECT request_id, (generate_subscripts(items, 1) - 1)::INT AS item_ix, unnest(items) AS item
    FROM calls
),
dated_items AS (
    SELECT *, {iso_date_sql("item.promo_start")} AS promo_start,
           {iso_date_sql("item.promo_end")} AS promo_end
    FROM logged_items
),
requests AS (
    SELECT request_id, received_at, received_at::DATE AS first_day,
           coalesce(forecast_days, 14) AS forecast_days
    FROM calls
    WHERE items IS NOT NULL AND request_id NOT IN (
        SELECT request_id FROM dated_items
        WHERE item.sku IS NULL OR item.discount IS NULL OR promo_start IS NULL OR promo_end IS NULL
    )
),
promos AS (
    SELECT requests.*, item_ix, item.sku AS sku, promo_start, promo_end, item.discount AS discount
    FROM requests JOIN dated_items USING (request_id)
)"""

HORIZON = f"""{REQUESTS},
item_days AS (
    SELECT request_id, item_ix, sku, first_day + unnest(range(forecast_days))::INT AS date
    FROM promos
),
horizon AS (
    SELECT d.request_id, d.item_ix, d.date, d.sku, count(p.item_ix) > 0 AS is_promo,
           coalesce(arg_min(p.discount, p.item_ix), 0) AS discount, min(p.item_ix) AS promo_item_ix
    FROM item_days d LEFT JOIN promos p
      ON p.request_id = d.request_id AND p.sku = d.sku
     AND d.date BETWEEN p.promo_start AND p.promo_end
    GROUP BY d.request_id, d.item_ix, d.date, d.sku
)"""

CORRECTED_DAYS = f"""{DAYS},
winners AS (
    SELECT * FROM sales_corrections WHERE sku IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku, date ORDER BY changed_at DESC, change_id DESC) = 1
),
corrected AS (
    SELECT days.*, NULL::BIGINT AS change_id, 'kept' AS action
    FROM days ANTI JOIN winners USING (sku, date)
    UNION ALL
    SELECT w.date, w.sku, w.sales, w.is_promo, w.discount, w.price, w.change_id,
           if(d.sku IS NULL, 'inserted', 'updated')
    FROM winners w LEFT JOIN days d ON d.sku = w.sku AND d.date = w.date
    WHERE NOT is_delete
)"""

SCORED_FORECASTS = f"""{DAYS},
issued AS (
    SELECT a.*, (a.date - a.issued_at::DATE)::INT AS lead_days, days.sales
    FROM (SELECT DISTINCT * FROM forecast_archive) a LEFT JOIN days USING (sku, date)
),
scored AS (SELECT * FROM issued WHERE sales IS NOT NULL)"""


def feature_table_sql(source: str, partition_by: str = "sku", kept: str = "") -> str:
    """Return the feature query for daily rows in `source`, passing through the `kept` columns."""

    def rolling_agg_sql(agg_func: str, column: str, size: int) -> str:
        frame = f"(w ROWS BETWEEN {size} PRECEDING AND 1 PRECEDING)"
        return f"if(count({column}) OVER {frame} = {size}, {agg_func}({column}) OVER {frame}, 0)"

    return f"""
    SELECT date, sku, coalesce(d.sales, 0) AS sales, coalesce(d.is_promo, 0) AS is_promo,
           coalesce(discount, 0) AS discount, coalesce(price, 0) AS price, {kept}
           (isodow(date) - 1)::INT AS day_of_week, month(date)::INT AS month,
           year(date)::INT AS year, day(date)::INT AS day_of_month,
           (isodow(date) >= 6)::INT AS is_weekend, ({IS_HOLIDAY})::INT AS is_holiday,
           coalesce(lag(d.sales, 1) OVER w, 0)::DOUBLE AS lag_1,
           coalesce(lag(d.sales, 7) OVER w, 0)::DOUBLE AS lag_7,
           coalesce(lag(d.sales, 14) OVER w, 0)::DOUBLE AS lag_14,
           coalesce(lag(d.sales, 28) OVER w, 0)::DOUBLE AS lag_28,
           {rolling_agg_sql("avg", "d.sales", 7)} AS rolling_mean_7,
           {rolling_agg_sql("avg", "d.sales", 14)} AS rolling_mean_14,
           {rolling_agg_sql("stddev_samp", "d.sales", 7)} AS rolling_std_7,
           (sum(if(d.is_promo = 0, 1, 0)) OVER w % 14)::INT AS days_since_promo,
           {rolling_agg_sql("avg", "d.is_promo", 28)} AS promo_freq_28
    FROM {source} d WINDOW w AS (PARTITION BY {partition_by} ORDER BY date)"""


SALES_FEATURES = (
    "lag_1, lag_7, lag_14, lag_28, rolling_mean_7, rolling_mean_14, rolling_std_7"
)

INPUTS_WITHOUT_SKU = f"""is_promo, discount, day_of_week, month, is_weekend, is_holiday,
    {SALES_FEATURES}, days_since_promo, promo_freq_28"""

INPUT_NAMES = [name.strip() for name in f"{INPUTS_WITHOUT_SKU}, sku_encoded".split(",")]

MODEL_MATRIX = f"""{DAYS},
features AS ({feature_table_sql("days")}),
train_days AS (SELECT sku, date FROM days WHERE date < (SELECT max(date) - 60 FROM days)),
codes AS (
    SELECT sku, (row_number() OVER (ORDER BY sku) - 1)::INT AS code
    FROM (SELECT DISTINCT sku FROM train_days)
),
matrix AS (
    SELECT sku, date, if(date >= (SELECT max(date) - 60 FROM days), 'test', 'train') AS split,
           sales, {INPUTS_WITHOUT_SKU}, coalesce(code, -1) AS sku_encoded
    FROM features LEFT JOIN codes USING (sku)
)"""

# Aggregates over daily rows ranked by `age`, where 1 is the most recent.
SERVING_FEATURE_EXPRS = """
    coalesce(max(sales) FILTER (age = 1), 0)::DOUBLE AS lag_1,
    coalesce(max(sales) FILTER (age = 7), 0)::DOUBLE AS lag_7,
    coalesce(max(sales) FILTER (age = 14), 0)::DOUBLE AS lag_14,
    coalesce(max(sales) FILTER (age = 28), 0)::DOUBLE AS lag_28,
    coalesce(if(max(age) >= 28, avg(sales) FILTER (age BETWEEN 22 AND 28), 0), 0) AS rolling_mean_7,
    coalesce(if(max(age) >= 28, avg(sales) FILTER (age BETWEEN 15 AND 28), 0), 0)
        AS rolling_mean_14,
    coalesce(if(max(age) >= 28, stddev_samp(sales) FILTER (age BETWEEN 22 AND 28), 0), 0)
        AS rolling_std_7"""

SERVING = f"""
serving AS (
    SELECT sku, count(*) AS history_days, max(date) AS last_date, {SERVING_FEATURE_EXPRS}
    FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY date DESC) AS age FROM days)
    GROUP BY sku
)"""


def serving_inputs_sql(source: str, join_keys: str = "sku") -> str:
    """Return SQL that adds the serving feature vector to `source` as the list column `inputs`."""
    return f"""
    SELECT s.*, list_transform(
        [is_promo::INT, discount, isodow(date) - 1, month(date), (isodow(date) >= 6)::INT, 0,
         {SALES_FEATURES}, 0, 0, 0]::DOUBLE[],
        lambda value: coalesce(value, 0)
    ) AS inputs
    FROM {source} s LEFT JOIN serving USING ({join_keys})"""


def model_scores_sql(source: str, models_sql: str) -> str:
    """Return CTEs that score each distinct `inputs` vector in `source`, ending in `scores`.

    Scoring recursively traverses the trees of the models selected by `models_sql`.
    """
    return f"""
nodes AS (
    SELECT model_id, tree_id, node_ix, node.threshold, node.left_ix, node.right_ix,
           node.leaf_value, list_position({INPUT_NAMES}, feature_cols[node.feature_ix + 1]) AS input
    FROM (SELECT model_id, tree_id, generate_subscripts(nodes, 1) - 1 AS node_ix,
                 unnest(nodes) AS node FROM model_trees)
    JOIN ({models_sql}) USING (model_id)
),
cases AS MATERIALIZED (
    SELECT row_number() OVER () AS case_id, inputs FROM (SELECT DISTINCT inputs FROM {source})
),
walk AS (
    SELECT case_id, unnest((SELECT list(DISTINCT tree_id) FROM nodes)) AS tree_id, 0 AS node_ix
    FROM cases
    UNION ALL
    SELECT case_id, tree_id, if(inputs[input] <= threshold, left_ix, right_ix)
    FROM walk JOIN nodes USING (tree_id, node_ix) JOIN cases USING (case_id)
    WHERE input IS NOT NULL
),
scores AS (
    SELECT model_id, inputs, score
    FROM (SELECT model_id, case_id, greatest(sum(leaf_value), 0) AS score
          FROM walk JOIN nodes USING (tree_id, node_ix) GROUP BY model_id, case_id)
    JOIN cases USING (case_id)
)"""
