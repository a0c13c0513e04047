"""DuckDB reference SQL for the feature queries."""

from shelfcast.plans.history_sql import HISTORY_DATE_SPINE
from shelfcast.plans.shop_sql import (
    CORRECTED_DAYS,
    DAYS,
    ERROR_MEASURES,
    INPUT_NAMES,
    INPUTS_WITHOUT_SKU,
    MODEL_MATRIX,
    feature_table_sql,
)

FEATURE_TABLE_BUILD = f"WITH {DAYS} {feature_table_sql('days')}"

FEATURE_TABLE_REFRESH = f"WITH {CORRECTED_DAYS} {feature_table_sql('corrected')}"

FEATURE_CSV_EXPORT = FEATURE_TABLE_BUILD

GAP_FILLED_FEATURES = feature_table_sql(f"({HISTORY_DATE_SPINE})", kept="is_filled,")

TRAIN_TEST_MATRIX = f"WITH {MODEL_MATRIX} SELECT * FROM matrix"

_FOLD_EXPR = """CASE WHEN position >= n - n // 4 THEN 3 WHEN position >= n - 2 * (n // 4) THEN 2
                WHEN position >= n - 3 * (n // 4) THEN 1 ELSE 0 END"""

CV_FOLDS_BY_POSITION = f"""
WITH {MODEL_MATRIX}
SELECT sku, date, position, {_FOLD_EXPR} AS validation_fold
FROM (SELECT *, row_number() OVER (ORDER BY sku, date) - 1 AS position, count(*) OVER () AS n
      FROM train_days)
"""

CV_FOLDS_BY_DATE = f"""
WITH {MODEL_MATRIX},
folds AS (
    SELECT {_FOLD_EXPR} AS fold, min(date) AS valid_start, max(date) AS valid_end
    FROM (SELECT date, row_number() OVER (ORDER BY date) - 1 AS position, count(*) OVER () AS n
          FROM (SELECT DISTINCT date FROM train_days))
    GROUP BY fold
)
SELECT *, (SELECT count(*) FROM train_days WHERE date < valid_start) AS train_rows,
       (SELECT count(*) FROM train_days WHERE date BETWEEN valid_start AND valid_end) AS valid_rows,
       (SELECT count(*) FROM (SELECT min(date) AS debut FROM train_days GROUP BY sku)
        WHERE debut BETWEEN valid_start AND valid_end) AS unseen_skus
FROM folds WHERE fold > 0
"""

NAIVE_BASELINE_SCORES = f"""
WITH {MODEL_MATRIX},
guesses AS (
    SELECT sku, sales, predictor, greatest(guess, 0) AS predicted_sales
    FROM (SELECT * FROM matrix WHERE split = 'test')
    UNPIVOT (guess FOR predictor IN (lag_1, lag_7, lag_14, lag_28, rolling_mean_7, rolling_mean_14))
)
SELECT sku, predictor, count(*) AS test_rows, {ERROR_MEASURES} FROM guesses GROUP BY sku, predictor
"""

FEATURE_DRIFT_REPORT = f"""
WITH {MODEL_MATRIX},
names AS (SELECT unnest({["sales", *INPUT_NAMES[:-1]]}) AS feature),
observed AS (
    SELECT split = 'test' AS is_test, unnest({["sales", *INPUT_NAMES[:-1]]}) AS feature,
           unnest([sales, {INPUTS_WITHOUT_SKU}]::DOUBLE[]) AS value
    FROM matrix
),
gaps AS (
    SELECT *, sum(is_test::INT) OVER so_far / nullif(sum(is_test::INT) OVER whole, 0)
            - sum(1 - is_test::INT) OVER so_far / nullif(sum(1 - is_test::INT) OVER whole, 0) AS gap
    FROM observed
    WINDOW whole AS (PARTITION BY feature),
           so_far AS (PARTITION BY feature ORDER BY round(value, 6))
)
SELECT feature, avg(value) FILTER (NOT is_test) AS train_mean,
       avg(value) FILTER (is_test) AS test_mean,
       stddev_samp(value) FILTER (NOT is_test) AS train_std,
       stddev_samp(value) FILTER (is_test) AS test_std, max(abs(gap)) AS ks_distance
FROM names LEFT JOIN gaps USING (feature) GROUP BY feature
"""
