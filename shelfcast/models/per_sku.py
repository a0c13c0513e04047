"""Small models fitted to each SKU on its own, entirely with built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.history import sku_series
from shelfcast.operators.promotions import is_valid_promo

SMOOTHING_ALPHAS = [tenths / 10 for tenths in range(1, 10)]

_EPSILON = 1e-9


def fit_promo_response(days: DataFrame) -> DataFrame:
    """The least-squares line of each SKU's sales on its discount; null if that never varies."""
    discount = F.when(F.col("is_promo") == 0, 0.0).when(
        is_valid_promo(), F.col("discount")
    )
    x_varies, sales_vary = (F.min(name) < F.max(name) for name in ("x", "sales"))

    def tidy(value: Column) -> Column:
        return F.when(F.abs(value) < _EPSILON, 0.0).otherwise(value)

    return (
        days.withColumn("x", discount)
        .dropna(subset=["x", "sales"])
        .groupBy("sku")
        .agg(
            F.count("*").alias("days"),
            F.when(x_varies, tidy(F.regr_intercept("sales", "x"))).alias("intercept"),
            F.when(x_varies, tidy(F.regr_slope("sales", "x"))).alias("slope"),
            F.when(x_varies & sales_vary, tidy(F.regr_r2("sales", "x"))).alias(
                "r_squared"
            ),
        )
    )


def fit_smoothing_baseline(days: DataFrame) -> DataFrame:
    """Each SKU's regular demand `level` by exponential smoothing, with its best `alpha`.

    The best alpha has the lowest mean squared one-step error; of equals, the smallest.
    """
    later = F.col("days") - 1

    def smoothed(alpha: Column) -> Column:
        def step(state: Column, value: Column) -> Column:
            error = value - state.level
            return F.struct(
                (state.level + alpha * error).alias("level"),
                (state.squares + error * error).alias("squares"),
            )

        def finish(state: Column) -> Column:
            return F.struct(
                alpha.alias("alpha"), (state.squares / later).alias("mse"), state.level
            )

        start = F.expr("named_struct('level', CAST(sales[0] AS DOUBLE), 'squares', 0D)")
        return F.aggregate("sales", start, step, finish)

    good_enough = F.array_min("fits.mse") * (1 + _EPSILON)
    return (
        sku_series(days.filter("is_promo = 0 AND sales IS NOT NULL"), ["sales"])
        .selectExpr(
            "sku", "series.sales AS sales", "CAST(size(series.date) AS BIGINT) AS days"
        )
        .filter(later > 0)
        .withColumn("fits", F.transform(F.lit(SMOOTHING_ALPHAS), smoothed))
        .withColumn(
            "best", F.get(F.filter("fits", lambda fit: fit.mse <= good_enough), 0)
        )
        .select("sku", "days", "best.*")
    )
