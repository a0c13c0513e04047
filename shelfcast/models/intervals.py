"""Prediction intervals for daily forecasts, calibrated on held-out residuals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.demand import clip_at_zero
from shelfcast.models.learner import Settings
from shelfcast.models.training import QUICK_SETTINGS, learner_for
from shelfcast.operators.splits import split_train_test
from shelfcast.session import materialize

CALIBRATION_MODULUS = 5
MIN_BAND_ROWS = 50


def prediction_intervals(
    feature_matrix: DataFrame,
    coverage: float = 0.8,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Forecast the test set with prediction intervals at the target `coverage`.

    Uses split conformal prediction: a fifth of the training rows is held out for calibration, and
    the quantiles of their relative errors set the bounds. Low-volume SKUs have higher relative
    variance, so quantiles are computed per log2 band of the forecast. Bands with too few rows fall
    back to the global quantiles.
    """
    train, test = split_train_test(feature_matrix)
    is_calibration = F.pmod(F.xxhash64("sku", "date"), CALIBRATION_MODULUS) == 0
    model = learner_for(train.filter(~is_calibration), settings).fit(settings)

    forecast = F.col("predicted_sales")
    scale = forecast + 1
    band = F.floor(F.log2(scale))
    quantile_levels = [(1 - coverage) / 2, (1 + coverage) / 2]
    margins = F.percentile_approx((F.col("sales") - forecast) / scale, quantile_levels)
    # Safe to broadcast: log2 of a double is at most 1,024, which bounds the number of bands.
    bands = materialize(
        model.predict(train.filter(is_calibration))
        .withColumn("band", band)
        .rollup("band")
        .agg(F.count("*").alias("rows"), margins.alias("margins"))
    )
    global_margins = bands.filter("band IS NULL").select("margins").scalar()

    def compute_bound(quantile_ix: int) -> Column:
        return forecast + scale * F.get(
            F.coalesce("margins", global_margins), quantile_ix
        )

    return (
        model.predict(test)
        .withColumn("band", band)
        .join(F.broadcast(bands.filter(F.col("rows") >= MIN_BAND_ROWS)), "band", "left")
        .select(
            "sku",
            "date",
            "sales",
            "predicted_sales",
            clip_at_zero(F.least(compute_bound(0), forecast)).alias("lower_bound"),
            F.greatest(compute_bound(1), forecast).alias("upper_bound"),
        )
    )
