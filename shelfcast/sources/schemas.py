"""Declared schemas of the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfcast.errors import InputError

DAYS = (
    "date date, sku string, sales bigint, is_promo int, discount double, price double"
)

DAY_KEY = ["sku", "date"]
DAY_VALUES = ["sales", "is_promo", "discount", "price"]
DAY_COLUMNS = ["date", "sku", *DAY_VALUES]

SALES_REPORTS = f"record_id bigint, {DAYS}, loaded_at timestamp_ntz"

CORRECTIONS = f"change_id bigint, changed_at timestamp_ntz, is_delete boolean, {DAYS}"

UPLOAD_LINES = "upload_id bigint, line_no int, uploaded_at timestamp_ntz, line string"

STOCK_COUNTS = "count_id bigint, sku string, counted_at timestamp_ntz, on_hand bigint"

REQUEST_LOG = """
    request_id bigint, received_at timestamp_ntz, forecast_days int,
    items array<struct<
        sku string, promo_start string, promo_end string, discount double, promo_type string
    >>
"""

REQUEST_BODIES = "request_id bigint, received_at timestamp_ntz, body string"

FORECAST_ARCHIVE = """
    forecast_id bigint, model_tag string, issued_at timestamp_ntz, sku string, date date,
    predicted_sales double, is_promo boolean, discount double
"""

SUPPLIED_MODELS = """
    model_id bigint, supplied_at timestamp_ntz, feature_cols array<string>,
    test_mape double, test_mae double
"""

TREE_NODES = """
    nodes array<struct<
        feature_ix int, threshold double, left_ix int, right_ix int, leaf_value double
    >>
"""

MODEL_FILES = "file_id bigint, model binary, metadata string"
MODEL_TREES = f"tree_id bigint, model_id bigint, {TREE_NODES}"

FEATURES = f"""
    {DAYS}, day_of_week int, month int, year int, day_of_month int, is_weekend int,
    is_holiday int, lag_1 double, lag_7 double, lag_14 double, lag_28 double,
    rolling_mean_7 double, rolling_mean_14 double, rolling_std_7 double,
    days_since_promo int, promo_freq_28 double
"""

DAILY_FORECASTS = """
    request_id bigint, item_ix int, date date, sku string, predicted_sales double,
    is_promo boolean, discount double
"""


def require_columns(df: DataFrame, schema: str, source: str) -> DataFrame:
    """Select the columns in `schema`, raising `InputError` on missing columns or wrong types."""
    actual = dict(df.dtypes)
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    mismatches = [
        f"{name} should be {dtype} but is {actual.get(name, 'missing')}"
        for name, dtype in expected.items()
        if actual.get(name) != dtype
    ]
    if mismatches:
        raise InputError(f"Wrong columns in {source}: {'; '.join(mismatches)}")
    return df.select(*expected)
