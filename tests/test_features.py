"""Tests for the daily history and its features, using series that can be verified by hand."""

from datetime import date

import pytest

from shelfcast.operators import splits
from shelfcast.operators.features import add_features
from shelfcast.operators.history import fill_missing_days, daily_history
from shelfcast.operators.serving import compute_latest_features, build_sku_profiles
from shelfcast.plans.shop import Shop
from shelfcast.session import create_small_dataframe
from shelfcast.sources import schemas
from tests import brute_force
from tests.compare import assert_same_rows, collect_records
from tests.faults import settings
from tests.shops import LAST_DAY, at, days_ago


def make_increasing_sales(sku: str, num_days: int) -> list[tuple]:
    """Return non-promo daily rows with sales of 1, 2, 3 and so on, ending on LAST_DAY."""
    return [
        (days_ago(num_days - n), sku, n, 0, 0.0, 10.0) for n in range(1, num_days + 1)
    ]


def collect_sorted_by_date(df) -> list:
    return df.orderBy("date").collect()


def test_daily_history_deduplicates_and_sums_partial_reports(spark):
    partial_report = (1, LAST_DAY, "A", 3, 0, None, 9.0, at(LAST_DAY))
    reports = [
        *[partial_report, partial_report, (2, *partial_report[1:])],
        (3, LAST_DAY, "A", None, 1, None, 8.0, at(LAST_DAY)),
        (4, LAST_DAY, "a", None, None, None, None, at(LAST_DAY)),
        (5, None, "A", 100, 0, 0.0, 9.0, at(LAST_DAY)),
    ]
    history_df = daily_history(
        create_small_dataframe(spark, reports, schemas.SALES_REPORTS)
    )
    assert sorted(history_df.collect()) == [
        (LAST_DAY, "A", 6, 1, None, 9.0, 3),
        (LAST_DAY, "a", None, None, None, None, 1),
    ]


def test_lag_and_rolling_features_require_enough_history(spark):
    rows = collect_sorted_by_date(
        add_features(
            create_small_dataframe(spark, make_increasing_sales("A", 29), schemas.DAYS)
        )
    )
    assert [row.lag_1 for row in rows[:3]] == [0, 1, 2]
    assert [row.lag_28 for row in rows[27:]] == [0, 1]
    assert [row.rolling_mean_7 for row in rows[6:9]] == [0, 4, 5]
    assert [row.rolling_mean_14 for row in rows[13:15]] == [0, 7.5]
    assert rows[7].rolling_std_7 == pytest.approx((28 / 6) ** 0.5)
    assert [row.days_since_promo for row in rows[12:15]] == [13, 0, 1]


def test_rolling_mean_is_zero_when_window_contains_null_sales(spark):
    history_rows = [
        (d, sku, None if n == 8 else n, *rest)
        for d, sku, n, *rest in make_increasing_sales("A", 16)
    ]
    rows = collect_sorted_by_date(
        add_features(create_small_dataframe(spark, history_rows, schemas.DAYS))
    )
    assert rows[7].sales == 0
    assert [row.rolling_mean_7 for row in rows[7:]] == [4, 0, 0, 0, 0, 0, 0, 0, 12]


def test_flags_holidays_across_full_year(spark):
    features_df = add_features(
        create_small_dataframe(spark, make_increasing_sales("A", 366), schemas.DAYS)
    )
    assert [
        row.date for row in collect_sorted_by_date(features_df.filter("is_holiday = 1"))
    ] == [
        *[date(2024, 3, 8), date(2024, 5, 1), date(2024, 12, 1), date(2024, 12, 31)],
        *[date(2025, 1, 1), date(2025, 1, 7)],
    ]


def test_features_match_brute_force(spark, odd_shop):
    expected = [
        {"sku": sku, "date": record["date"]}
        | brute_force.compute_last_day_features(series[: i + 1])
        for sku, series in brute_force.group_days_by_sku(odd_shop).items()
        for i, record in enumerate(series)
    ]
    actual = collect_records(
        Shop(spark, odd_shop).features().select(*expected[0]).orderBy("sku", "date")
    )
    expected.sort(key=lambda row: (row["sku"], row["date"]))
    assert actual == [pytest.approx(row) for row in expected]


def test_missing_days_are_filled_with_last_non_promo_price(spark):
    rows = [
        (days_ago(4), "A", 5, 0, 0.0, 10.0),
        (days_ago(3), "A", 9, 1, 20.0, 8.0),
        (days_ago(0), "A", None, None, None, None),
    ]
    filled_df = fill_missing_days(create_small_dataframe(spark, rows, schemas.DAYS))
    assert collect_sorted_by_date(filled_df.filter("is_filled")) == [
        (days_ago(offset), "A", 0, 0, 0.0, 10.0, True) for offset in (2, 1)
    ]
    assert fill_missing_days(filled_df.drop("is_filled")).filter("is_filled").isEmpty()


def test_serving_averages_require_28_day_window_and_use_its_oldest_days(spark):
    history_df = create_small_dataframe(
        spark,
        make_increasing_sales("long", 30) + make_increasing_sales("short", 27),
        schemas.DAYS,
    )
    long_profile, short_profile = sorted(
        build_sku_profiles(history_df).drop("series").collect()
    )
    assert sorted(compute_latest_features(history_df).collect()) == [
        long_profile,
        short_profile,
    ]
    assert long_profile[1:-1] == (30, LAST_DAY, 30, 24, 17, 3, 6, 9.5)
    assert short_profile[1:] == (27, LAST_DAY, 27, 21, 14, 0, 0, 0, 0)


def test_last_61_days_are_held_out_and_unseen_skus_are_encoded_as_unknown(spark):
    rows = (
        make_increasing_sales("b", 70)
        + make_increasing_sales("B", 62)
        + make_increasing_sales("A new one", 61)
    )
    history_df = create_small_dataframe(spark, rows, schemas.DAYS)
    sku_codes_df = splits.build_train_sku_codes(history_df, LAST_DAY)
    matrix_df = splits.build_model_matrix(
        add_features(history_df), sku_codes_df, LAST_DAY
    )
    assert sorted(
        matrix_df.groupBy("sku", "sku_encoded", "split").count().collect()
    ) == [
        ("A new one", -1, "test", 61),
        ("B", 0, "test", 61),
        ("B", 0, "train", 1),
        ("b", 1, "test", 61),
        ("b", 1, "train", 9),
    ]


@pytest.mark.parametrize("lengths", [[1, 2], [4], [5, 5, 5, 5], [1, 30, 1, 2, 1]])
def test_folds_from_boundary_rows_match_global_row_numbering(spark, lengths):
    skus = ["", "B", "a", "\uff21", "\U0001f95b"]
    rows = [
        row
        for sku, length in zip(skus, lengths)
        for row in make_increasing_sales(sku, length)
    ]
    history_df = create_small_dataframe(spark, rows, schemas.DAYS)
    expected_df = splits.with_positions_and_folds(history_df).drop("position")
    assert_same_rows(
        splits.assign_folds_by_position(history_df), collect_records(expected_df)
    )


def test_features_are_independent_of_partitioning_and_time_zone(spark, odd_shop):
    expected = collect_records(Shop(spark, odd_shop).features())
    conf_overrides = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    with settings(spark, conf_overrides):
        assert_same_rows(Shop(spark, odd_shop).features(), expected)
