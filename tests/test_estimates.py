"""Tests for model fits and approximate aggregates against reference results or error bounds."""

import math
from collections import Counter
from datetime import timedelta

import pytest
from shelfcast.models.multipliers import fit_multipliers
from shelfcast.plans import accuracy, accuracy_sql, demand, demand_sql, forecasts
from shelfcast.session import create_small_dataframe
from shelfcast.sources import schemas
from shelfcast.sources.table import Table
from tests import brute_force
from tests.compare import assert_same_rows, collect_records, run_sql
from tests.shops import days_ago


def test_recursive_forecast_feeds_predictions_back(spark, any_shop):
    score = brute_force.build_active_scorer(any_shop)
    histories = brute_force.group_days_by_sku(any_shop)
    last_date = max(series[-1]["date"] for series in histories.values())
    expected = []
    for sku, series in histories.items():
        for step in range(1, 15):
            forecast_date = last_date + timedelta(step)
            is_promo = int(
                forecast_date.isocalendar().week % 2 == 0
                and forecast_date.weekday() in (3, 4, 5)
            )
            promo_plan = {
                "date": forecast_date,
                "is_promo": is_promo,
                "discount": 20.0 * is_promo,
            }
            features = brute_force.compute_last_day_features([*series, promo_plan]) | {
                "sku_encoded": 0
            }
            prediction = max(0.0, score(features))
            series.append(promo_plan | {"sales": prediction})
            expected.append(
                {"sku": sku, "step": step, **promo_plan, "predicted_sales": prediction}
            )
    assert_same_rows(forecasts.recursive_forecast(spark, any_shop), expected)


def test_smoothing_selects_alpha_with_lowest_mse(spark, any_shop):
    def fit_exponential_smoothing(values: list[int], alpha: float) -> dict:
        level, sse = values[0], 0.0
        for value in values[1:]:
            sse += (value - level) ** 2
            level += alpha * (value - level)
        return {"alpha": alpha, "mse": sse / (len(values) - 1), "level": level}

    expected = []
    for sku, series in brute_force.group_days_by_sku(any_shop).items():
        values = [
            row["sales"]
            for row in series
            if row["is_promo"] == 0 and row["sales"] is not None
        ]
        if len(values) > 1:
            fits = [
                fit_exponential_smoothing(values, tenths / 10)
                for tenths in range(1, 10)
            ]
            expected.append(
                {"sku": sku, "days": len(values)}
                | min(fits, key=lambda fit: fit["mse"])
            )
    assert_same_rows(demand.smoothing_baseline_fit(spark, any_shop), expected)


def assert_totals_agree(records: list[dict], multipliers_df, baselines_df) -> dict:
    """Assert fitted and actual sales totals match per SKU and factor level; return the multipliers."""
    multipliers = {
        (row.factor, row.level): row.multiplier for row in multipliers_df.collect()
    }
    baseline_by_sku = dict(baselines_df.collect())
    actual = Counter()
    fitted = Counter()
    for record in records:
        if (
            record["sales"] is not None
            and record["sales"] >= 0
            and record["is_promo"] in (0, 1)
        ):
            month = record["date"].month
            is_weekend = int(record["date"].weekday() > 4)
            levels = [
                ("month", month),
                ("is_weekend", is_weekend),
                ("is_promo", record["is_promo"]),
            ]
            for group in [record["sku"], *levels]:
                actual[group] += record["sales"]
                fitted[group] += baseline_by_sku[record["sku"]] * math.prod(
                    map(multipliers.get, levels)
                )
    assert dict(fitted) == pytest.approx(dict(actual), rel=1e-8, abs=1e-8)
    return multipliers


@pytest.mark.parametrize(
    "days",
    [
        pytest.param([], id="no days"),
        pytest.param([(0, 0, 0), (1, 0, 1)], id="nothing sold"),
        pytest.param(
            [(0, 9, 1), (1, 9, 1), (2, 3, 0), (3, 3, 0)], id="promotions at weekends"
        ),
        pytest.param([(0, 0, 0), (2, 0, 0), (20, 5, 0), (21, 8, 0)], id="idle January"),
    ],
)
def test_multipliers_reproduce_totals_for_sparse_histories(spark, days):
    rows = [
        (days_ago(offset), "A", sales, is_promo, 0.0, 1.0)
        for offset, sales, is_promo in days
    ]
    records = [dict(zip(schemas.DAY_COLUMNS, row)) for row in rows]
    assert_totals_agree(
        records, *fit_multipliers(create_small_dataframe(spark, rows, schemas.DAYS))
    )


def assert_quantiles(
    estimates_df, groups: list[dict], probabilities: list[float]
) -> None:
    """Assert each row holds a group's key, count and quantiles, within 1% rank error."""
    values_by_key = {
        tuple(group.values())[:-1]: tuple(group.values())[-1] for group in groups
    }
    rows = estimates_df.collect()
    assert sorted(row[:-4] for row in rows) == sorted(values_by_key)
    for row in rows:
        values = values_by_key[row[:-4]]
        assert row[-4] == len(values)
        for probability, estimate in zip(probabilities, row[-3:]):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (
                probability + 0.01
            ) * len(values)
            assert sum(value <= estimate for value in values) >= (
                probability - 0.01
            ) * len(values)


def test_sales_quantiles(spark, any_shop):
    groups = run_sql(demand_sql.SALES_BY_MONTH_AND_PROMO, any_shop)
    assert_quantiles(
        demand.approx_sales_quantiles(spark, any_shop), groups, [0.5, 0.9, 0.99]
    )


def test_forecast_error_bands(spark, any_shop):
    groups = run_sql(accuracy_sql.FORECAST_ERRORS_BY_LEAD_WEEK, any_shop)
    bands_df = accuracy.approx_forecast_error_bands(spark, any_shop)
    assert_quantiles(bands_df, groups, [0.05, 0.5, 0.95])


def test_approx_active_sku_counts_are_within_five_percent(spark, any_shop):
    exact = run_sql(f"{demand_sql.EXACT_ACTIVE_SKUS} ORDER BY date", any_shop)
    estimates = collect_records(
        demand.approx_active_skus(spark, any_shop).orderBy("date")
    )
    assert [row.pop("date") for row in estimates] == [row.pop("date") for row in exact]
    assert estimates == [pytest.approx(row, rel=0.05) for row in exact]
