"""Joint estimation of shop-wide month, weekend and promotion multipliers.

Sales are modelled as a per-SKU base times one multiplier per factor, so that fitted and actual
totals match for every SKU and factor level. This is a Poisson regression with SKU fixed effects.
Given the multipliers, each base has a closed form, so Newton's method solves for 16 unknowns
regardless of SKU count. It takes a few iterations, each a single aggregation over one row per SKU.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import ModelError
from shelfcast.functions.dates import calendar_features
from shelfcast.session import materialize, create_small_dataframe

FACTORS = {"month": range(1, 13), "is_weekend": range(2), "is_promo": range(2)}

_LEVELS = [(factor, level) for factor, levels in FACTORS.items() for level in levels]
_CELLS = [dict(zip(FACTORS, levels)) for levels in itertools.product(*FACTORS.values())]
_DESIGN_MATRIX = np.array(
    [[cell[f] == level for f, level in _LEVELS] for cell in _CELLS], dtype=int
)

_TOLERANCE = 1e-10
_MAX_ITERATIONS = 200
_MAX_LOG_STEP = 2.0


def fit_multipliers(daily_sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit a multiplier for each observed factor level and a `base` for each SKU.

    Each factor's lowest level with nonzero sales is its reference level, with multiplier 1.
    """
    skus = materialize(_cells_by_sku(daily_sales))
    cells = (
        skus.select(F.inline("cells"))
        .groupBy("cell")
        .agg(F.sum("days"), F.sum("units"))
    )
    cell_totals = np.zeros((len(_CELLS), 2), dtype=np.int64)
    for cell, *totals in cells.collect():
        cell_totals[cell] = totals
    level_days, level_units = cell_totals.T @ _DESIGN_MATRIX

    multipliers = _solve_multipliers(skus, level_units)
    rows = zip(_LEVELS, level_days.tolist(), level_units.tolist(), multipliers.tolist())
    report = create_small_dataframe(
        daily_sales.sparkSession,
        [
            (*level, count, units, multiplier)
            for level, count, units, multiplier in rows
            if count
        ],
        "factor string, level int, days bigint, total_sales bigint, multiplier double",
    )
    weights = F.lit(_cell_weights(multipliers).tolist())
    exposure = F.aggregate(
        "cells", F.lit(0.0), lambda acc, c: acc + c.days * weights[c.cell]
    )
    return report, skus.select(
        "sku", F.zeroifnull(F.try_divide("units", exposure)).alias("base")
    )


def _cells_by_sku(daily_sales: DataFrame) -> DataFrame:
    """Aggregate each SKU's total units, and its days and units per combination of factor levels."""
    return (
        daily_sales.filter("sales >= 0 AND is_promo IN (0, 1)")
        .withColumns(calendar_features("date"))
        .groupBy(
            "sku", F.expr("(month - 1) * 4 + is_weekend * 2 + is_promo").alias("cell")
        )
        .agg(F.count("*").alias("days"), F.sum("sales").alias("units"))
        .groupBy("sku")
        .agg(
            F.sum("units").alias("units"),
            F.collect_list(F.struct("cell", "days", "units")).alias("cells"),
        )
    )


def _cell_weights(multipliers: np.ndarray) -> np.ndarray:
    return np.prod(multipliers**_DESIGN_MATRIX, axis=1)


def _solve_multipliers(skus: DataFrame, actual: np.ndarray) -> np.ndarray:
    """Run Newton's method in log space, halving any step that doesn't reduce the residual norm."""
    has_sales = actual > 0
    level_factors = np.array([factor for factor, _ in _LEVELS])
    is_free = has_sales.copy()
    for factor in FACTORS:
        is_free[np.argmax(has_sales & (level_factors == factor))] = False
    scale = np.sqrt(actual[is_free])

    accepted = has_sales.astype(float)
    step = np.zeros(len(_LEVELS))
    best_norm = np.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = accepted * np.exp(step)
        fitted, jacobian = _fitted_totals(skus, candidate)
        if np.all(np.abs(actual - fitted) <= _TOLERANCE * actual):
            return candidate
        residuals = (actual - fitted)[is_free] / scale
        if np.linalg.norm(residuals) >= best_norm:
            step /= 2
            continue
        accepted = candidate
        best_norm = np.linalg.norm(residuals)
        scaled_jacobian = jacobian[np.ix_(is_free, is_free)] / np.outer(scale, scale)
        step[is_free] = (
            np.linalg.lstsq(scaled_jacobian, residuals, rcond=1e-13)[0] / scale
        )
        step /= max(1, np.abs(step).max() / _MAX_LOG_STEP)
    raise ModelError(f"The multipliers did not settle in {_MAX_ITERATIONS} passes")


def _fitted_totals(
    skus: DataFrame, multipliers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return fitted units per level and their Jacobian with respect to the log multipliers."""
    weights = _cell_weights(multipliers)
    design = _DESIGN_MATRIX.astype(float)

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch["units"].to_numpy()
            cells = batch["cells"].flatten()
            sku_indices = batch["cells"].value_parent_indices().to_numpy()
            shares = np.zeros((len(units), len(weights)))
            shares[sku_indices, cells.field("cell").to_numpy()] = cells.field(
                "days"
            ).to_numpy()
            shares *= weights
            shares /= shares.sum(axis=1, keepdims=True)
            cell_units = units @ shares
            level_shares = shares @ design
            jacobian = (design.T * cell_units) @ design - (
                level_shares.T * units
            ) @ level_shares
            values = np.vstack([cell_units @ design, jacobian]).ravel()
            yield pa.record_batch({"place": np.arange(len(values)), "value": values})

    sums = skus.filter("units > 0").select("units", "cells")
    sums = (
        sums.mapInArrow(partial_sums, "place long, value double")
        .groupBy("place")
        .sum("value")
    )
    totals = np.zeros((1 + len(_LEVELS), len(_LEVELS)))
    for flat_ix, value in sums.collect():
        totals.flat[flat_ix] = value
    return totals[0], totals[1:]
