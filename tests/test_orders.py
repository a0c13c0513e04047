"""Tests for forecast responses, using cases that can be verified by hand."""

import json

import numpy as np
import pytest

from shelfcast.functions.text import format_percent, format_units
from shelfcast.models.trees import NODE, make_leaf
from shelfcast.session import create_small_dataframe
from shelfcast.sources.table import Table
from tests.shops import at, days_ago

# Scores -5 with no discount, 10.125 for discounts up to 25%, and 30 for larger discounts.
DISCOUNT_TREE = [
    (0, 0.0, 1, 2, 0.0),
    make_leaf(-5.0),
    (0, 25.0, 3, 4, 0.0),
    make_leaf(10.125),
    make_leaf(30.0),
]

HISTORY = [
    (days_ago(2), "A", 4, 0, 0.0, 1.0),
    (days_ago(0), "A", 6, 0, 0.0, 1.0),
    (days_ago(1), "B", 500, 0, 0.0, 1.0),
    (days_ago(9), "C", 3, 0, 0.0, 1.0),
    (days_ago(1), "C", None, 0, 0.0, 1.0),
]


def promo(sku: str, start_offset: int, end_offset: int, discount: float = 20.0) -> dict:
    """Build a request item with a promotion between two zero-based forecast day offsets."""
    dates = {
        "promo_start": str(days_ago(-start_offset)),
        "promo_end": str(days_ago(-end_offset)),
    }
    return {"sku": sku, "discount": discount, **dates}


REQUEST_CASES = {
    "plain": (4, [promo("A", 1, 2)]),
    "overlap": (3, [promo("A", 0, 1), promo("A", 1, 2, 40.0)]),
    "inverted": (None, [promo("A", 2, 1)]),
    "starts on the last day": (1, [promo("A", 0, 0)]),
    "before all history": (1, [promo("A", -99, 0)]),
    "several": (1, [promo("B", 0, 0), promo("A", 0, 0), promo("unknown", 0, 0)]),
    "unknown stock": (1, [promo("A", 0, 0), promo("C", 0, 0)]),
    "no days": (0, [promo("B", 0, 5)]),
    "no items": (7, []),
}


def test_formats_units_and_percentages(spark):
    values_df = create_small_dataframe(
        spark, [(v,) for v in (-12344.5, -0.4, 1.5, 7.125, None)], "value double"
    )
    assert values_df.select(
        format_units("value"), format_percent("value")
    ).collect() == [
        ("-12,344", "-12344.50%"),
        ("0", "-0.40%"),
        ("2", "1.50%"),
        ("7", "7.12%"),
        (None, None),
    ]
