"""Heuristics for demand, pricing and order quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.dates import is_weekend

# Demand relative to a baseline day: seasonal and weekend multipliers, and lift per 1% discount.
HIGH_SEASON_MONTHS = [12, 1]
HIGH_SEASON_FACTOR = 1.3
LOW_SEASON_MONTHS = [6, 7]
LOW_SEASON_FACTOR = 0.8
WEEKEND_FACTOR = 1.2
LIFT_PER_DISCOUNT = 2


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to 0."""
    return F.greatest(value, F.lit(0.0))


def season_factor(date: Column | str) -> Column:
    """Return the seasonal demand multiplier for the date's month."""
    month = F.month(date)
    return (
        F.when(month.isin(HIGH_SEASON_MONTHS), HIGH_SEASON_FACTOR)
        .when(month.isin(LOW_SEASON_MONTHS), LOW_SEASON_FACTOR)
        .otherwise(1.0)
    )


def weekend_factor(date: Column | str) -> Column:
    """Return the weekend demand multiplier, or 1.0 on weekdays."""
    return F.when(is_weekend(date), WEEKEND_FACTOR).otherwise(1.0)


def discount_lift(discount_pct: Column) -> Column:
    """Return the demand multiplier for a percentage discount."""
    return 1 + LIFT_PER_DISCOUNT * discount_pct / 100


def discounted_price(regular_price: Column, discount_pct: Column) -> Column:
    """Apply a percentage discount to the regular price."""
    return regular_price * (1 - discount_pct / 100)


def order_quantity(demand: Column, stock: Column) -> Column:
    """Return the quantity to order so that stock covers demand. Null stock is treated as 0."""
    return F.round(clip_at_zero(demand - F.coalesce(stock, F.lit(0))), 2)
