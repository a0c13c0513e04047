"""Search and aggregation over time series arrays: one SKU's dates and values, oldest first."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Descending powers of two, enough to reach any index in 10,000 years of daily data.
_BINARY_SEARCH_STEPS = (
    f"array({', '.join(str(2**power) for power in range(21, -1, -1))})"
)


def count_less_than(sorted_values: Column | str, limit: Column) -> Column:
    """Count the values strictly below `limit` in a sorted array. A null array yields 0."""
    return _bisect(sorted_values, lambda value: value < limit)


def count_at_most(sorted_values: Column | str, limit: Column) -> Column:
    """Count the values at or below `limit` in a sorted array. A null array yields 0."""
    return _bisect(sorted_values, lambda value: value <= limit)


def _bisect(
    sorted_values: Column | str, predicate: Callable[[Column], Column]
) -> Column:
    def advance(pos: Column, step: Column) -> Column:
        return F.when(
            predicate(F.get(sorted_values, pos + step - 1)), pos + step
        ).otherwise(pos)

    return F.aggregate(F.expr(_BINARY_SEARCH_STEPS), F.lit(0), advance)


def array_slice(values: Column | str, start: Column, end: Column) -> Column:
    """Return the zero-based slice `[start, end)`. The result is never null."""
    start = F.greatest(start, F.lit(0))
    return F.coalesce(
        F.slice(values, start + 1, F.greatest(end - start, F.lit(0))), F.array()
    )


def count_equal(values: Column | str, target: Column | int) -> Column:
    """Count the array elements equal to `target`."""
    return F.array_size(values) - F.array_size(F.array_remove(values, target))


def array_sum(values: Column) -> Column:
    """Return the sum of the non-null integers, or null if there are none, like SQL `sum`."""
    return F.aggregate(
        values,
        F.lit(None).cast("long"),
        lambda acc, value: F.coalesce(acc + value, acc, value),
    )


def array_mean(values: Column) -> Column:
    """Return the mean of the non-null integers, or null if there are none."""
    return F.try_divide(array_sum(values), F.array_size(F.array_compact(values)))


def array_std(values: Column, mean: Column) -> Column:
    """Return the sample standard deviation around `mean`, ignoring nulls.

    The result is null if there are fewer than two non-null values.
    """
    non_null = F.array_compact(values)
    sum_squares = F.aggregate(
        non_null, F.lit(0.0), lambda acc, value: acc + (value - mean) ** 2
    )
    return F.when(
        F.array_size(non_null) > 1, F.sqrt(sum_squares / (F.array_size(non_null) - 1))
    )
