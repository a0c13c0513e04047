"""Retail calendar expressions and strict date parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Holidays, as (month, day of month).
HOLIDAYS = [(1, 1), (1, 7), (3, 8), (5, 1), (12, 1), (12, 31)]

# Weekdays of the fortnightly promotion (Monday = 0): Thursday, Friday and Saturday.
PROMO_WEEKDAYS = [3, 4, 5]

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is malformed or invalid."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def is_weekend(date: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(date) >= 5


def is_holiday(date: Column | str) -> Column:
    """Return whether the date's month and day are in `HOLIDAYS`."""
    month_and_day = F.month(date) * 100 + F.dayofmonth(date)
    return month_and_day.isin([month * 100 + day for month, day in HOLIDAYS])


def is_scheduled_promo(date: Column | str) -> Column:
    """Return whether the date falls on one of the `PROMO_WEEKDAYS` in an even ISO week."""
    return (F.weekofyear(date) % 2 == 0) & F.weekday(date).isin(PROMO_WEEKDAYS)


def calendar_features(date: Column | str) -> dict[str, Column]:
    """Return the feature table's calendar expressions, keyed by column name."""
    return {
        "day_of_week": F.weekday(date),
        "month": F.month(date),
        "year": F.year(date),
        "day_of_month": F.dayofmonth(date),
        "is_weekend": is_weekend(date).cast("int"),
        "is_holiday": is_holiday(date).cast("int"),
    }
