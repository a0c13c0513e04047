"""Strict parsing of CSV fields and numbers, and number formatting for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_WELL_QUOTED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, returning null if the quoting is malformed.

    `from_csv` would repair malformed quotes and pad short lines instead of reporting them.
    """
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1)
    unquoted = F.transform(
        fields,
        lambda field: F.replace(
            F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        ),
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_WELL_QUOTED_LINE), unquoted
    )


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ASCII digits with an optional minus sign as `data_type`, returning null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse an integer with an optional fractional part as a finite double, or return null."""
    return F.when(text.rlike(_DECIMAL_PATTERN), to_finite_double(text))


def to_finite_double(value: Column) -> Column:
    """Cast to double, returning null for non-numeric or non-finite values."""
    number = value.try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def format_units(value: Column | str) -> Column:
    """Round half-even to an integer and format with thousands separators, e.g. '-12,345'."""
    return F.format_number(F.bround(value, 0), 0)


def format_percent(value: Column | str) -> Column:
    """Format a percentage rounded half-even to two decimal places, e.g. '7.50%'."""
    return F.when(F.isnotnull(value), F.format_string("%.2f%%", F.bround(value, 2)))
