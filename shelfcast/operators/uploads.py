"""Parse uploaded sales history CSV files, provided as one row per physical line."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_iso_date
from shelfcast.functions.text import parse_csv_fields, parse_decimal, parse_integer
from shelfcast.operators.skew import lookup_join
from shelfcast.sources.schemas import DAY_COLUMNS, DAY_VALUES

# Deduplication order: when uploaded lines share a SKU and date, the last one is kept.
UPLOAD_ORDER = ["uploaded_at", "upload_id", "line_no"]

_LEADING_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def parse_headers(lines_df: DataFrame) -> DataFrame:
    """Parse each file's first line into column `names`, or null if it cannot be parsed."""
    header = F.regexp_replace("line", _LEADING_BYTE_ORDER_MARK, "")
    names = F.when(header != "", parse_csv_fields(header))
    return lines_df.filter("line_no = 1").select("upload_id", names.alias("names"))


def _get_file_layouts(lines_df: DataFrame) -> DataFrame:
    """Return the field count and column positions of files that have each required column once."""
    required_cols = F.filter("names", lambda name: name.isin(DAY_COLUMNS))
    positions = [
        F.array_position("names", name).cast("int").alias(name) for name in DAY_COLUMNS
    ]
    return (
        parse_headers(lines_df)
        .filter(F.sort_array(required_cols) == F.lit(sorted(DAY_COLUMNS)))
        .select(
            "upload_id",
            F.size("names").alias("width"),
            F.struct(*positions).alias("place"),
        )
    )


def _parse_values(raw_values: Column) -> dict[str, Column]:
    return {
        "date": parse_iso_date(raw_values["date"]),
        "sku": F.nullif(raw_values["sku"], F.lit("")),
        "sales": parse_integer(raw_values["sales"], "bigint"),
        "is_promo": parse_integer(raw_values["is_promo"], "int"),
        "discount": parse_decimal(raw_values["discount"]),
        "price": parse_decimal(raw_values["price"]),
    }


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into six typed values, or nulls and the first `reject_reason`.

    Lines are joined to their file's small column layout and parsed independently, so even a single
    large file is processed in parallel.
    """
    raw_values = F.col("text")
    required_fields = [
        F.try_element_at("fields", f"place.{name}").alias(name) for name in DAY_COLUMNS
    ]
    has_bad_number = reduce(
        or_, [F.isnull(name) & (raw_values[name] != "") for name in DAY_VALUES]
    )
    reason = (
        F.when(F.isnull("width"), "bad_header")
        .when(~F.array_size("fields").eqNullSafe(F.col("width")), "bad_shape")
        .when(F.isnull("date"), "bad_date")
        .when(F.isnull("sku"), "missing_sku")
        .when(has_bad_number, "bad_number")
    )
    value_cols = [
        F.when(F.isnull("reject_reason"), F.col(name)).alias(name)
        for name in DAY_COLUMNS
    ]
    data_lines_df = lines_df.filter("line_no > 1 AND line <> ''")
    return (
        lookup_join(
            data_lines_df,
            _get_file_layouts(lines_df),
            ["upload_id"],
            "line_no",
            census=lines_df,
        )
        .withColumn("fields", parse_csv_fields(F.col("line")))
        .withColumn("text", F.struct(*required_fields))
        .withColumns(_parse_values(raw_values))
        .withColumn("reject_reason", reason)
        .select(*lines_df.columns, *value_cols, "reject_reason")
    )


def accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid typed rows with their source file and line number."""
    return parsed_df.filter("reject_reason IS NULL").drop("line", "reject_reason")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed parsing, with their raw text and rejection reason."""
    return parsed_df.filter("reject_reason IS NOT NULL").drop(*DAY_COLUMNS)


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Report each file's missing and extra header columns and its data quality metrics."""
    file_stats_df = (
        parse_lines(lines_df)
        .groupBy("upload_id", "line", "sku", "date")
        .agg(F.count("*").alias("copies"))
        .groupBy("upload_id")
        .agg(
            F.sum("copies").alias("data_lines"),
            F.sum(F.col("copies") - 1).alias("repeated_lines"),
            F.sum(F.when(F.isnotnull("sku"), F.col("copies"))).alias("accepted_lines"),
            F.count_distinct("sku").alias("skus"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    names = F.coalesce("names", F.array())
    return (
        lines_df.select("upload_id")
        .distinct()
        .join(parse_headers(lines_df), "upload_id", "left")
        .select(
            "upload_id",
            F.array_except(F.lit(DAY_COLUMNS), names).alias("missing_columns"),
            F.filter(names, lambda name: ~name.isin(DAY_COLUMNS)).alias(
                "extra_columns"
            ),
        )
        .join(file_stats_df, "upload_id", "left")
        .fillna(0)
    )
