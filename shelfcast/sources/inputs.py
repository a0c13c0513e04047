"""Input readers that raise clear errors for missing paths and schema mismatches."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import InputError
from shelfcast.sources import files
from shelfcast.sources.csv_files import read_csv
from shelfcast.sources.schemas import require_columns
from shelfcast.sources.table import Table


def open_input(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read `location` as a `Table` if one exists, as CSV if it ends in `.csv`, or else as Parquet.

    `schema` applies only to CSV. Other formats are returned with all their columns.
    """
    files.require_exists(spark, location)
    table = Table(spark, location)
    if table.exists():
        return table.read()
    if files.has_suffix(location, ".csv"):
        return read_csv(spark, location, schema)
    try:
        return spark.read.parquet(location)
    except AnalysisException as exc:
        raise InputError(
            f"No complete table at {location}: {exc.getCondition()}"
        ) from exc


def read_input(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read an input and validate it against its declared schema."""
    return require_columns(open_input(spark, location, schema), schema, location)
