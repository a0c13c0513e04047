"""Streaming forecast accuracy metrics over incoming forecasts and sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.accuracy import WEEK_KEY, error_terms, weekly_errors
from shelfcast.operators.history import (
    deduplicate_reports,
    has_day_key,
    filter_reports_by_days,
)
from shelfcast.operators.skew import lookup_join
from shelfcast.session import materialize
from shelfcast.sources import schemas
from shelfcast.sources.schemas import DAY_KEY
from shelfcast.sources.table import Table
from shelfcast.streaming.runner import Pace, deduplicate_stream, read_stream, start


def follow_forecast_errors(
    spark: SparkSession, archive: str, reports: str, output: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Incrementally update each model's weekly error totals in `weekly_errors`.

    Forecasts and sales can arrive in either order, and late reports revise a day's sales. A
    stream-stream join cannot retract its output, so both inputs are stored in the `forecasts` and
    `sales` tables. Each micro-batch looks up only the affected SKU days, subtracts their old errors
    from the weekly totals and adds the new ones. The tables are also used for deduplication, and
    only days that have a forecast are aggregated.
    """
    forecasts_table = Table(spark, f"{output}/forecasts", lookup_by=DAY_KEY)
    sales_table = Table(spark, f"{output}/sales", lookup_by=DAY_KEY)
    errors_table = Table(spark, f"{output}/weekly_errors", lookup_by=WEEK_KEY)
    forecast_stream = read_stream(
        spark, archive, schemas.FORECAST_ARCHIVE, pace
    ).selectExpr(
        "true AS is_forecast",
        "forecast_id AS id",
        *DAY_KEY,
        "model_tag",
        "predicted_sales",
    )
    report_stream = (
        read_stream(spark, reports, schemas.SALES_REPORTS, pace)
        .filter(has_day_key() & F.isnotnull("sales"))
        .selectExpr("false AS is_forecast", "record_id AS id", *DAY_KEY, "sales")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        forecasts_df = batch_df.filter("is_forecast").drop("is_forecast", "sales")
        reports_df = batch_df.filter("NOT is_forecast").selectExpr(
            "id AS record_id", *DAY_KEY, "sales"
        )
        to_score_df = materialize(
            _get_forecasts_to_score(forecasts_df, reports_df, forecasts_table)
        )
        daily_sales_df = _get_old_and_new_sales(to_score_df, reports_df, sales_table)
        scored_df = lookup_join(
            to_score_df, daily_sales_df, DAY_KEY, "id", "inner", census=to_score_df
        )

        terms_df = _error_changes(
            scored_df.filter("NOT (was_stored AND sales <=> old_sales)")
        )
        if errors_table.exists():
            terms_df = materialize(weekly_errors(terms_df))
            terms_df = terms_df.unionByName(errors_table.lookup(terms_df))
        # Write the totals first: a retry that recomputes them needs the other two tables unchanged.
        errors_table.upsert(weekly_errors(terms_df), WEEK_KEY, batch_id=batch_id)
        sales_table.append(reports_df, batch_id)
        forecasts_table.append(
            to_score_df.filter("NOT was_stored").select(*forecasts_df.columns), batch_id
        )

    return start(
        forecast_stream.unionByName(report_stream, allowMissingColumns=True),
        process_batch,
        output,
        pace,
    )


def _get_forecasts_to_score(
    forecasts_df: DataFrame, reports_df: DataFrame, forecasts_table: Table
) -> DataFrame:
    """Return deduplicated new forecasts, plus stored ones (`was_stored`) for days in `reports_df`."""
    new_df = deduplicate_stream(forecasts_df, "id").withColumn(
        "was_stored", F.lit(False)
    )
    if not forecasts_table.exists():
        return new_df
    to_rescore_df = forecasts_table.lookup(reports_df).withColumn(
        "was_stored", F.lit(True)
    )
    return new_df.join(
        forecasts_table.lookup(forecasts_df), "id", "left_anti"
    ).unionByName(to_rescore_df)


def _get_old_and_new_sales(
    days: DataFrame, reports_df: DataFrame, sales_table: Table
) -> DataFrame:
    """Return each day's updated `sales` total, and its `old_sales` total from stored reports only."""
    all_reports_df = reports_df.withColumn("is_old", F.lit(False))
    if sales_table.exists():
        stored_df = sales_table.lookup(days, whole_buckets=True)
        all_reports_df = all_reports_df.unionByName(
            stored_df.withColumn("is_old", F.lit(True))
        )
    return (
        deduplicate_reports(
            filter_reports_by_days(all_reports_df, days), {"is_old": F.max}
        )
        .groupBy(*DAY_KEY)
        .agg(
            F.sum("sales").alias("sales"),
            F.expr("sum(sales) FILTER (WHERE is_old) AS old_sales"),
        )
    )


def _error_changes(scored: DataFrame) -> DataFrame:
    """Return error terms against `sales`, retracting any already counted against `old_sales`."""
    signed_sales_expr = (
        "stack(2, 1, sales, -1, if(was_stored, old_sales, NULL)) AS (sign, sales)"
    )
    signed_df = scored.selectExpr(
        "model_tag", "date", "predicted_sales", signed_sales_expr
    )
    return error_terms(signed_df.filter("sales IS NOT NULL"))
