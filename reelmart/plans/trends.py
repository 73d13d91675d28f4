"""Weekly time series by cinema and city. Each has one row per week, regardless of sales volume."""

from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, when

from reelmart.functions.money import sum_sales_or_zero
from reelmart.operators.series import fill_missing_weeks, frame_mean, moving_average
from reelmart.plans.reports import aggregate_weekly_sales
from reelmart.warehouse import Source, Warehouse, YearRange, open_warehouse


def weekly_sales(
    spark: SparkSession,
    source: Source,
    *,
    years: YearRange | None = None,
    by: Sequence[str] = ("state", "city"),
) -> DataFrame:
    """Sum sales by ISO week and cinema attributes, omitting weeks with no sales."""
    return aggregate_weekly_sales(open_warehouse(spark, source), years, by)


def cinema_calendar_moving_avg(
    spark: SparkSession, source: Source, *, weeks: int = 8
) -> DataFrame:
    """Compute each cinema's moving average of sales by calendar week, zero-filling missing weeks."""
    series = _build_dense_weekly_series(open_warehouse(spark, source), "cinema_key")
    avg_col = f"ma_{weeks}week"
    return moving_average(
        series, "week_sales", "week_start_date", weeks, avg_col, by=["cinema_key"]
    )


def weekly_sales_anomalies(
    spark: SparkSession, source: Source, *, weeks: int = 8, deviations: float = 3
) -> DataFrame:
    """Detect anomalies in each city's weekly sales using a rolling z-score.

    A week is anomalous if its sales are more than ``deviations`` sample standard deviations from
    the mean of the preceding ``weeks``. Weeks with no sales count as zero.
    """
    if weeks < 2:
        raise ValueError("a standard deviation needs at least 2 weeks")
    lookback = (
        Window.partitionBy("city").orderBy("week_start_date").rowsBetween(-weeks, -1)
    )
    # Use integer cents and square both sides to compare without division, square roots or rounding.
    cents = (col("week_sales") * 100).cast("decimal(38,0)")
    total = F.sum(cents).over(lookback)
    scaled_diff = col("excess")
    scaled_var = col("spread")
    threshold_sq = Fraction(str(deviations)) ** 2
    is_anomaly = scaled_diff * scaled_diff * (
        (weeks - 1) * threshold_sq.denominator
    ) > scaled_var * (weeks * threshold_sq.numerator)
    return (
        _build_dense_weekly_series(open_warehouse(spark, source), "city")
        .withColumns(
            {
                "known": count("*").over(lookback),
                "baseline": frame_mean("week_sales", lookback),
                "excess": cents * weeks - total,
                "spread": F.sum(cents * cents).over(lookback) * weeks - total * total,
            }
        )
        .filter((col("known") == weeks) & is_anomaly)
        .select(
            "city",
            "week_start_date",
            "week_sales",
            "baseline",
            (sqrt(scaled_var.cast("double") / (weeks * (weeks - 1))) / 100).alias(
                "deviation"
            ),
            when(scaled_diff > 0, "high").otherwise("low").alias("direction"),
        )
    )


def smoothed_cinema_sales(
    spark: SparkSession,
    source: Source,
    *,
    level_weight: float = 0.4,
    trend_weight: float = 0.1,
) -> DataFrame:
    """Apply double exponential smoothing (Holt's method) to each cinema's weekly sales.

    This responds to changes faster than a moving average. Each week depends on the previous week's
    result, which window functions cannot express, so each series is processed in a Python UDF.
    """

    def smooth_series(series: pa.Table) -> pa.Table:
        series = series.sort_by("week_start_date")
        first, *rest = series["amount"].to_pylist()
        levels, trends = [first], [0.0]
        for amount in rest:
            level = level_weight * amount + (1 - level_weight) * (
                levels[-1] + trends[-1]
            )
            trends.append(
                trend_weight * (level - levels[-1]) + (1 - trend_weight) * trends[-1]
            )
            levels.append(level)
        smoothed = series.drop_columns("amount").append_column("sales_level", [levels])
        return smoothed.append_column("sales_trend", [trends])

    weekly = _build_dense_weekly_series(
        open_warehouse(spark, source), "cinema_key"
    ).drop("txn_count")
    schema_ddl = ", ".join(f"{name} {dtype}" for name, dtype in weekly.dtypes)
    return (
        weekly.withColumn("amount", col("week_sales").cast("double"))
        .groupBy("cinema_key")
        .applyInArrow(
            smooth_series, f"{schema_ddl}, sales_level double, sales_trend double"
        )
    )


def _build_dense_weekly_series(warehouse: Warehouse, group_col: str) -> DataFrame:
    """Aggregate weekly transaction counts and sales by a cinema column.

    Missing weeks between each group's first and last week are zero-filled.
    """
    totals = (
        warehouse.sales(
            date=["week_start_date"],
            cinema=[] if group_col == "cinema_key" else [group_col],
        )
        .groupBy(group_col, "week_start_date")
        .agg(count("*").alias("txn_count"), sum_sales_or_zero().alias("week_sales"))
    )
    return fill_missing_weeks(totals, [group_col], "week_start_date")
