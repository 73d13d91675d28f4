"""Moving averages and gap filling for time series with one row per calendar period.

Each series is processed by a single task, which is fine at daily or weekly grain. For series that
grow with data volume, see :func:`reelmart.operators.ordering.with_series_columns`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)


def trailing_window(window: WindowSpec, window_size: int) -> WindowSpec:
    """Return a frame of up to ``window_size`` rows, ending at the current row."""
    if window_size < 1:
        raise ValueError("a moving average needs a length of at least 1")
    return window.rowsBetween(1 - window_size, Window.currentRow)


def frame_mean(value_col: str, frame: WindowSpec) -> Column:
    """Average the frame's non-null values as a double. ``avg`` would keep only six decimals."""
    return try_divide(
        F.sum(value_col).over(frame).cast("double"), count(value_col).over(frame)
    )


def comparable_frame_mean(amount_col: str, frame: WindowSpec) -> Column:
    """Average two-decimal amounts with enough precision that only equal means compare equal."""
    total = F.sum(amount_col).over(frame).cast("decimal(26,2)")
    return try_divide(total, count(amount_col).over(frame).cast("decimal(10,0)"))


def moving_average(
    df: DataFrame,
    value_col: str,
    order_col: str,
    window_size: int,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each series' trailing mean over ``window_size`` rows. Missing periods are skipped."""
    frame = trailing_window(Window.partitionBy(*by).orderBy(order_col), window_size)
    return df.withColumn(output_col, frame_mean(value_col, frame))


def fill_missing_weeks(
    df: DataFrame, by: Sequence[str], week_col: str, until: date | None = None
) -> DataFrame:
    """Add zero-filled rows for missing weeks, up to each series' last week or to ``until``."""
    measures = [name for name in df.columns if name not in (*by, week_col)]
    next_week = lead(week_col).over(Window.partitionBy(*by).orderBy(week_col))
    trailing_days = datediff(lit(until), week_col) if until else lit(0)
    return (
        df.withColumn(
            "_gap", coalesce(datediff(next_week, week_col) - 7, trailing_days)
        )
        .withColumn("_days", explode(sequence(lit(0), col("_gap"), lit(7))))
        .select(
            *by,
            date_add(week_col, "_days").alias(week_col),
            *(when(col("_days") == 0, col(m)).otherwise(0).alias(m) for m in measures),
        )
    )


def previous_period_value(
    value_col: str, period: Column, step: int, by: Sequence[str]
) -> Column:
    """Return the previous row's value if its integer period is exactly ``step`` less, else null."""
    window = Window.partitionBy(*by).orderBy(period)
    return when(lag(period).over(window) == period - step, lag(value_col).over(window))
