"""One-week-ahead sales forecasts per city."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count_distinct,
    count_if,
    date_add,
    dayofyear,
    greatest,
    hypot,
    lag,
    lit,
    percentile,
    sin,
    weekofyear,
    when,
)

from reelmart.functions.money import sum_sales_or_zero
from reelmart.models.linear import fit_linear
from reelmart.operators.series import fill_missing_weeks, trailing_window
from reelmart.sources.scratch import materialize
from reelmart.warehouse import Source, Warehouse, open_warehouse

_LEVEL_COLUMNS = (
    "last_month",
    "last_week",
    "recent_median",
    "last_quarter",
    "last_half_year",
)
_SEASONAL_WAVES = (1, 2, 3)

# Strength of the prior (the unweighted mean of the level features), in weeks of chain-wide data.
_PRIOR_WEEKS = 3
# The loss is linear in the error, but quadratic below roughly this fraction of the city's level.
_SMALL_ERROR = 0.1
# A zero-sales week after this many weeks with sales marks a closure; the reverse is a reopening.
_SETTLED_WEEKS = 8


def forecast_city_weekly_sales(
    spark: SparkSession, source: Source, *, test_year: int = 2026
) -> DataFrame:
    """Forecast each city's sales one week ahead for the full weeks of a holdout year.

    A pooled regression with a smoothed absolute error loss combines five rolling sales levels per
    city with Fourier terms for yearly seasonality. The levels reset when a city closes or reopens.
    The model is trained on weeks that end before ``test_year``, and each forecast uses only earlier
    weeks. Shorter histories are regularized more strongly toward the mean of the levels.
    """
    test_start = date(test_year, 1, 1)
    weekly_sales = materialize(
        _with_level_features(
            _get_weekly_city_sales(open_warehouse(spark, source), test_start)
        )
    )
    week_start = col("week_start_date")
    features = _build_features()
    max_level = greatest(*_LEVEL_COLUMNS)
    # Each week counts as one chain-wide observation, with cities weighted by their typical sales.
    chain_total = F.sum("last_half_year").over(Window.partitionBy(week_start))
    training_data = weekly_sales.filter(
        (date_add(week_start, 7) <= test_start) & (col("last_half_year") > 0)
    )
    training_data = materialize(
        training_data.withColumn("weight", col("last_half_year") / chain_total)
    )
    # Strengthen the prior for a partial year of data to avoid overfitting one season's trend.
    weeks_covered = training_data.agg(count_distinct(weekofyear(week_start))).first()[0]
    prior_strength = _PRIOR_WEEKS * max(52 / (weeks_covered + 1), 1) ** 4

    def compute_loss_derivatives(forecast: Column) -> tuple[Column, Column]:
        error = forecast - col("amount")
        curvature = (
            col("weight")
            / hypot(error / max_level, lit(_SMALL_ERROR))
            / (max_level * max_level)
        )
        return curvature * error, curvature

    prior = [1 / len(_LEVEL_COLUMNS)] * len(_LEVEL_COLUMNS) + [0] * (
        len(features) - len(_LEVEL_COLUMNS)
    )
    forecast = fit_linear(
        training_data,
        features,
        compute_loss_derivatives,
        prior=prior,
        firmness=prior_strength,
    )
    return weekly_sales.filter(week_start >= test_start).select(
        "city",
        week_start,
        "week_sales",
        greatest(forecast, lit(0.0)).alias("forecast_sales"),
    )


def _get_weekly_city_sales(warehouse: Warehouse, test_start: date) -> DataFrame:
    """Return gap-filled weekly sales per city through the last full week of the test year.

    Only cities with sales before the test year are included.
    """
    latest_week_start = test_start.replace(month=12, day=25)
    last_monday = latest_week_start - timedelta(latest_week_start.weekday())
    city_window = Window.partitionBy("city")
    totals = (
        warehouse.sales(date=["full_date", "week_start_date"], cinema=["city"])
        .filter(col("city").isNotNull() & (col("week_start_date") <= last_monday))
        .groupBy("city", "week_start_date")
        .agg(
            sum_sales_or_zero().alias("week_sales"),
            F.min("full_date").alias("first_sale"),
        )
        .withColumn("first_sale", F.min("first_sale").over(city_window))
        .filter(col("first_sale") < test_start)
        .drop("first_sale")
    )
    return fill_missing_weeks(totals, ["city"], "week_start_date", until=last_monday)


def _with_level_features(weekly_sales: DataFrame) -> DataFrame:
    """Add ``amount`` and rolling sales levels lagged by one week, dropping each city's first week.

    The longer windows average the quartiles so that one bulk booking cannot inflate them for months.
    """
    city_window = Window.partitionBy("city").orderBy("week_start_date")
    is_open = col("amount") > 0
    open_week_count = count_if(is_open).over(
        city_window.rowsBetween(-_SETTLED_WEEKS, -1)
    )
    regime_window = Window.partitionBy("city", "spell").orderBy("week_start_date")

    def rolling_aggregate(num_weeks: int, aggregate: Column) -> Column:
        return aggregate.over(trailing_window(regime_window, num_weeks))

    def rolling_quartile_mean(num_weeks: int) -> Column:
        quartiles = rolling_aggregate(
            num_weeks, percentile("amount", [0.25, 0.5, 0.75])
        )
        return (quartiles[0] + quartiles[1] + quartiles[2]) / 3

    short_term_levels = (
        rolling_aggregate(4, avg("amount")),
        col("amount"),
        rolling_aggregate(5, percentile("amount", 0.5)),
    )
    return (
        weekly_sales.withColumn(
            "amount", greatest(col("week_sales").cast("double"), lit(0.0))
        )
        .withColumn(
            "turns", open_week_count == when(is_open, 0).otherwise(_SETTLED_WEEKS)
        )
        .withColumn("spell", count_if("turns").over(city_window))
        .withColumns(
            dict(
                zip(
                    _LEVEL_COLUMNS,
                    (
                        *short_term_levels,
                        rolling_quartile_mean(13),
                        rolling_quartile_mean(26),
                    ),
                    strict=True,
                )
            )
        )
        .withColumns(
            {column: lag(column).over(city_window) for column in _LEVEL_COLUMNS}
        )
        .dropna(subset=list(_LEVEL_COLUMNS))
    )


def _build_features() -> list[Column]:
    phase = dayofyear("week_start_date") * (math.tau / 365.25)
    fourier_terms = [
        trig_fn(phase * harmonic)
        for harmonic in _SEASONAL_WAVES
        for trig_fn in (sin, cos)
    ]
    return [
        *map(col, _LEVEL_COLUMNS),
        *(col("last_half_year") * term for term in fourier_terms),
    ]
