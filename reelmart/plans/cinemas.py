"""Analyses of cinemas, their regions and their screenings."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    get,
    grouping_id,
    lag,
    lit,
    try_divide,
    when,
)

from reelmart.functions.bands import day_period, hall_size
from reelmart.functions.dates import hour_of, is_weekend
from reelmart.functions.money import sum_sales_or_zero, sales_sum, sum_or_zero
from reelmart.operators.grouping import summarize_by_key
from reelmart.operators.joins import lookup_join
from reelmart.operators.ranking import rank_within
from reelmart.operators.series import previous_period_value
from reelmart.plans.reports import sum_sales_by
from reelmart.warehouse import Source, Warehouse, open_warehouse

# Grouping columns for each level of the area hierarchy, from finest to coarsest.
_AREA_LEVELS = {
    "cinema": ["state", "city", "cinema_name"],
    "city": ["state", "city"],
    "state": ["state"],
    "chain": [],
}
_AREA_LABELS = _AREA_LEVELS["cinema"]
_NEW_CUSTOMER_COLUMNS = [f"new_to_{level}" for level in _AREA_LEVELS]

_SALES_METRIC_COLUMNS = ("txn_count", "tickets_sold", "total_sales")


def cinema_rank_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Rank cinemas by sales per city and year, and compare rank and sales year over year."""
    cinema_cols = ["city", "cinema_name"]
    warehouse = open_warehouse(spark, source)
    sales = warehouse.sales(date=["sale_year"])
    totals = sum_sales_by(sales, warehouse["cinema_dt"], *cinema_cols, "sale_year")
    year = col("sale_year")
    previous_sales = previous_period_value("total_sales", year, 1, cinema_cols).cast(
        "double"
    )
    return rank_within(
        totals, ["city", "sale_year"], "total_sales", "cinema_rank"
    ).withColumns(
        {
            "previous_rank": previous_period_value("cinema_rank", year, 1, cinema_cols),
            "sales_ratio": try_divide(
                col("total_sales").cast("double"), previous_sales
            ),
        }
    )


def regional_sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up yearly sales, tickets and distinct customers by cinema, city, state and chain.

    ``area_level`` distinguishes nulls introduced by the rollup from null labels in the data.
    """
    grouping_sets = [["sale_year", *level_cols] for level_cols in _AREA_LEVELS.values()]
    level_index = bit_count(grouping_id())
    return (
        _aggregate_by_cinema_year(open_warehouse(spark, source))
        .groupingSets(grouping_sets, "sale_year", *_AREA_LABELS)
        .agg(
            get(lit(list(_AREA_LEVELS)), level_index).alias("area_level"),
            *_sales_metric_rollup_aggs(),
            get(array(*map(F.sum, _NEW_CUSTOMER_COLUMNS)), level_index).alias(
                "customers"
            ),
        )
        .select(
            "sale_year",
            "area_level",
            *_AREA_LABELS,
            *_SALES_METRIC_COLUMNS,
            "customers",
        )
    )


def showing_period_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Cube sales by period of the day, day type and hall size, labelling subtotals ``All``."""
    unknown = lit("Unknown")
    period = coalesce(day_period(hour_of(col("show_time"))), unknown)
    day_type = when(is_weekend(col("full_date")), "Weekend").otherwise("Weekday")
    size_band = coalesce(hall_size(col("hall_capacity")), unknown)
    cube_cols = ["period", "day_type", "hall_size"]
    base_totals = (
        open_warehouse(spark, source)
        .sales(
            showing=[period.alias("period")],
            date=[day_type.alias("day_type")],
            cinema=[size_band.alias("hall_size")],
        )
        .groupBy(*cube_cols)
        .agg(*_sales_metric_aggs())
    )
    # Cube the small pre-aggregated result to avoid expanding every fact row eightfold.
    return (
        base_totals.cube(*cube_cols)
        .agg(*_sales_metric_rollup_aggs())
        .fillna("All", cube_cols)
    )


def hall_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute average and peak occupancy and count oversold screenings per cinema and year.

    A screening is a time slot on a given day, regardless of movie. Replayed transactions are
    deduplicated, and cinemas without a positive capacity are excluded.
    """
    screening_cols = ["cinema_key", "hall_capacity", "full_date", "showing_key"]
    seats = col("seats")
    capacity = col("hall_capacity")

    def sum_seats_sold(sales: DataFrame) -> DataFrame:
        return (
            sales.distinct()
            .groupBy(*screening_cols)
            .agg(sum_or_zero("tickets_sold").alias("seats"))
        )

    warehouse = open_warehouse(spark, source)
    tickets = (
        warehouse.sales(
            date=["full_date"], cinema=["hall_capacity"], showing=[], bounded=True
        )
        .filter(capacity > 0)
        .select("transaction_id", *screening_cols, "tickets_sold")
    )
    return (
        summarize_by_key(tickets, screening_cols, sum_seats_sold, warehouse.fact_tasks)
        .groupBy("cinema_key", F.year("full_date").alias("sale_year"), capacity)
        .agg(
            count("*").alias("screenings"),
            (F.sum(seats) / (count("*") * capacity)).alias("avg_occupancy"),
            (F.max(seats) / capacity).alias("peak_occupancy"),
            count_if(seats > capacity).alias("oversold"),
        )
        .drop("hall_capacity")
    )


def _aggregate_by_cinema_year(warehouse: Warehouse) -> DataFrame:
    """Aggregate sales metrics per year and cinema, with additive customer counts for each level.

    A distinct count at four levels would shuffle every sale four times. Instead, each customer's
    cinemas are sorted within a year and only the first row in each area is counted, so the counts
    sum to the exact distinct count at each level.
    """
    customer_year_cols = ["sale_year", "customer_key"]
    customer_window = Window.partitionBy(*customer_year_cols).orderBy(*_AREA_LABELS)

    def is_first_in_area(area_cols: list[str]) -> Column:
        matches_previous = (
            lag(name).over(customer_window).eqNullSafe(col(name)) for name in area_cols
        )
        return col("customer_key").isNotNull() & ~reduce(and_, matches_previous)

    first_row_flags = (
        is_first_in_area(["sale_year", *level_cols])
        for level_cols in _AREA_LEVELS.values()
    )
    visits = (
        warehouse.sales(date=["sale_year"], cinema=[])
        .groupBy(*customer_year_cols, "cinema_key")
        .agg(*_sales_metric_aggs())
        .repartition(*customer_year_cols)
    )
    return (
        lookup_join(
            visits,
            warehouse["cinema_dt"].select("cinema_key", *_AREA_LABELS),
            ["cinema_key"],
        )
        .withColumns(dict(zip(_NEW_CUSTOMER_COLUMNS, first_row_flags)))
        .groupBy("sale_year", *_AREA_LABELS)
        .agg(
            *_sales_metric_rollup_aggs(),
            *(count_if(name).alias(name) for name in _NEW_CUSTOMER_COLUMNS),
        )
    )


def _sales_metric_aggs() -> list[Column]:
    totals = count("*"), sum_or_zero("tickets_sold"), sum_sales_or_zero()
    return [total.alias(name) for total, name in zip(totals, _SALES_METRIC_COLUMNS)]


def _sales_metric_rollup_aggs() -> list[Column]:
    totals = F.sum("txn_count"), F.sum("tickets_sold"), sales_sum("total_sales")
    return [total.alias(name) for total, name in zip(totals, _SALES_METRIC_COLUMNS)]
