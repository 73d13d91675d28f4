"""The eight standard reports: five rankings and three moving averages.

All reports follow the same conventions. A sale is included only if its foreign keys resolve in the
dimensions the report uses, and rows are not deduplicated. Grouping is by exact attribute value, so
cinemas or movies with the same name are merged and null forms its own group. A sum of only nulls
is null and ranks first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_first

from reelmart.functions.dates import completed_years, iso_year_week
from reelmart.functions.money import sales_sum
from reelmart.operators.ranking import (
    sort_for_report,
    rank_within,
    top_k,
    top_n_per_group,
)
from reelmart.operators.series import (
    comparable_frame_mean,
    frame_mean,
    trailing_window,
    moving_average,
)
from reelmart.operators.sizing import is_broadcastable
from reelmart.operators.totals import aggregate_by_labels
from reelmart.warehouse import Source, Warehouse, YearRange, open_warehouse


def cinema_sales_rank(
    spark: SparkSession, source: Source, *, year: int = 2018
) -> DataFrame:
    """Rank each city's cinemas by their sales in one calendar year."""
    warehouse = open_warehouse(spark, source)
    sales = warehouse.sales(years=(year, year))
    totals = sum_sales_by(sales, warehouse["cinema_dt"], "city", "cinema_name")
    ranked = rank_within(totals, ["city"], "total_sales", "cinema_rank")
    return sort_for_report(ranked, "city", "cinema_rank", "cinema_name")


def director_movie_rank(
    spark: SparkSession, source: Source, *, age_below: int = 40
) -> DataFrame:
    """Rank each director's titles by sales to customers under ``age_below`` on the purchase date.

    The stored age group cannot be used because it reflects the customer's age on the load date.
    """
    warehouse = open_warehouse(spark, source)
    is_below_age = completed_years(col("full_date"), col("dob")) < age_below
    sales = warehouse.sales(date=["full_date"], customer=["dob"]).filter(is_below_age)
    totals = sum_sales_by(sales, warehouse["movie_dt"], "director", "title")
    is_large = has_many_titles(warehouse)
    ranked = rank_within(
        totals, ["director"], "total_sales", "movie_rank", large_groups=is_large
    )
    return sort_for_report(ranked, "director", "movie_rank", "title")


def city_browser_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the browsers in each city by their number of online transactions."""
    counts = count_transactions_by_browser(open_warehouse(spark, source), ["city"])
    ranked = rank_within(counts, ["city"], "txn_count", "browser_rank")
    return sort_for_report(ranked, "city", "browser_rank", "browser")


def top_movies_by_gender(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2018,
    n: int = 10,
    genders: Sequence[str] = ("M", "F"),
) -> DataFrame:
    """Return the top ``n`` titles per gender by tickets sold in one year, including ties."""
    warehouse = open_warehouse(spark, source)
    gender_filter = col("gender").isin(list(genders))
    sales = warehouse.sales(years=(year, year), customer=["gender"]).filter(
        gender_filter
    )
    totals = sum_tickets_by(sales, warehouse["movie_dt"], "gender", "title")
    is_large = has_many_titles(warehouse)
    top = top_n_per_group(
        totals, ["gender"], "tickets_sold", n, "movie_rank", large_groups=is_large
    )
    return sort_for_report(top, "gender", "movie_rank", "title")


def top_cinemas_by_city(
    spark: SparkSession, source: Source, *, years: YearRange = (2014, 2018), n: int = 5
) -> DataFrame:
    """Return the top ``n`` cinemas per city by tickets sold, including ties."""
    warehouse = open_warehouse(spark, source)
    totals = sum_tickets_by(
        warehouse.sales(years=years), warehouse["cinema_dt"], "city", "cinema_name"
    )
    top = top_n_per_group(totals, ["city"], "tickets_sold", n, "cinema_rank")
    return sort_for_report(top, "city", "cinema_rank", "cinema_name")


def weekly_sales_moving_avg(
    spark: SparkSession, source: Source, *, year: int = 2018, weeks: int = 8
) -> DataFrame:
    """Compute a year's weekly sales and their moving average, skipping weeks with no sales."""
    series = aggregate_weekly_sales(open_warehouse(spark, source), (year, year))
    averaged = moving_average(
        series, "week_sales", "year_week", weeks, f"ma_{weeks}week"
    )
    return averaged.orderBy("year_week")


def top_moving_avg_weeks(
    spark: SparkSession, source: Source, *, year: int = 2018, weeks: int = 4, k: int = 3
) -> DataFrame:
    """Return the ``k`` weeks of a year with the highest moving average of sales.

    Their windows may overlap. Exact ties are broken in favour of the earlier week.
    """
    frame = trailing_window(Window.orderBy("year_week"), weeks)
    averaged = aggregate_weekly_sales(
        open_warehouse(spark, source), (year, year)
    ).select(
        "year_week",
        "week_start_date",
        frame_mean("week_sales", frame).alias(f"ma_{weeks}week"),
        comparable_frame_mean("week_sales", frame).alias("exact"),
    )
    return top_k(averaged, "exact", k, tie_break="year_week").drop("exact")


def city_peak_moving_avg(
    spark: SparkSession,
    source: Source,
    *,
    years: YearRange = (2010, 2018),
    weeks: int = 4,
) -> DataFrame:
    """Return each city's maximum moving average of weekly sales.

    Partial windows at the start of a city's series are included and can produce the maximum.
    """
    peak_col = f"max_{weeks}week_ma"
    series = aggregate_weekly_sales(open_warehouse(spark, source), years, ["city"])
    return (
        moving_average(series, "week_sales", "year_week", weeks, "average", by=["city"])
        .groupBy("city")
        .agg(F.max("average").alias(peak_col))
        .orderBy(desc_nulls_first(peak_col), asc_nulls_last("city"))
    )


def has_many_titles(warehouse: Warehouse) -> bool:
    """Return whether a group of titles could be too large to rank in a single task."""
    return not is_broadcastable(warehouse["movie_dt"].select("title"))


def sum_sales_by(sales: DataFrame, dimension: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``total_sales`` by ``group_cols``, which may include dimension columns."""
    return aggregate_by_labels(
        sales, dimension, group_cols, "total_price", "total_sales", sales_sum
    )


def sum_tickets_by(
    sales: DataFrame, dimension: DataFrame, *group_cols: str
) -> DataFrame:
    """Sum ``tickets_sold`` by ``group_cols``, which may include dimension columns."""
    return aggregate_by_labels(
        sales, dimension, group_cols, "tickets_sold", "tickets_sold"
    )


def aggregate_weekly_sales(
    warehouse: Warehouse,
    years: YearRange | None = None,
    cinema_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum sales by ISO week and optional cinema attributes, omitting weeks with no sales.

    ``years`` are calendar years, so a week that crosses a boundary includes only the days in range.
    """
    cinema_kwargs = {"cinema": cinema_cols} if cinema_cols else {}
    return (
        warehouse.sales(years=years, date=["week_start_date"], **cinema_kwargs)
        .groupBy(*cinema_cols, "week_start_date")
        .agg(sales_sum().alias("week_sales"))
        .withColumn("year_week", iso_year_week(col("week_start_date")))
        .select(*cinema_cols, "year_week", "week_start_date", "week_sales")
    )


def count_transactions_by_browser(
    warehouse: Warehouse, cinema_cols: Sequence[str]
) -> DataFrame:
    """Count online transactions by browser and cinema attributes, excluding null browsers."""
    return (
        warehouse.sales(
            where=col("is_online") & col("browser").isNotNull(), cinema=cinema_cols
        )
        .groupBy(*cinema_cols, "browser")
        .agg(count("*").alias("txn_count"))
    )
