"""Streaming aggregations over the fact table, fully overwritten after each micro-batch.

The input is not deduplicated, so a redelivered transaction is counted again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, when

from reelmart.functions.dates import iso_year_week
from reelmart.functions.money import sum_sales_or_zero, sales_sum
from reelmart.operators.ranking import top_n_per_group
from reelmart.operators.series import moving_average
from reelmart.schema import COUNT, DATE, FACT_TABLE, INT, REAL, SALES, TEXT, struct
from reelmart.sources.scratch import resolve_output_dir
from reelmart.sources.snapshots import SnapshotTable
from reelmart.streaming.follow import with_streaming_table, publish_totals
from reelmart.warehouse import Source

_LEADERBOARD_SCHEMA = struct(
    sale_year=INT, city=TEXT, cinema_name=TEXT, tickets_sold=COUNT, cinema_rank=COUNT
)
_ARRIVAL_STATS_SCHEMA = struct(
    load_date=DATE,
    txn_count=COUNT,
    undated_rows=COUNT,
    late_rows=COUNT,
    max_delay_days=INT,
    late_sales=SALES,
)


def stream_city_weekly_moving_avg(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    weeks: int = 4,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain weekly sales and their moving average for each city.

    A late-arriving sale counts toward the week it occurred in, so it also updates later averages.
    """
    target = resolve_output_dir(spark, target)
    avg_col = f"ma_{weeks}week"
    totals_df = (
        with_streaming_table(spark, source, FACT_TABLE, target, files_per_batch)
        .sales(
            date=[iso_year_week(col("full_date")).alias("year_week")], cinema=["city"]
        )
        .groupBy("city", "year_week")
        .agg(sales_sum().alias("week_sales"))
    )

    def add_moving_average(weekly_df: DataFrame) -> DataFrame:
        return moving_average(
            weekly_df, "week_sales", "year_week", weeks, avg_col, by=["city"]
        )

    schema = struct(city=TEXT, year_week=INT, week_sales=SALES, **{avg_col: REAL})
    table = SnapshotTable(spark, f"{target}/city_weekly_sales", schema)
    return publish_totals(totals_df, table, add_moving_average, every)


def stream_cinema_leaderboard(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    n: int = 5,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the top ``n`` cinemas by tickets sold for each city and year.

    Totals are tracked for all cinemas, since refunds can demote a top cinema and promote another.
    """
    target = resolve_output_dir(spark, target)
    totals_df = (
        with_streaming_table(spark, source, FACT_TABLE, target, files_per_batch)
        .sales(date=["sale_year"], cinema=["city", "cinema_name"])
        .groupBy("sale_year", "city", "cinema_name")
        .agg(F.sum("tickets_sold").alias("tickets_sold"))
    )

    def get_top_cinemas(cinemas_df: DataFrame) -> DataFrame:
        return top_n_per_group(
            cinemas_df, ["sale_year", "city"], "tickets_sold", n, "cinema_rank"
        )

    table = SnapshotTable(spark, f"{target}/cinema_leaderboard", _LEADERBOARD_SCHEMA)
    return publish_totals(totals_df, table, get_top_cinemas, every)


def stream_arrival_monitor(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    late_after_days: int = 7,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track fact volume, late-arriving rows and rows without a known date, per load date."""
    target = resolve_output_dir(spark, target)
    load_date = col("loaded_at").cast("date")
    delay_days = datediff(load_date, "full_date")
    is_late = delay_days > late_after_days
    totals_df = (
        with_streaming_table(spark, source, FACT_TABLE, target, files_per_batch)
        .sales(date=["full_date"], optional=["date"])
        .groupBy(load_date.alias("load_date"))
        .agg(
            count("*").alias("txn_count"),
            count_if(col("full_date").isNull()).alias("undated_rows"),
            count_if(is_late).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
            sum_sales_or_zero(when(is_late, col("total_price"))).alias("late_sales"),
        )
    )
    table = SnapshotTable(spark, f"{target}/daily_arrivals", _ARRIVAL_STATS_SCHEMA)
    return publish_totals(totals_df, table, lambda df: df, every)
