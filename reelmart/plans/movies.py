"""Movie, genre and cast analytics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from reelmart.functions.bands import age_group
from reelmart.functions.dates import completed_years, iso_year_week
from reelmart.functions.money import sum_sales_or_zero
from reelmart.functions.text import split_names
from reelmart.operators.grouping import summarize_by_key
from reelmart.operators.joins import lookup_join, star_join
from reelmart.operators.ordering import with_row_numbers
from reelmart.operators.overlap import (
    LARGE_GROUP_THRESHOLD,
    find_overlaps,
    get_top_neighbours,
)
from reelmart.operators.pagerank import pagerank
from reelmart.operators.ranking import rank_within
from reelmart.operators.series import (
    comparable_frame_mean,
    frame_mean,
    trailing_window,
    previous_period_value,
)
from reelmart.operators.sizing import is_broadcastable
from reelmart.plans.reports import has_many_titles, sum_sales_by
from reelmart.schema import SALES
from reelmart.sources.scratch import materialize
from reelmart.warehouse import Source, Warehouse, open_warehouse


def movie_weekly_moving_avg(
    spark: SparkSession, source: Source, *, weeks: int = 4
) -> DataFrame:
    """Compute each movie's weekly sales and moving average, flagging the average's earliest peak."""
    year_week = iso_year_week(col("full_date")).alias("year_week")
    movie_window = Window.partitionBy("movie_key").orderBy("year_week")
    frame = trailing_window(movie_window, weeks)
    full_frame = movie_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    peak_week = F.min(when(col("exact") == col("peak"), col("year_week"))).over(
        full_frame
    )
    warehouse = open_warehouse(spark, source)
    return (
        sum_sales_by(
            warehouse.sales(date=[year_week]),
            warehouse["movie_dt"],
            "movie_key",
            "year_week",
        )
        .withColumnRenamed("total_sales", "week_sales")
        .withColumn(f"ma_{weeks}week", frame_mean("week_sales", frame))
        .withColumn("exact", comparable_frame_mean("week_sales", frame))
        .withColumn("peak", F.max("exact").over(full_frame))
        .withColumn("is_peak", col("year_week").eqNullSafe(peak_week))
        .drop("exact", "peak")
    )


def weekly_box_office_chart(
    spark: SparkSession, source: Source, *, n: int = 10
) -> DataFrame:
    """Return each week's best-selling titles, with their previous rank and weeks on the chart.

    The previous week's rank is included even if it was outside the top ``n``.
    """
    warehouse = open_warehouse(spark, source)
    sales = warehouse.sales(date=["week_start_date"])
    totals = sum_sales_by(
        sales, warehouse["movie_dt"], "week_start_date", "title"
    ).select("week_start_date", "title", zeroifnull("total_sales").alias("week_sales"))
    is_large = has_many_titles(warehouse)
    ranked = rank_within(
        totals,
        ["week_start_date"],
        "week_sales",
        "chart_rank",
        dense=True,
        large_groups=is_large,
    )
    is_on_chart = col("chart_rank") <= n
    weeks_on_chart = count_if(is_on_chart).over(
        Window.partitionBy("title").orderBy("day")
    )
    return (
        ranked.withColumn("day", unix_date("week_start_date"))
        .withColumn(
            "previous_rank",
            previous_period_value("chart_rank", col("day"), 7, ["title"]),
        )
        .withColumn("weeks_on_chart", weeks_on_chart)
        .filter(is_on_chart)
        .drop("day")
    )


def genre_rank_by_age_group(spark: SparkSession, source: Source) -> DataFrame:
    """Rank genres by sales within each age group, using the customer's age on the purchase date."""
    age_band = age_group(completed_years(col("full_date"), col("dob"))).alias(
        "age_group"
    )
    totals = (
        open_warehouse(spark, source)
        .sales(date=["full_date"], movie=["genre"], customer=["dob"])
        .groupBy(age_band, "genre")
        .agg(
            sum_sales_or_zero().alias("total_sales"),
            count_distinct("customer_key").alias("customers"),
        )
    )
    return rank_within(totals, ["age_group"], "total_sales", "genre_rank")


def movie_run_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute cumulative sales per genre by week since release. Week 0 is advance sales."""
    days_since_release = datediff("full_date", "release_date")
    run_week = (
        greatest(floor(days_since_release / 7) + 1, lit(0))
        .cast("int")
        .alias("run_week")
    )
    window = Window.partitionBy("genre")
    cumulative = F.sum("week_sales").over(window.orderBy("run_week"))
    share = try_divide(
        cumulative.cast("double"), F.sum("week_sales").over(window).cast("double")
    )
    return (
        open_warehouse(spark, source)
        .sales(date=["full_date"], movie=["genre", "release_date"])
        .filter(col("release_date").isNotNull())
        .groupBy("genre", run_week)
        .agg(
            count_distinct("movie_key").alias("movies"),
            sum_sales_or_zero().alias("week_sales"),
        )
        .withColumns(
            {"cumulative_sales": cumulative.cast(SALES), "cumulative_share": share}
        )
    )


def cast_sales_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank actors by sales within each genre, attributing a movie's full sales to each actor."""
    warehouse = open_warehouse(spark, source)
    movies = warehouse["movie_dt"].select("movie_key", "genre", "movie_cast")
    totals = (
        warehouse.facts.groupBy("movie_key")
        .agg(F.sum("total_price").alias("sales"))
        .join(movies, "movie_key")
        .withColumn("actor", _explode_actors())
        .groupBy("genre", "actor")
        .agg(
            count("*").alias("movies"), sum_sales_or_zero("sales").alias("total_sales")
        )
    )
    return rank_within(
        totals,
        ["genre"],
        "total_sales",
        "actor_rank",
        large_groups=not is_broadcastable(movies),
    )


def cast_network_rank(
    spark: SparkSession,
    source: Source,
    *,
    iterations: int = 20,
    damping: float = 0.85,
    giant_from: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Compute each actor's PageRank centrality in the co-star graph.

    Casts of at least ``giant_from`` actors are processed as groups rather than expanded into
    pairs. This affects performance only.
    """
    movies = open_warehouse(spark, source)["movie_dt"]
    roles = movies.select(
        col("movie_key").alias("group"), _explode_actors().alias("actor")
    )
    actors = materialize(
        with_row_numbers(roles.select("actor").distinct(), ["actor"], "item")
    )
    members = materialize(lookup_join(roles, actors, ["actor"]).select("group", "item"))
    return pagerank(
        actors, find_overlaps(members, giant_from), iterations, damping
    ).select("actor", col("degree").alias("co_stars"), col("score").alias("centrality"))


def movies_bought_together(
    spark: SparkSession,
    source: Source,
    *,
    k: int = 5,
    min_shared: int = 2,
    giant_from: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """For each movie, return the ``k`` movies that share the most online customers with it.

    ``overlap_share`` is the Jaccard similarity of the two audiences. Customers with at least
    ``giant_from`` movies are processed as groups rather than expanded into movie pairs. This
    affects performance only.
    """
    purchases = get_online_audiences(open_warehouse(spark, source))
    members = materialize(
        purchases.select("customer_key", "movie_key").toDF("group", "item")
    )
    # Prune movies with fewer than min_shared customers, since their pairs cannot meet the threshold.
    counts = materialize(
        members.groupBy("item").count().filter(col("count") >= min_shared)
    )
    members = materialize(lookup_join(members, counts.select("item"), ["item"]))
    neighbours = materialize(
        get_top_neighbours(find_overlaps(members, giant_from), k, min_shared)
    )
    size_lookups = {
        "item": counts.toDF("item", "size"),
        "other": counts.toDF("other", "other_size"),
    }
    union_size = col("size") + col("other_size") - col("shared")
    return star_join(neighbours, size_lookups).select(
        col("item").alias("movie_key"),
        col("other").alias("other_movie_key"),
        col("shared").alias("shared_customers"),
        (col("shared") / union_size).alias("overlap_share"),
        col("rank").cast("long").alias("pair_rank"),
    )


def get_online_audiences(warehouse: Warehouse) -> DataFrame:
    """Aggregate online sales to one row per known customer and movie, with ``last_transaction``."""

    def aggregate_pairs(sales: DataFrame) -> DataFrame:
        last_transaction = F.max("transaction_id").alias("last_transaction")
        return sales.groupBy("customer_key", "movie_key").agg(last_transaction)

    online_sales = warehouse.sales(
        where=col("is_online"), movie=[], customer=[], bounded=True
    )
    online_facts = warehouse.facts.filter("is_online")
    return summarize_by_key(
        online_sales,
        ["customer_key"],
        aggregate_pairs,
        warehouse.fact_tasks,
        like=online_facts,
    )


def _explode_actors() -> Column:
    return explode(array_distinct(split_names(col("movie_cast"))))
