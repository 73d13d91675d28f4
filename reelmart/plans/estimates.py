"""Approximate aggregations that use mergeable sketches to avoid shuffling every sale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
)

from reelmart.operators.frequent import find_frequent_values
from reelmart.warehouse import Source, open_warehouse

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_city_audience(
    spark: SparkSession, source: Source, *, precision: int = 14
) -> DataFrame:
    """Estimate distinct customers per city and year, with subtotals and a grand total.

    The standard error is 1.04 / sqrt(2 ** precision), by default 0.8%.
    """
    sales = open_warehouse(spark, source).sales(date=["sale_year"], cinema=["city"])
    # The grouping ID bits indicate whether city and year were rolled up.
    group_level = get(
        lit(["city_year", "city", "year", "all"]), grouping_id().cast("int")
    )
    return (
        _build_audience_sketches(sales, ["city", "sale_year"], precision)
        .cube("city", "sale_year")
        .agg(
            group_level.alias("group_level"),
            F.sum("rows").alias("txn_count"),
            hll_sketch_estimate(hll_union_agg("audience")).alias("approx_customers"),
        )
        .select("group_level", "city", "sale_year", "txn_count", "approx_customers")
    )


def approx_rolling_audience(
    spark: SparkSession, source: Source, *, weeks: int = 8, precision: int = 12
) -> DataFrame:
    """Estimate distinct customers per cinema over a trailing window of calendar weeks.

    Each weekly HLL sketch is built once and merged into every window that contains that week.
    """
    if weeks < 1:
        raise ValueError("a span needs at least 1 week")
    sales = open_warehouse(spark, source).sales(date=["week_start_date"], cinema=[])
    day_offset = explode(sequence(lit(0), lit(7 * (weeks - 1)), lit(7)))
    estimate = hll_sketch_estimate(hll_union_agg("audience"))
    return (
        _build_audience_sketches(sales, ["cinema_key", "week_start_date"], precision)
        .withColumn("days_later", day_offset)
        .groupBy(
            "cinema_key",
            date_add("week_start_date", "days_later").alias("week_start_date"),
        )
        .agg(
            F.sum("rows").alias(f"txn_{weeks}week"),
            estimate.alias(f"approx_customers_{weeks}week"),
            (F.min("days_later") == 0).alias("has_sales"),
        )
        .filter("has_sales")
        .drop("has_sales")
    )


def approx_ticket_price_quantiles(
    spark: SparkSession, source: Source, *, accuracy: int = 2_000
) -> DataFrame:
    """Estimate ticket price quantiles (p10, p50, p90 and p99) per city and year.

    Each quantile is an observed price with a rank error of at most n / ``accuracy`` for n rows.
    """
    has_unit_price = (col("tickets_sold") > 0) & col("total_price").isNotNull()
    unit_price = col("total_price").cast("double") / col("tickets_sold")
    quantiles = percentile_approx(unit_price, list(_QUANTILES.values()), accuracy)
    return (
        open_warehouse(spark, source)
        .sales(where=has_unit_price, date=["sale_year"], cinema=["city"])
        .groupBy("city", "sale_year")
        .agg(count("*").alias("priced_rows"), quantiles.alias("prices"))
        .withColumns(
            {name: get("prices", index) for index, name in enumerate(_QUANTILES)}
        )
        .drop("prices")
    )


def approx_frequent_keys(
    spark: SparkSession, source: Source, *, min_share: float = 0.005
) -> DataFrame:
    """Find heavy hitters among the fact table's customer, movie, cinema and promotion keys."""
    key_cols = ["customer_key", "movie_key", "cinema_key", "promotion_key"]
    hot_keys = find_frequent_values(
        open_warehouse(spark, source).facts.select(*key_cols), min_share
    )
    return hot_keys.withColumnsRenamed({"column": "key_column", "value": "key_value"})


def _build_audience_sketches(
    sales: DataFrame, group_cols: list[str], precision: int
) -> DataFrame:
    return (
        sales.filter(col("customer_key").isNotNull())
        .groupBy(*group_cols)
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("customer_key", precision).alias("audience"),
        )
    )
