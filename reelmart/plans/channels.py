"""Sales channel analyses: browsers, payment methods and promotions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, lit, try_divide, when

from reelmart.functions.money import sum_sales_or_zero, sum_or_zero
from reelmart.operators.ranking import rank_within
from reelmart.plans.reports import count_transactions_by_browser
from reelmart.warehouse import Source, open_warehouse


def state_browser_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank browsers by online transactions in each state and in each of its cities, with shares."""
    city_grouping = ["state", "city", "browser"]
    state_grouping = ["state", "browser"]
    area_level = when(grouping("city") == 1, "state").otherwise("city")
    area_cols = ["area_level", "state", "city"]
    area_total = F.sum("txn_count").over(Window.partitionBy(*area_cols))
    counts = (
        count_transactions_by_browser(open_warehouse(spark, source), ["state", "city"])
        .groupingSets([city_grouping, state_grouping], *city_grouping)
        .agg(area_level.alias("area_level"), F.sum("txn_count").alias("txn_count"))
        .select(
            *area_cols,
            "browser",
            "txn_count",
            (col("txn_count") / area_total).alias("txn_share")
        )
    )
    return rank_within(counts, area_cols, "txn_count", "browser_rank")


def channel_payment_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compute transaction shares by channel and payment method for each city and month.

    ``payment_share`` is the method's share of its channel (online or box office), and
    ``channel_share`` is the channel's share of all transactions in that city and month.
    """
    month_window = Window.partitionBy("city", "month_start")
    channel_window = Window.partitionBy("city", "month_start", "is_online")
    return (
        open_warehouse(spark, source)
        .sales(date=["month_start"], cinema=["city"])
        .groupBy("city", "month_start", "is_online", "paymethod")
        .agg(count("*").alias("txn_count"), sum_sales_or_zero().alias("total_sales"))
        .withColumn("in_month", F.sum("txn_count").over(month_window))
        .withColumn("in_channel", F.sum("txn_count").over(channel_window))
        .withColumn("payment_share", col("txn_count") / col("in_channel"))
        .withColumn("channel_share", col("in_channel") / col("in_month"))
        .drop("in_month", "in_channel")
    )


def promotion_sales_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each promotion type with unpromoted sales per year, and total its discounts.

    ``ticket_lift`` is the mean number of tickets relative to that year's unpromoted sales. Sales
    whose promotion is missing from the dimension are reported as ``unknown``.
    """
    warehouse = open_warehouse(spark, source)
    promotion_totals = (
        warehouse.sales(date=["sale_year"])
        .groupBy("sale_year", "promotion_key")
        .agg(
            count("*").alias("rows"),
            F.sum("total_price").alias("sales"),
            F.sum("tickets_sold").alias("tickets"),
            count("tickets_sold").alias("rows_with_tickets"),
        )
        .join(
            warehouse["promotion_dt"].withColumn("known", lit(True)),
            "promotion_key",
            "left",
        )
    )
    status = (
        when(col("promotion_key").isNull(), "unpromoted")
        .when(col("known"), "promoted")
        .otherwise("unknown")
    )
    discount_value = sum_or_zero(col("sales") * col("discount")) / 100
    unpromoted_avg_tickets = when(
        col("promotion_status") == "unpromoted", col("avg_tickets")
    )
    baseline = F.max(unpromoted_avg_tickets).over(Window.partitionBy("sale_year"))
    return (
        promotion_totals.groupBy(
            "sale_year", status.alias("promotion_status"), "promotion_type"
        )
        .agg(
            F.sum("rows").alias("txn_count"),
            sum_sales_or_zero("sales").alias("total_sales"),
            discount_value.cast("decimal(28,6)").alias("discount_value"),
            try_divide(F.sum("tickets"), F.sum("rows_with_tickets")).alias(
                "avg_tickets"
            ),
        )
        .withColumn("ticket_lift", try_divide("avg_tickets", baseline))
    )
