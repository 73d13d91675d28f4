"""Customer analytics.

The data is skewed: the walk-in account alone can hold a large share of all sales. These queries
therefore avoid processing one customer's purchases, or all customers, in a single task.
"""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    inline,
    lag,
    lit,
    struct,
)

from reelmart.functions.dates import calendar_months_between
from reelmart.functions.money import sum_sales_or_zero, sum_or_zero
from reelmart.functions.text import comparable
from reelmart.operators.components import connected_components
from reelmart.operators.joins import lookup_join
from reelmart.operators.ordering import with_series_columns
from reelmart.operators.ranking import top_n_per_group, with_ranks_and_cumulative
from reelmart.operators.series import frame_mean, trailing_window
from reelmart.operators.sizing import is_broadcastable
from reelmart.schema import SALES
from reelmart.sources.scratch import materialize
from reelmart.warehouse import Source, open_warehouse


def customer_spend_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all customers by lifetime spend, with cumulative sales at each rank."""
    warehouse = open_warehouse(spark, source)
    totals = (
        warehouse.facts.groupBy("customer_key")
        .agg(sum_sales_or_zero().alias("total_sales"))
        .join(warehouse["customer_dt"].select("customer_key"), "customer_key")
    )
    return with_ranks_and_cumulative(totals, [], "total_sales").select(
        "customer_key",
        "total_sales",
        col("rank").alias("spend_rank"),
        col("dense_rank").alias("spend_dense_rank"),
        col("cumulative").cast(SALES).alias("cumulative_sales"),
    )


def top_customers_by_city(
    spark: SparkSession, source: Source, *, n: int = 10
) -> DataFrame:
    """Return the top ``n`` accounts by tickets purchased per city and year, including ties."""
    warehouse = open_warehouse(spark, source)
    totals = (
        warehouse.sales(date=["sale_year"], cinema=["city"], customer=["customer_id"])
        .groupBy("city", "sale_year", "customer_id")
        .agg(
            sum_or_zero("tickets_sold").alias("tickets_sold"),
            sum_sales_or_zero().alias("total_sales"),
        )
    )
    is_large = not is_broadcastable(warehouse["customer_dt"].select("customer_id"))
    return top_n_per_group(
        totals,
        ["city", "sale_year"],
        "tickets_sold",
        n,
        "customer_rank",
        large_groups=is_large,
    )


def customer_moving_avg_spend(
    spark: SparkSession, source: Source, *, purchases: int = 4
) -> DataFrame:
    """Compute each customer's moving average spend and days since the previous purchase.

    Purchases are ordered by date and transaction ID. Replayed transactions are deduplicated.
    """
    warehouse = open_warehouse(spark, source)
    sales = warehouse.sales(where=col("customer_key").isNotNull(), date=["full_date"])
    deduped = sales.select(
        "transaction_id", "customer_key", "full_date", "total_price"
    ).distinct()

    def build_window_columns(window: WindowSpec) -> dict:
        return {
            "days_since_previous": datediff("full_date", lag("full_date").over(window)),
            f"ma_{purchases}purchases": frame_mean(
                "total_price", trailing_window(window, purchases)
            ),
        }

    return with_series_columns(
        deduped,
        ["customer_key"],
        ["full_date", "transaction_id"],
        build_window_columns,
        back=max(purchases - 1, 1),
        number="purchase_no",
        like=sales,
    ).drop("total_price")


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for account cohorts defined by month of first purchase."""
    active_months = (
        open_warehouse(spark, source)
        .sales(date=["month_start"], customer=["customer_id"])
        .groupBy("customer_id", "month_start")
        .agg(F.sum("total_price").alias("sales"))
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = calendar_months_between(
        col("month_start"), col("cohort_month")
    ).alias("months_since")
    # Every member is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", months_since)
        .agg(
            count("*").alias("active_customers"),
            sum_sales_or_zero("sales").alias("total_sales"),
        )
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            cohort_size.alias("cohort_size"),
            (col("active_customers") / cohort_size).alias("retention"),
            "total_sales",
        )
    )


def customer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve customer records into one identity group per person and sum each group's sales.

    Records match on account or on any two of name, birth date and address, ignoring case and
    leading or trailing spaces. Matches are transitive, and the group key is the minimum customer key.
    """
    warehouse = open_warehouse(spark, source)
    customers = warehouse["customer_dt"]
    components = connected_components(_build_identity_edges(customers)).toDF(
        "customer_key", "root"
    )
    customer_sales = warehouse.facts.groupBy("customer_key").agg(
        F.sum("total_price").alias("sales")
    )
    members = materialize(
        customers.join(components, "customer_key", "left")
        .join(customer_sales, "customer_key", "left")
        .select(
            "customer_key", coalesce("root", "customer_key").alias("group_key"), "sales"
        )
    )
    groups = members.groupBy("group_key").agg(
        count("*").alias("group_size"), sum_sales_or_zero("sales").alias("group_sales")
    )
    return lookup_join(members, groups, ["group_key"]).select(
        "customer_key", "group_key", "group_size", "group_sales"
    )


def _build_identity_edges(customers: DataFrame) -> DataFrame:
    """Link each record to the minimum customer key per match key, so n matches need n - 1 edges."""
    normalized = customers.withColumns(
        {"name": comparable(col("name")), "address": comparable(col("address"))}
    )
    match_rules = [
        ("customer_id", "customer_id"),
        *combinations(("name", "dob", "address"), 2),
    ]
    match_keys = (
        struct(
            lit(rule_id).alias("kind"),
            col(first_col).cast("string").alias("first"),
            col(second_col).cast("string").alias("second"),
        )
        for rule_id, (first_col, second_col) in enumerate(match_rules)
    )
    match_cols = ["kind", "first", "second"]
    candidates = normalized.select("customer_key", inline(array(*match_keys))).dropna()
    shared_keys = materialize(
        candidates.groupBy(*match_cols)
        .agg(F.min("customer_key").alias("lowest_key"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    return lookup_join(candidates, shared_keys, match_cols).select(
        "customer_key", "lowest_key"
    )
