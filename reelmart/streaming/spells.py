"""Incremental sessionization of customer visits from the fact stream.

Spark's session windows either need a watermark or re-emit every session in each batch. Here the
stored sessions ("spells") serve as the state, so an arbitrarily late sale can still extend a
session or merge two.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff

from reelmart.functions.money import sum_sales_or_zero
from reelmart.operators.sieve import sift_for
from reelmart.operators.unions import union_with_labels
from reelmart.schema import COUNT, DATE, FACT_TABLE, KEY, SALES, struct
from reelmart.sources.scratch import materialize, resolve_output_dir
from reelmart.sources.snapshots import SnapshotTable
from reelmart.streaming.follow import apply_batches, with_streaming_table
from reelmart.warehouse import Source

_SESSION_SCHEMA = struct(
    customer_key=KEY,
    first_date=DATE,
    last_date=DATE,
    txn_count=COUNT,
    total_sales=SALES,
)
_SESSION_KEY = ("customer_key", "first_date")


def stream_customer_spells(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    max_gap_days: int = 30,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each customer's sessions: sequences of visits at most ``max_gap_days`` apart.

    Sessions are sharded by end year. Each batch processes only the sessions of its own customers,
    and rewrites a year's shard only if one of its sessions changes.
    """
    target = resolve_output_dir(spark, target)
    table = SnapshotTable(
        spark, f"{target}/customer_spells", _SESSION_SCHEMA, "year(last_date)"
    )
    stored_gap_days = table.progress.get("max_gap_days", max_gap_days)
    if stored_gap_days != max_gap_days:
        raise ValueError(
            f"the spells in {table.path} were built with gaps of {stored_gap_days} days"
        )
    warehouse = with_streaming_table(spark, source, FACT_TABLE, target, files_per_batch)

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        sales_df = warehouse.replace(transaction_ft=batch_df).sales(
            where=col("customer_key").isNotNull(), date=["full_date"]
        )
        visits_df = materialize(_build_daily_sessions(sales_df))
        min_date = visits_df.agg(F.min("first_date")).first()[0]
        if min_date is None:
            return
        years = [
            year
            for year in table.shards
            if year >= (min_date - timedelta(max_gap_days)).year
        ]
        existing_df = materialize(
            sift_for(table.read(years), visits_df.select("customer_key"))
        )
        merged_df = _merge_sessions(
            existing_df.unionByName(visits_df), max_gap_days
        ).select(*_SESSION_SCHEMA.names)
        changes_df = materialize(
            union_with_labels({"old": existing_df, "new": merged_df}, "side")
            .groupBy(*_SESSION_SCHEMA.names)
            .agg(count("*").alias("sides"), F.min("side").alias("side"))
            .filter("sides = 1")
        )
        deletes_df = changes_df.filter("side = 'old'")
        inserts_df = changes_df.filter("side = 'new'")
        table.exchange(
            deletes_df,
            inserts_df,
            _SESSION_KEY,
            batch=batch_id,
            max_gap_days=max_gap_days,
        )

    return apply_batches(warehouse.facts, table, update_sessions, every)


def _build_daily_sessions(sales_df: DataFrame) -> DataFrame:
    """Aggregate to one session per customer and day, so even the walk-in account has few rows."""
    return (
        sales_df.groupBy("customer_key", col("full_date").alias("first_date"))
        .agg(count("*").alias("txn_count"), sum_sales_or_zero().alias("total_sales"))
        .withColumn("last_date", col("first_date"))
    )


def _merge_sessions(sessions_df: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most ``max_gap_days`` apart."""
    customer_window = Window.partitionBy("customer_key").orderBy("first_date")
    max_prior_end = F.max("last_date").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "after_break", datediff("first_date", max_prior_end) > max_gap_days
        )
        .withColumn("spell", count_if("after_break").over(customer_window))
        .groupBy("customer_key", "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("txn_count").alias("txn_count"),
            sum_sales_or_zero("total_sales").alias("total_sales"),
        )
    )
