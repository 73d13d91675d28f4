"""Aggregate table of weekly sales per city, refreshed incrementally from newly loaded facts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from reelmart.functions.dates import iso_year_week
from reelmart.functions.money import sales_sum
from reelmart.operators.joins import join_on_labels
from reelmart.operators.totals import compute_content_digest
from reelmart.schema import COUNT, DATE, INT, TIMESTAMP_NTZ, SALES, TEXT, struct
from reelmart.sources.scratch import resolve_output_dir
from reelmart.sources.snapshots import SnapshotTable
from reelmart.warehouse import Source, Warehouse, open_warehouse

WEEKLY_SALES_SCHEMA = struct(
    city=TEXT, year_week=INT, week_start_date=DATE, txn_count=COUNT, week_sales=SALES
)


def refresh_weekly_sales(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    first_load_before: datetime = datetime(2018, 7, 1),
    until: datetime | None = None,
) -> DataFrame:
    """Refresh weekly sales per city with the facts loaded since the last watermark.

    A new target is initialized with facts loaded before ``first_load_before``. The increment then
    covers facts loaded before ``until``, or all remaining facts by default. Set ``until`` if rows
    with the latest load timestamp may still be arriving. Late-arriving facts count toward the week
    of their sale. The ``outcome`` column reports how the increment affected each row.

    Facts with a null ``loaded_at`` are included in the initial load. If more appear later, such as
    after a merge, the increment cannot be determined and the job fails.
    """
    table = SnapshotTable(
        spark, f"{resolve_output_dir(spark, target)}/weekly_sales", WEEKLY_SALES_SCHEMA
    )
    warehouse = open_warehouse(spark, source)
    if not table.version:
        merge_new_facts(table, warehouse, first_load_before)
    previous_counts = table.read().select(
        "city", "year_week", col("txn_count").alias("count_before")
    )
    merge_new_facts(table, warehouse, until)
    outcome = (
        when(col("count_before").isNull(), "inserted")
        .when(col("count_before") == col("txn_count"), "kept")
        .otherwise("updated")
    )
    comparison = join_on_labels(
        table.read(), previous_counts, ["city", "year_week"], "left"
    )
    return comparison.select(*WEEKLY_SALES_SCHEMA.names, outcome.alias("outcome"))


def merge_new_facts(
    table: SnapshotTable, warehouse: Warehouse, until: datetime | None
) -> None:
    """Merge unprocessed facts loaded before ``until`` into the weekly totals.

    The totals and the watermark are committed atomically, so no fact is counted twice.
    """
    loaded_at = col("loaded_at")
    watermark = (
        datetime.fromisoformat(table.progress["loaded_before"])
        if table.version
        else None
    )
    is_pending = (
        loaded_at >= _timestamp_ntz_literal(watermark) if watermark else lit(True)
    )
    null_timestamp_digest = compute_content_digest(
        warehouse.facts.filter(loaded_at.isNull())
    )
    if (
        table.version
        and null_timestamp_digest[0]
        and null_timestamp_digest != table.progress.get("untimed")
    ):
        raise ValueError(
            f"facts without loaded_at are new to {table.path}; use a new target"
        )
    if until is None:
        max_loaded_at = (
            warehouse.facts.filter(is_pending).agg(F.max(loaded_at)).first()[0]
        )
        until = max_loaded_at and max_loaded_at + timedelta(microseconds=1)
    if until is None or (watermark and until <= watermark):
        return
    increment_filter = is_pending & (
        loaded_at.isNull() | (loaded_at < _timestamp_ntz_literal(until))
    )
    increment = (
        warehouse.sales(
            where=increment_filter, date=["week_start_date"], cinema=["city"]
        )
        .groupBy("city", "week_start_date")
        .agg(count("*").alias("txn_count"), sales_sum().alias("week_sales"))
    )
    totals = _merge_weekly_totals(table.read(), increment)
    table.replace(
        totals, loaded_before=until.isoformat(), untimed=null_timestamp_digest
    )


def _timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal, avoiding the two time zone conversions of a plain literal."""
    return lit(timestamp.isoformat()).cast(TIMESTAMP_NTZ)


def _merge_weekly_totals(existing_totals: DataFrame, increment: DataFrame) -> DataFrame:
    return (
        existing_totals.drop("year_week")
        .unionByName(increment)
        .groupBy("city", "week_start_date")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            sales_sum("week_sales").alias("week_sales"),
        )
        .withColumn("year_week", iso_year_week(col("week_start_date")))
    )
