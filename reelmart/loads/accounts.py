"""Customer dimension maintenance: feed upserts, SCD Type 2 history and reload deduplication."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lag, lead, lit, struct, when

from reelmart.loads.dimensions import prepare_customers
from reelmart.loads.full import require_no_facts
from reelmart.loads.maintained import get_or_create_dimension, assign_surrogate_keys
from reelmart.operators.asof import as_of_day_join
from reelmart.operators.joins import lookup_join
from reelmart.operators.ordering import (
    get_latest_per_key,
    with_row_numbers,
    with_series_columns,
)
from reelmart.operators.sieve import sift_for
from reelmart.plans.audits import require_same_totals
from reelmart.rules import AS_OF
from reelmart.schema import FACT_TABLE, KEY
from reelmart.sources.parquet import write_table
from reelmart.sources.scratch import materialize, resolve_output_dir
from reelmart.warehouse import Source, open_warehouse

TRACKED_COLUMNS = ("name", "dob", "address", "gender")
HISTORY_TABLE = "customer_history"
REJECTED_TABLE = "rejected_customer_records"


def upsert_customer_dim(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    as_of: date = AS_OF
) -> DataFrame:
    """Upsert the customer feed into the customer dimension in a single commit.

    If the target has no customer dimension, it is initialized from the source. The latest record
    per ``customer_id`` overwrites the attributes of all its rows, and new customers get the next
    surrogate keys in id order. If the dimension has derived columns, records first go through
    ``prepare_customers``. Records with a null ``customer_id`` go to ``rejected_customer_records``.
    The returned ``outcome`` column reports what this merge did to each row and is not persisted.
    """
    target = resolve_output_dir(spark, target)
    warehouse = open_warehouse(spark, source)
    table = get_or_create_dimension(spark, target, "customer_dt", warehouse)
    feed = warehouse["customer_feed"]
    has_customer_id = col("customer_id").isNotNull()
    write_table(feed.filter(~has_customer_id), target, REJECTED_TABLE)
    changes = materialize(
        _get_upsert_rows(table.read(), feed.filter(has_customer_id), as_of)
    )
    table.upsert(changes, "customer_key")
    outcomes = changes.select("customer_key", "outcome")
    return (
        table.read().join(outcomes, "customer_key", "left").fillna({"outcome": "kept"})
    )


def customer_dim_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer history, so sales can be joined to the right version.

    Each record that changes a tracked attribute starts a version, valid until the next one starts.
    """
    versions = build_customer_versions(open_warehouse(spark, source)["customer_feed"])
    return write_table(versions, resolve_output_dir(spark, target), HISTORY_TABLE)


def sales_with_customer_history(spark: SparkSession, source: Source) -> DataFrame:
    """Join each sale to the customer version in effect at the end of the sale date.

    Sales before a customer's first feed record, or for customers with no feed records, get
    version 0: the attributes stored in the dimension.
    """
    warehouse = open_warehouse(spark, source)
    version_cols = ["version_no", *TRACKED_COLUMNS]
    default_version = struct(
        lit(0).cast("long").alias("version_no"), *TRACKED_COLUMNS
    ).alias("stored")
    sale_cols = ["transaction_id", "full_date", "total_price", "customer_id"]
    sales = warehouse.sales(
        date=["full_date"], customer=["customer_id", default_version]
    )
    sales = materialize(sales.select(*sale_cols, "stored"))
    versions = build_customer_versions(warehouse["customer_feed"]).drop(
        "valid_to", "is_current"
    )
    joined = as_of_day_join(sales, versions, "customer_id", "full_date", "valid_from")
    effective_version = when(isnull("version_no"), col("stored")).otherwise(
        struct(*version_cols)
    )
    return joined.withColumn("held", effective_version).select(*sale_cols, "held.*")


def repair_reloaded_customers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Deduplicate customers after a retried load, renumber their keys from 1 and rekey the facts.

    The row with the lowest key is kept for each ``customer_id``. Facts with an unknown customer get
    a null key. The repaired dimension and fact table are written to the target, and the job fails
    if the fact row count or total sales changed. Returns the old-to-new key mapping with the number
    of facts that referenced each old key.
    """
    target = resolve_output_dir(spark, target)
    require_no_facts(spark, target)
    warehouse = open_warehouse(spark, source)
    customers = warehouse["customer_dt"]
    facts = warehouse.facts

    customer_keys = customers.groupBy("customer_id").agg(
        F.min("customer_key").alias("lowest_key")
    )
    customer_keys = with_row_numbers(customer_keys, ["customer_id"], "new_key")
    key_mapping = materialize(
        lookup_join(customers, customer_keys, ["customer_id"]).withColumn(
            "survives", col("customer_key") == col("lowest_key")
        )
    )
    write_table(
        _apply_new_keys(key_mapping.filter("survives"), customers),
        target,
        "customer_dt",
    )
    mapped_facts = lookup_join(
        facts, key_mapping.select("customer_key", "new_key"), ["customer_key"], "left"
    )
    written_facts = write_table(
        _apply_new_keys(mapped_facts, facts), target, FACT_TABLE
    )
    require_same_totals(facts, written_facts)

    fact_counts = facts.groupBy("customer_key").agg(count("*").alias("fact_rows"))
    return (
        key_mapping.select("customer_key", "customer_id", "new_key", "survives")
        .join(fact_counts, "customer_key", "left")
        .fillna({"fact_rows": 0})
    )


def build_customer_versions(feed: DataFrame) -> DataFrame:
    """Return one SCD Type 2 row per customer version, with its validity interval.

    Records with a null ``customer_id`` or ``changed_at`` are ignored. If a customer has several
    records with the same timestamp, the one with the highest ``change_id`` is used.
    """
    valid_records = feed.dropna(subset=["customer_id", "changed_at"])
    deduplicated = get_latest_per_key(
        valid_records, ["customer_id", "changed_at"], ["change_id"]
    )
    attributes = struct(*TRACKED_COLUMNS)

    def flag_changes(window: WindowSpec) -> dict:
        return {"opens_version": ~attributes.eqNullSafe(lag(attributes).over(window))}

    def compute_valid_to(window: WindowSpec) -> dict:
        return {"valid_to": lead("changed_at").over(window)}

    window_keys = ["customer_id"], ["changed_at"]
    flagged = with_series_columns(
        deduplicated, *window_keys, flag_changes, back=1, like=valid_records
    )
    changes = materialize(flagged.filter("opens_version"))
    versions = with_series_columns(
        changes, *window_keys, compute_valid_to, ahead=1, number="version_no"
    )
    return versions.select(
        "customer_id",
        "version_no",
        *TRACKED_COLUMNS,
        col("changed_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def _get_upsert_rows(existing: DataFrame, feed: DataFrame, as_of: date) -> DataFrame:
    """Return the dimension rows that the feed updates or inserts, with their ``outcome``."""
    latest = get_latest_per_key(feed, ["customer_id"], ["changed_at", "change_id"])
    if "age_group" in existing.columns:
        latest = prepare_customers(
            latest.withColumn("customer_key", lit(None).cast(KEY)), as_of
        )
    latest = materialize(latest.select(*existing.drop("customer_key").columns))

    candidates = sift_for(existing, latest.select("customer_id"))
    before = candidates.select(
        "customer_key", "customer_id", struct(*TRACKED_COLUMNS).alias("before")
    )
    updated = lookup_join(before, latest, ["customer_id"]).filter(
        struct(*TRACKED_COLUMNS) != col("before")
    )
    inserted = assign_surrogate_keys(latest, existing, "customer_id")
    return updated.select(
        *existing.columns, lit("updated").alias("outcome")
    ).unionByName(inserted.select(*existing.columns, lit("inserted").alias("outcome")))


def _apply_new_keys(df: DataFrame, original: DataFrame) -> DataFrame:
    return df.withColumn("customer_key", col("new_key")).select(*original.columns)
