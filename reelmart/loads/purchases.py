"""Transform the point-of-sale purchase feed into fact rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from reelmart.functions.money import ticket_total
from reelmart.loads.full import require_no_facts, write_facts
from reelmart.loads.maintained import get_or_create_facts
from reelmart.operators.joins import HotKeyCache, anti_join, star_join
from reelmart.operators.ordering import with_row_numbers
from reelmart.operators.sieve import sift_for
from reelmart.rules import FIRST_TRANSACTION_ID
from reelmart.schema import DIMENSION_KEYS, TRANSACTION_SCHEMA
from reelmart.sources.parquet import table_exists, read_table, write_table
from reelmart.sources.scratch import materialize, resolve_output_dir
from reelmart.warehouse import Source, Warehouse, open_warehouse

REJECTED_TABLE = "rejected_purchases"

# Purchase column -> (dimension table, business key) for surrogate key lookups.
_LOOKUPS = {
    "sale_date": ("date_dt", "full_date"),
    "customer_id": ("customer_dt", "customer_id"),
    "movie_id": ("movie_dt", "movie_id"),
    "cinema_id": ("cinema_dt", "cinema_id"),
    "promotion_id": ("promotion_dt", "promotion_id"),
    "showing_id": ("showing_dt", "showing_id"),
}


def load_transaction_fact(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    first_id: int = FIRST_TRANSACTION_ID,
) -> DataFrame:
    """Build a fact table from the purchase feed: look up keys, compute prices and assign ids.

    Exact duplicates are removed. Purchases that cannot be priced or have a missing or unknown
    business key are written to ``rejected_purchases`` with a reason, ensuring referential
    integrity. Valid purchases get consecutive transaction ids from ``first_id``, ordered by
    purchase id.
    """
    target = resolve_output_dir(spark, target)
    require_no_facts(spark, target)
    warehouse = open_warehouse(spark, source)
    valid_rows, rejected_rows = _split_valid_and_rejected(
        warehouse["purchase_feed"], warehouse, first_id
    )
    write_table(rejected_rows, target, REJECTED_TABLE)
    return write_facts(valid_rows, warehouse, target).facts


def append_purchases(spark: SparkSession, source: Source, target: str) -> None:
    """Append new purchases to the target's fact table, continuing its transaction id sequence.

    Previously rejected purchases are retried along with the feed. Fact rows retain their
    ``purchase_id``, which prevents a purchase from being loaded twice.
    """
    table = get_or_create_facts(spark, target, source)
    incoming = open_warehouse(spark, source)["purchase_feed"]
    if table_exists(spark, target, REJECTED_TABLE):
        previously_rejected = read_table(spark, target, REJECTED_TABLE, incoming.schema)
        incoming = incoming.unionByName(
            anti_join(previously_rejected, incoming.select("purchase_id"))
        )
    existing_ids = table.read().select("purchase_id")
    matched_ids = materialize(sift_for(existing_ids, incoming.select("purchase_id")))
    max_id = table.read().agg(F.max("transaction_id")).first()[0]
    first_id = FIRST_TRANSACTION_ID if max_id is None else max_id + 1
    dimensions = open_warehouse(spark, target)
    valid_rows, rejected_rows = _split_valid_and_rejected(
        anti_join(incoming, matched_ids), dimensions, first_id
    )
    table.append(valid_rows)
    write_table(rejected_rows, target, REJECTED_TABLE)


def resolve_purchases(purchases: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the six surrogate keys, ``total_price`` and a rejection ``reason`` (null if valid).

    Exact duplicates are removed. A business key with several surrogate keys resolves to the lowest.
    """
    key_lookups = {
        column: warehouse[table_name]
        .groupBy(col(business_key).alias(column))
        .agg(F.min(DIMENSION_KEYS[table_name]).alias(DIMENSION_KEYS[table_name]))
        for column, (table_name, business_key) in _LOOKUPS.items()
    }
    return (
        star_join(
            purchases.distinct(), key_lookups, key_lookups, HotKeyCache(purchases)
        )
        .withColumn("total_price", ticket_total(col("unit_price"), col("tickets_sold")))
        .withColumn("reason", _rejection_reason())
    )


def _split_valid_and_rejected(
    purchases: DataFrame, warehouse: Warehouse, first_id: int
) -> tuple[DataFrame, DataFrame]:
    """Split purchases into valid fact rows with transaction ids and rejected rows with a reason."""
    is_rejected = col("reason").isNotNull()
    # Sort rejected rows last so one materialized pass numbers valid rows and feeds both outputs.
    resolved = with_row_numbers(
        resolve_purchases(purchases, warehouse),
        [is_rejected, "purchase_id"],
        "transaction_id",
        start=first_id,
    )
    valid_rows = (
        resolved.filter(~is_rejected)
        .withColumn("browser", when(col("is_online"), col("browser")))
        .select("purchase_id", *TRANSACTION_SCHEMA.names)
    )
    return valid_rows, resolved.filter(is_rejected).select(*purchases.columns, "reason")


def _rejection_reason() -> Column:
    rejection_rules = {}
    for column, (table_name, _) in _LOOKUPS.items():
        is_present = col(column).isNotNull()
        if column != "promotion_id":
            rejection_rules[f"missing_{column}"] = ~is_present
        rejection_rules[f"unknown_{column}"] = (
            is_present & col(DIMENSION_KEYS[table_name]).isNull()
        )
    for column in ("tickets_sold", "unit_price"):
        rejection_rules[f"missing_{column}"] = col(column).isNull()
    rejection_rules["price_overflow"] = col("total_price").isNull()
    return coalesce(
        *(when(condition, reason) for reason, condition in rejection_rules.items())
    )
