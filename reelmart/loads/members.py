"""Insert new dates, movies, cinemas, promotions and showings with sequential surrogate keys.

These loads are insert-only and idempotent, and append to each dimension in a single commit. The
``outcome`` column reports whether this run ``inserted`` or ``kept`` a row and is not persisted.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, when

from reelmart.loads.dimensions import (
    open_prepared_warehouse,
    prepare_dimension,
    prepare_dates,
    prepare_warehouse,
)
from reelmart.loads.maintained import (
    get_max_key,
    get_or_create_dimension,
    assign_surrogate_keys,
)
from reelmart.operators.unions import union_with_labels
from reelmart.rules import EXTENDED_END, EXTENDED_START
from reelmart.schema import SOURCE_SCHEMAS, conform_to_schema
from reelmart.session import run_concurrently
from reelmart.sources.scratch import resolve_output_dir
from reelmart.sources.snapshots import SnapshotTable
from reelmart.warehouse import Source, Warehouse, open_warehouse

_MEMBER_TABLES = ("movie_dt", "cinema_dt", "promotion_dt", "showing_dt")


def extend_date_dim(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    first_day: date = EXTENDED_START,
    last_day: date = EXTENDED_END,
) -> DataFrame:
    """Insert the missing dates in a range into the date dimension so their sales can be loaded.

    If the target has no date dimension, it is initialized from the source, or created empty if the
    source has none either. New keys are assigned in date order, whether the new dates fall before,
    between or after the existing ones.
    """
    offsets = spark.range(0, max((last_day - first_day).days + 1, 0), 1, 1)
    dates = offsets.select(
        date_add(lit(first_day), col("id").cast("int")).alias("full_date")
    )
    warehouse = open_warehouse(spark, source)
    if "date_dt" not in warehouse:
        warehouse = warehouse.replace(
            date_dt=conform_to_schema(dates.limit(0), SOURCE_SCHEMAS["date_dt"])
        )
    target = resolve_output_dir(spark, target)
    table = get_or_create_dimension(
        spark, target, "date_dt", prepare_warehouse(warehouse)
    )
    outcome = _insert_new_members(table, "date_dt", dates)
    return prepare_dates(table.read()).select("*", outcome)


def add_dimension_members(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    members: Source | None = None,
) -> DataFrame:
    """Insert new movies, cinemas, promotions and showings so purchases can resolve their keys.

    ``members`` may contain any of the four tables, each with its business key and any subset of
    its attributes. Duplicate business keys are merged by taking the maximum of each attribute. By
    default, members are the business keys in the purchase feed, without attributes. Dimensions
    missing from the target are initialized from the source.

    Returns the surrogate key and business key of every row in the four dimensions.
    """
    target = resolve_output_dir(spark, target)
    initial_warehouse = open_prepared_warehouse(spark, source)
    if members is None:
        feed = open_warehouse(spark, source)["purchase_feed"]
        incoming_tables = Warehouse(
            lambda name: feed.select(SOURCE_SCHEMAS[name].names[1])
        )
    else:
        incoming_tables = open_warehouse(spark, members)
        if not any(name in incoming_tables for name in _MEMBER_TABLES):
            raise FileNotFoundError(
                f"the members hold none of {', '.join(_MEMBER_TABLES)}"
            )

    def load_members(table_name: str) -> DataFrame:
        surrogate_key, business_key, *attributes = SOURCE_SCHEMAS[table_name].names
        table = get_or_create_dimension(spark, target, table_name, initial_warehouse)
        incoming = (
            incoming_tables[table_name]
            if table_name in incoming_tables
            else table.read([])
        )
        incoming = conform_to_schema(incoming, SOURCE_SCHEMAS[table_name]).dropna(
            subset=business_key
        )
        deduplicated = incoming.groupBy(business_key).agg(
            *(F.max(column).alias(column) for column in attributes)
        )
        outcome = _insert_new_members(table, table_name, deduplicated)
        key_columns = col(surrogate_key).alias("member_key"), col(business_key).alias(
            "member_id"
        )
        return table.read().select(*key_columns, outcome)

    return union_with_labels(
        run_concurrently(spark, load_members, _MEMBER_TABLES), "table_name"
    )


def _insert_new_members(
    table: SnapshotTable, table_name: str, incoming: DataFrame
) -> Column:
    """Append rows with a new business key and return an ``outcome`` expression for the table."""
    surrogate_key, business_key, *_ = SOURCE_SCHEMAS[table_name].names
    existing = table.read()
    new_rows = prepare_dimension(
        table_name, assign_surrogate_keys(incoming, existing, business_key)
    )
    if shards := table.shards_of(new_rows):
        table.append(new_rows, shards)
    return (
        when(col(surrogate_key) > get_max_key(existing), "inserted")
        .otherwise("kept")
        .alias("outcome")
    )
