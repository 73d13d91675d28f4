"""Star schema tables as snapshot tables, which incremental loads update through atomic commits.

On the first update, a snapshot table is initialized from the target's loaded table, or from the
source if the target has none. From then on, any job that opens the target reads the committed
snapshot.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
)
from pyspark.sql.types import StructType

from reelmart.loads.dimensions import has_derived_columns
from reelmart.operators.joins import anti_join
from reelmart.operators.ordering import get_latest_per_key, with_row_numbers
from reelmart.operators.sieve import sift_for, sift_out
from reelmart.operators.sizing import has_small_inputs
from reelmart.schema import (
    DIMENSION_KEYS,
    FACT_TABLE,
    KEY,
    LOADED_SCHEMAS,
    SOURCE_SCHEMAS,
    TRANSACTION_SCHEMA,
    conform_to_schema,
    struct,
)
from reelmart.sources.parquet import (
    snapshot_table_path,
    is_snapshot_table,
    table_exists,
)
from reelmart.sources.scratch import materialize
from reelmart.sources.snapshots import SnapshotTable, key_range_shard_expr
from reelmart.warehouse import Source, Warehouse, open_warehouse

# Rows loaded from the point-of-sale feed retain their purchase_id.
MAINTAINED_FACT_SCHEMA = StructType([*TRANSACTION_SCHEMA, *struct(purchase_id=KEY)])


def get_or_create_dimension(
    spark: SparkSession, target: str, table_name: str, initial_warehouse: Warehouse
) -> SnapshotTable:
    """Return a dimension's snapshot table, creating it if needed.

    A new table is initialized from the target's dimension with all its stored columns, falling
    back to ``initial_warehouse``.
    """
    path = snapshot_table_path(target, table_name)
    if is_snapshot_table(spark, target, table_name):
        return SnapshotTable(spark, path)
    if table_exists(spark, target, table_name):
        is_prepared = has_derived_columns(spark, target, table_name)
        initial_warehouse = open_warehouse(
            spark, target, LOADED_SCHEMAS if is_prepared else SOURCE_SCHEMAS
        )
    dimension = initial_warehouse[table_name]
    schema = StructType(
        [
            field
            for field in LOADED_SCHEMAS[table_name]
            if field.name in dimension.columns
        ]
    )
    table = SnapshotTable(
        spark, path, schema, key_range_shard_expr(DIMENSION_KEYS[table_name])
    )
    table.replace(dimension)
    return table


def get_or_create_facts(
    spark: SparkSession, target: str, source: Source
) -> SnapshotTable:
    """Return the fact snapshot table, creating it if needed.

    A new table is initialized from the target's facts, falling back to the source's. Rows are
    deduplicated by transaction id and the load timestamp is dropped.
    """
    shard_expr = key_range_shard_expr("transaction_id")
    table = SnapshotTable(
        spark,
        snapshot_table_path(target, FACT_TABLE),
        MAINTAINED_FACT_SCHEMA,
        shard_expr,
    )
    if not table.version:
        # Text imports retain duplicates, so read line_id to pick the last line per transaction.
        schema = StructType([*MAINTAINED_FACT_SCHEMA, *struct(line_id=KEY)])
        fact_source = target if table_exists(spark, target, FACT_TABLE) else source
        facts = conform_to_schema(
            open_warehouse(spark, fact_source, {FACT_TABLE: schema}).facts, schema
        )
        table.replace(_deduplicate_transactions(facts), table.shards_of(facts))
    return table


def get_max_key(dimension: DataFrame) -> int:
    """Return the maximum surrogate key (the first column), or 0 if the dimension is empty."""
    return dimension.agg(F.max(dimension.columns[0])).first()[0] or 0


def assign_surrogate_keys(
    df: DataFrame, dimension: DataFrame, business_key: str
) -> DataFrame:
    """Return rows new to the dimension, with the next surrogate keys in ``business_key`` order."""
    new_rows = anti_join(df, dimension.select(business_key))
    return with_row_numbers(
        new_rows, [business_key], dimension.columns[0], get_max_key(dimension) + 1
    )


def _deduplicate_transactions(facts: DataFrame) -> DataFrame:
    """Keep the last line per transaction. For large inputs, only duplicated rows are shuffled."""
    if has_small_inputs(facts):
        return get_latest_per_key(facts, ["transaction_id"], ["line_id"])
    duplicate_ids = materialize(_find_duplicate_ids(facts, "transaction_id"))
    latest_rows = get_latest_per_key(
        sift_for(facts, duplicate_ids), ["transaction_id"], ["line_id"]
    )
    return sift_out(facts, duplicate_ids).unionByName(latest_rows)


def _find_duplicate_ids(df: DataFrame, column: str) -> DataFrame:
    """Return the integer ids that occur more than once in ``column``.

    Consecutive ids are bucketed into 64-bit bitmaps to keep the shuffle small. A bucket with more
    rows than set bits contains duplicates, and only ids in those buckets are counted individually.
    """
    ids = df.select(column, shiftright(column, 6).alias("word"))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(column, lit(64)).cast("int")
    )
    buckets = ids.groupBy("word").agg(
        (count("*") > bit_count(bit_or(bit_mask))).alias("repeats")
    )
    candidate_ids = sift_for(ids, materialize(buckets.filter("repeats").select("word")))
    return candidate_ids.groupBy(column).count().filter(col("count") > 1).select(column)
