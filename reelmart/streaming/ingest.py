"""Streaming ingestion jobs that deduplicate to one row per transaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from reelmart.loads.fact_text import QUARANTINE_TABLE, parse_fact_lines
from reelmart.operators.joins import anti_join
from reelmart.schema import (
    COUNT,
    DATE,
    FACT_TABLE,
    INT,
    KEY,
    PRICE,
    TEXT,
    TRANSACTION_SCHEMA,
    struct,
)
from reelmart.sources.scratch import materialize, resolve_output_dir
from reelmart.sources.snapshots import SnapshotTable, key_range_shard_expr
from reelmart.streaming.follow import (
    apply_batches,
    with_streaming_table,
    is_batch_committed,
)
from reelmart.warehouse import Source

_VALUE_FIELDS = TRANSACTION_SCHEMA[1:]
_VERSIONED_FACT_SCHEMA = StructType(
    [*struct(transaction_id=KEY, line_id=KEY, versions=COUNT), *_VALUE_FIELDS]
)
_MALFORMED_LINE_SCHEMA = struct(line_id=KEY, batch_id=KEY, raw_line=TEXT, reason=TEXT)
_SALE_COLUMNS = (
    "transaction_id date_key customer_key cinema_key tickets_sold total_price".split()
)
_ENRICHED_SALE_SCHEMA = struct(
    transaction_id=KEY,
    full_date=DATE,
    customer_id=KEY,
    gender=TEXT,
    city=TEXT,
    cinema_name=TEXT,
    tickets_sold=INT,
    total_price=PRICE,
)


def stream_fact_text_ingest(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream bulk-load text into a fact table, upserting the latest version of each transaction.

    The row with the highest ``line_id`` is kept regardless of arrival order, and ``versions`` counts
    the transaction's valid lines. Each malformed line is quarantined once in ``malformed_lines``.
    """
    target = resolve_output_dir(spark, target)
    shard_expr = key_range_shard_expr("transaction_id")
    fact_table = SnapshotTable(
        spark, f"{target}/latest_transactions", _VERSIONED_FACT_SCHEMA, shard_expr
    )
    quarantine = SnapshotTable(
        spark,
        f"{target}/{QUARANTINE_TABLE}",
        _MALFORMED_LINE_SCHEMA,
        key_range_shard_expr("line_id"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, malformed_df = parse_fact_lines(batch_df)
        if not is_batch_committed(quarantine, batch_id):
            quarantine.append(
                malformed_df, quarantine.shards_of(batch_df), batch=batch_id
            )
        incoming_df = materialize(
            _get_latest_versions(valid_df.withColumn("versions", lit(1)))
        )
        existing_df = materialize(fact_table.matching(incoming_df, "transaction_id"))
        merged_df = _get_latest_versions(existing_df.unionByName(incoming_df))
        fact_table.exchange(existing_df, merged_df, ["transaction_id"], batch=batch_id)

    lines_df = with_streaming_table(
        spark, source, "fact_text_lines", target, files_per_batch
    )["fact_text_lines"]
    return apply_batches(lines_df, fact_table, upsert_batch, every)


def stream_unique_transactions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append deduplicated transactions, enriched with date, customer and cinema attributes.

    Duplicates are detected however late they arrive, by checking the IDs already stored in the same
    key range. An unmatched dimension key leaves that dimension's attributes null.
    """
    target = resolve_output_dir(spark, target)
    shard_expr = key_range_shard_expr("transaction_id")
    table = SnapshotTable(
        spark, f"{target}/unique_transactions", _ENRICHED_SALE_SCHEMA, shard_expr
    )
    warehouse = with_streaming_table(spark, source, FACT_TABLE, target, files_per_batch)

    def append_new_transactions(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(
            batch_df.select(*_SALE_COLUMNS).dropDuplicates(["transaction_id"])
        )
        existing_ids_df = materialize(
            table.matching(incoming_df, "transaction_id").select("transaction_id")
        )
        enriched_df = warehouse.replace(
            transaction_ft=anti_join(incoming_df, existing_ids_df)
        ).sales(
            date=["full_date"],
            customer=["customer_id", "gender"],
            cinema=["city", "cinema_name"],
            optional=["date", "customer", "cinema"],
        )
        table.append(enriched_df, table.shards_of(incoming_df), batch=batch_id)

    return apply_batches(warehouse.facts, table, append_new_transactions, every)


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    latest_record = max_by(F.struct("line_id", *_VALUE_FIELDS.names), "line_id")
    return (
        versions_df.groupBy("transaction_id")
        .agg(F.sum("versions").alias("versions"), latest_record.alias("latest"))
        .select("transaction_id", "versions", "latest.*")
    )
