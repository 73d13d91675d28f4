"""Compaction of a fact table fragmented by many small loads."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from reelmart.functions.money import sum_sales_or_zero
from reelmart.loads.full import load_missing_dimensions, with_year_partition
from reelmart.plans.audits import require_same_totals
from reelmart.rules import ROWS_PER_FILE
from reelmart.schema import FACT_TABLE, YEAR_PARTITION_COLUMN
from reelmart.sources.parquet import (
    table_exists,
    publish_table,
    read_table,
    write_to_staging,
    write_table,
)
from reelmart.sources.scratch import resolve_output_dir
from reelmart.warehouse import Source, open_warehouse

# Partition columns that only describe the ingestion directory layout.
_LOAD_MONTH = "load_month"
_LOAD_BATCH = "load_batch"
# Each task writes about this many files for a year; only the last is partially filled.
_FILES_PER_PARTITION = 8


def compact_fact_table(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact the target's fact table into a few files per sale year, leaving the data unchanged.

    If the target has no fact table, it is initialized from the source, partitioned by load month.
    No file exceeds ``rows_per_file`` rows, and no year has more than twice the minimum number of
    files. The compacted table replaces the old one only after its row count and total sales have
    been validated. Returns file statistics per year.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be at least 1")
    target = resolve_output_dir(spark, target)
    if not table_exists(spark, target, FACT_TABLE):
        load_missing_dimensions(spark, source, target)
        month = F.year("loaded_at") * 100 + F.month("loaded_at")
        source_facts = open_warehouse(spark, source).facts.withColumn(
            _LOAD_MONTH, month
        )
        write_table(source_facts, target, FACT_TABLE, partition_by=_LOAD_MONTH)

    warehouse = open_warehouse(spark, target)
    # Preserve columns outside the declared schema, unless there are no files to infer them from.
    facts = (
        warehouse.facts
        if warehouse.facts.isEmpty()
        else read_table(spark, target, FACT_TABLE)
    )
    facts_with_year = with_year_partition(
        facts.drop(YEAR_PARTITION_COLUMN, _LOAD_MONTH, _LOAD_BATCH), warehouse
    )
    repartitioned = _in_parts(facts_with_year, rows_per_file * _FILES_PER_PARTITION)
    staging_dir = write_to_staging(
        repartitioned,
        target,
        partition_by=YEAR_PARTITION_COLUMN,
        rows_per_file=rows_per_file,
    )
    require_same_totals(
        facts, spark.read.schema(facts_with_year.schema).parquet(staging_dir.path)
    )
    publish_table(spark, staging_dir, target, FACT_TABLE)
    return _compute_file_stats(
        read_table(spark, target, FACT_TABLE, facts_with_year.schema)
    )


def _in_parts(facts: DataFrame, rows_per_partition: int) -> DataFrame:
    """Repartition by year, salting large years by row count, and sort each partition by date."""
    year_counts = facts.groupBy(YEAR_PARTITION_COLUMN).count().collect()
    buckets_per_year = {
        year: math.ceil(row_count / rows_per_partition)
        for year, row_count in year_counts
    }
    bucket_exprs = (
        when(col(YEAR_PARTITION_COLUMN).eqNullSafe(year), n)
        for year, n in buckets_per_year.items()
        if n > 1
    )
    # Including the partition id spreads duplicate rows and is stable across task retries.
    row_hash = xxhash64("transaction_id", spark_partition_id())
    salt = pmod(row_hash, coalesce(*bucket_exprs, lit(1)))
    return (
        facts.withColumn("_part", salt)
        .repartition(
            max(sum(buckets_per_year.values()), 1), YEAR_PARTITION_COLUMN, "_part"
        )
        .drop("_part")
        .sortWithinPartitions(YEAR_PARTITION_COLUMN, "date_key", "transaction_id")
    )


def _compute_file_stats(facts: DataFrame) -> DataFrame:
    file_stats = facts.groupBy(
        col(YEAR_PARTITION_COLUMN).alias("sale_year"), "_metadata.file_path"
    ).agg(
        count("*").alias("rows"),
        F.sum(col("transaction_id").cast("decimal(28,0)")).alias("ids"),
        F.sum("total_price").alias("sales"),
    )
    return file_stats.groupBy("sale_year").agg(
        F.sum("rows").alias("stored_rows"),
        F.sum("ids").alias("id_sum"),
        sum_sales_or_zero("sales").alias("total_sales"),
        count("*").alias("file_count"),
        F.max("rows").alias("largest_file_rows"),
    )
