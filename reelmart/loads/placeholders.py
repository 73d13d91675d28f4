"""Placeholder rows (inferred members) for late-arriving dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from reelmart.loads.full import load_missing_tables
from reelmart.loads.maintained import get_or_create_dimension
from reelmart.operators.joins import anti_join
from reelmart.operators.ordering import with_row_numbers
from reelmart.plans.audits import key_uses
from reelmart.session import run_concurrently
from reelmart.sources.parquet import write_table
from reelmart.sources.scratch import resolve_output_dir
from reelmart.warehouse import Source, open_warehouse


def add_placeholder_members(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert a placeholder dimension row for every orphan foreign key in the fact table.

    A new target is first loaded from the source. Reports then show the affected sales under null
    labels instead of dropping them. Each placeholder has null attributes and a negative business
    key that is unique within its dimension. Orphan date keys are skipped because reports cannot
    use a date row without a date. The ``placeholders`` table lists the keys added by this run, with
    the row counts and sales they recover.
    """
    target = resolve_output_dir(spark, target)
    load_missing_tables(spark, source, target)
    warehouse = open_warehouse(spark, target)
    orphan_keys = key_uses(warehouse).filter(
        "not stored and key_value is not null and key_column != 'date_key'"
    )
    placeholders = write_table(orphan_keys.drop("stored"), target, "placeholders")
    placeholder_counts = dict(placeholders.groupBy("key_column").count().collect())

    def insert_placeholders(key_column: str) -> None:
        dimension_name = key_column.removesuffix("_key")
        table = get_or_create_dimension(
            spark, target, f"{dimension_name}_dt", warehouse
        )
        missing_keys = placeholders.filter(col("key_column") == key_column).select(
            col("key_value").alias(key_column)
        )
        unused_ids = _find_unused_negative_ids(
            table.read().select(f"{dimension_name}_id"), placeholder_counts[key_column]
        )
        new_rows = with_row_numbers(missing_keys, [key_column], "place").join(
            unused_ids, "place"
        )
        table.append(new_rows, table.shards_of(missing_keys))

    run_concurrently(spark, insert_placeholders, placeholder_counts)
    return placeholders


def _find_unused_negative_ids(existing_ids: DataFrame, count: int) -> DataFrame:
    """Return at least ``count`` unused ids, descending from -1, with row numbers in ``place``."""
    (id_column,) = existing_ids.columns
    used_ids = existing_ids.filter(col(id_column) < 0)
    candidate_ids = existing_ids.sparkSession.range(-count - used_ids.count(), 0).toDF(
        id_column
    )
    return with_row_numbers(
        anti_join(candidate_ids, used_ids), [desc(id_column)], "place"
    )
