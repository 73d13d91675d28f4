"""Initial warehouse load: check the target, write the six dimensions and facts, and count rows.

The fact table is written last in a single job, so a failed load leaves it empty and is safe to
retry.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.loads.dimensions import open_prepared_warehouse, prepare_warehouse
from reelmart.plans.audits import table_row_counts
from reelmart.rules import AS_OF, ROWS_PER_FILE
from reelmart.schema import DIMENSION_KEYS, FACT_TABLE, YEAR_PARTITION_COLUMN
from reelmart.session import run_concurrently
from reelmart.sources.parquet import has_rows, table_exists, table_path, write_table
from reelmart.sources.scratch import resolve_output_dir
from reelmart.warehouse import Source, Warehouse, open_warehouse


def load_warehouse(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    as_of: date = AS_OF,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Load the star schema into a target with no fact rows and return row counts per table.

    All rows are loaded, including duplicates and orphan keys. The tables are registered as views
    of the same name for ``spark.sql``, and the target can be used as the source of any other job.
    """
    target = resolve_output_dir(spark, target)
    require_no_facts(spark, target)
    warehouse = open_warehouse(spark, source)
    dimensions = write_dimensions(spark, warehouse, target, as_of)
    loaded_warehouse = write_facts(warehouse.facts, dimensions, target, rows_per_file)
    loaded_warehouse.create_views()
    return table_row_counts(spark, loaded_warehouse)


def load_missing_tables(
    spark: SparkSession, source: Source, target: str, as_of: date = AS_OF
) -> None:
    """Load any star schema tables missing from the target, writing the fact table last."""
    load_missing_dimensions(spark, source, target, as_of)
    if not table_exists(spark, target, FACT_TABLE):
        write_facts(
            open_warehouse(spark, source).facts, open_warehouse(spark, target), target
        )


def load_missing_dimensions(
    spark: SparkSession, source: Source, target: str, as_of: date = AS_OF
) -> None:
    """Load the dimensions that exist in the source but not in the target."""
    prepared = open_prepared_warehouse(spark, source, as_of)

    def load_if_missing(table_name: str) -> None:
        if not table_exists(spark, target, table_name) and table_name in prepared:
            write_table(prepared[table_name], target, table_name)

    run_concurrently(spark, load_if_missing, DIMENSION_KEYS)


def require_no_facts(spark: SparkSession, target: str) -> None:
    """Raise ``FileExistsError`` unless the target's fact table is missing or empty."""
    if has_rows(spark, target, FACT_TABLE):
        raise FileExistsError(f"{table_path(target, FACT_TABLE)} already has rows")


def write_dimensions(
    spark: SparkSession, warehouse: Warehouse, target: str, as_of: date = AS_OF
) -> Warehouse:
    """Prepare the six dimensions, write them concurrently and return the written tables."""
    prepared = prepare_warehouse(warehouse, as_of)
    return Warehouse.of(
        run_concurrently(
            spark,
            lambda name: write_table(prepared[name], target, name),
            DIMENSION_KEYS,
        )
    )


def write_facts(
    facts: DataFrame,
    dimensions: Warehouse,
    target: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> Warehouse:
    """Write the fact table and return a warehouse containing it and ``dimensions``.

    The table is partitioned by sale year so that reports benefit from partition pruning. Rows with
    an unknown date go to the null partition. Each task writes its own rows, avoiding a shuffle.
    """
    facts_with_year = with_year_partition(facts, dimensions)
    written = write_table(
        facts_with_year,
        target,
        FACT_TABLE,
        partition_by=YEAR_PARTITION_COLUMN,
        rows_per_file=rows_per_file,
    )
    return dimensions.replace(transaction_ft=written)


def with_year_partition(facts: DataFrame, dimensions: Warehouse) -> DataFrame:
    """Add the sale year partition column, which is null for keys not in the date dimension."""
    year = F.year("full_date").alias(YEAR_PARTITION_COLUMN)
    facts_with_year = dimensions.replace(transaction_ft=facts).sales(
        date=[year], optional=["date"]
    )
    return facts_with_year.select(*facts.columns, YEAR_PARTITION_COLUMN)
