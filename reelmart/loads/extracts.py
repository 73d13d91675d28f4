"""Warehouse extracts: a denormalized sales mart and a deterministic sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelmart.functions.draws import RowRandomGenerator
from reelmart.loads.full import require_no_facts
from reelmart.rules import SEED
from reelmart.schema import DIMENSION_KEYS, FACT_TABLE, TRANSACTION_SCHEMA
from reelmart.session import run_concurrently
from reelmart.sources.parquet import overwrite_partition, write_table
from reelmart.sources.scratch import resolve_output_dir
from reelmart.warehouse import Source, open_warehouse

MART_TABLE = "sales_mart"

_MART_COLUMNS = """
    transaction_id full_date sale_year customer_id gender customer_address title genre director
    cinema_name city state cinema_address show_time promotion_type is_online tickets_sold
    total_price
""".split()


def wide_sales_mart(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    year: int | None = None,
) -> DataFrame:
    """Write sales joined to all six dimensions as a denormalized table partitioned by year.

    The promotion dimension is left-joined; all others require a match. If ``year`` is given, only
    that partition is overwritten.
    """
    sales = open_warehouse(spark, source).sales(
        years=None if year is None else (year, year),
        date=["full_date"],
        customer=["customer_id", "gender", col("address").alias("customer_address")],
        movie=["title", "genre", "director"],
        cinema=["cinema_name", "city", "state", col("address").alias("cinema_address")],
        showing=["show_time"],
        promotion=["promotion_type"],
        optional=["promotion"],
        wide=True,
    )
    mart = sales.withColumn("sale_year", F.year("full_date")).select(*_MART_COLUMNS)
    target = resolve_output_dir(spark, target)
    if year is None:
        return write_table(mart, target, MART_TABLE, partition_by="sale_year")
    return overwrite_partition(mart, target, MART_TABLE, "sale_year", year)


def sample_warehouse(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    fraction: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Write a deterministic sample of transactions and the dimension rows they reference.

    Sampling depends only on the seed and the transaction id, so a larger fraction gives a
    superset. The target is a self-contained warehouse that can be used for test runs of any job.
    """
    target = resolve_output_dir(spark, target)
    require_no_facts(spark, target)
    warehouse = open_warehouse(spark, source)
    is_sampled = RowRandomGenerator(col("transaction_id"), seed, "sample").chance(
        "chosen", fraction
    )
    facts = write_table(
        warehouse.facts.filter(is_sampled).distinct(), target, FACT_TABLE
    )

    def write_referenced_rows(table_name: str) -> None:
        join_key = DIMENSION_KEYS[table_name]
        referenced_rows = warehouse[table_name].join(
            facts.select(join_key).distinct(), join_key, "left_semi"
        )
        write_table(referenced_rows, target, table_name)

    run_concurrently(spark, write_referenced_rows, DIMENSION_KEYS)
    return facts.select(*TRANSACTION_SCHEMA.names)
