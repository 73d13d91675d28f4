"""Jobs that generate a synthetic warehouse or table, sized explicitly or to match a source."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from reelmart.loads.dimensions import prepare_customers, prepare_movies
from reelmart.loads.full import require_no_facts, write_dimensions, write_facts
from reelmart.plans.audits import table_row_counts
from reelmart.rules import AS_OF, CALENDAR_END, CALENDAR_START, ROWS_PER_FILE, SEED
from reelmart.sources.scratch import resolve_output_dir
from reelmart.synthetic import tables
from reelmart.warehouse import Source, Warehouse, open_warehouse


def generate_warehouse(
    spark: SparkSession,
    target: str,
    *,
    customers: int = 200_000,
    movies: int = 5_000,
    cinemas: int = 300,
    promotions: int = 200,
    showings: int = 72,
    transactions: int = 1_000_000,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
    as_of: date = AS_OF,
    seed: int = SEED,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write a synthetic star schema with the given row counts to a target that has no facts yet.

    Foreign keys are sampled from the stored dimensions, so there are no orphaned fact rows.
    Registers the tables as temporary views and returns their stored row counts.
    """
    require_no_facts(spark, target)
    generators = {
        "date_dt": lambda: tables.generate_date_rows(spark, first_day, last_day),
        "customer_dt": lambda: tables.customers(spark, customers, seed, as_of),
        "movie_dt": lambda: tables.movies(spark, movies, seed),
        "cinema_dt": lambda: tables.cinemas(spark, cinemas, seed),
        "promotion_dt": lambda: tables.promotions(spark, promotions, seed),
        "showing_dt": lambda: tables.showings(spark, showings, seed),
    }
    dimensions = write_dimensions(
        spark, Warehouse(lambda name: generators[name]()), target, as_of
    )
    fact_df = tables.generate_transaction_rows(spark, dimensions, transactions, seed)
    warehouse = write_facts(fact_df, dimensions, target, rows_per_file)
    warehouse.create_views()
    return table_row_counts(spark, warehouse)


def populate_warehouse(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    first_day: date = CALENDAR_START,
    as_of: date = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Generate a synthetic warehouse with the source's row counts, without copying its data."""
    row_counts = table_row_counts(spark, source).first()
    return generate_warehouse(
        spark,
        resolve_output_dir(spark, target),
        customers=row_counts.customer_rows,
        movies=row_counts.movie_rows,
        cinemas=row_counts.cinema_rows,
        promotions=row_counts.promo_rows,
        showings=row_counts.showing_rows,
        transactions=row_counts.fact_rows,
        first_day=first_day,
        last_day=first_day + timedelta(row_counts.date_rows - 1),
        as_of=as_of,
        seed=seed,
    )


def generate_customer_dim(
    spark: SparkSession,
    source: Source,
    *,
    rows: int | None = None,
    as_of: date = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Generate a customer dimension, defaulting to the source's customer count."""
    if rows is None:
        rows = open_warehouse(spark, source)["customer_dt"].count()
    return prepare_customers(tables.customers(spark, rows, seed, as_of), as_of)


def generate_movie_dim(
    spark: SparkSession, source: Source, *, rows: int | None = None, seed: int = SEED
) -> DataFrame:
    """Generate a movie dimension, defaulting to the source's movie count."""
    if rows is None:
        rows = open_warehouse(spark, source)["movie_dt"].count()
    return prepare_movies(tables.movies(spark, rows, seed))


def generate_transaction_fact(
    spark: SparkSession, source: Source, *, rows: int | None = None, seed: int = SEED
) -> DataFrame:
    """Generate transactions for the source's dimensions, defaulting to its fact row count."""
    warehouse = open_warehouse(spark, source)
    if rows is None:
        rows = warehouse.facts.count()
    return tables.generate_transaction_rows(spark, warehouse, rows, seed)
