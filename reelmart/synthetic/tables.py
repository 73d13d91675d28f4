"""Synthetic tables as lazy DataFrames in the source schemas. Loads add the derived columns."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    floor,
    lit,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from reelmart.functions.dates import time_of_day
from reelmart.functions.draws import RowRandomGenerator
from reelmart.functions.money import ticket_total, to_cents
from reelmart.functions.text import join_names, format_numbered_label
from reelmart.operators.ordering import with_row_numbers
from reelmart.operators.sizing import is_broadcastable
from reelmart.operators.unions import union_with_labels
from reelmart.rules import AS_OF, FIRST_TRANSACTION_ID, SEED
from reelmart.schema import (
    DIMENSION_KEYS,
    FACT_TABLE,
    SOURCE_SCHEMAS,
    TRANSACTION_SCHEMA,
)
from reelmart.synthetic import domains, words
from reelmart.warehouse import Warehouse

# (minimum rows to justify a task's overhead, maximum rows per task)
_ROWS_PER_TASK = (20_000, 4_000_000)


def generate_date_rows(spark: SparkSession, first: date, last: date) -> DataFrame:
    """Generate one row per day from ``first`` to ``last``, inclusive."""
    day = date_add(lit(first), (col("id") - 1).cast("int"))
    return _dimension(spark, "date_dt", max((last - first).days + 1, 0), full_date=day)


def customers(
    spark: SparkSession, count: int, seed: int = SEED, as_of: date = AS_OF
) -> DataFrame:
    """Generate customers whose ages on ``as_of`` are uniformly distributed."""
    rng = RowRandomGenerator(col("id"), seed, "customer_dt")
    return _dimension(
        spark,
        "customer_dt",
        count,
        name=words.random_person_name(rng, "name"),
        dob=rng.birth_date("dob", as_of, *domains.AGE_RANGE),
        address=words.random_postal_address(rng, "address"),
        gender=rng.choice("gender", domains.GENDERS),
    )


def movies(spark: SparkSession, count: int, seed: int = SEED) -> DataFrame:
    """Generate movies with small casts and two-word titles. Titles may not be unique."""
    rng = RowRandomGenerator(col("id"), seed, "movie_dt")
    roles = sequence(lit(1), rng.integer("cast_size", *domains.CAST_SIZE_RANGE))

    def random_actor_name(role: Column) -> Column:
        return words.random_person_name(
            RowRandomGenerator(xxhash64("id", role), seed, "movie_dt"), "actor"
        )

    return _dimension(
        spark,
        "movie_dt",
        count,
        release_date=rng.day("release_date", *domains.RELEASE_RANGE),
        language=rng.choice("language", domains.LANGUAGES),
        star=rng.choice("star", domains.STARS),
        movie_cast=join_names(transform(roles, random_actor_name)),
        country=rng.choice("country", domains.COUNTRIES),
        title=words.random_movie_title(rng, "title"),
        genre=rng.choice("genre", domains.GENRES),
        director=format_numbered_label(
            "Director", rng.integer("director", 1, domains.DIRECTOR_COUNT)
        ),
    )


def cinemas(spark: SparkSession, count: int, seed: int = SEED) -> DataFrame:
    """Generate numbered cinemas with consistent city and state values."""
    rng = RowRandomGenerator(col("id"), seed, "cinema_dt")
    return _dimension(
        spark,
        "cinema_dt",
        count,
        cinema_name=format_numbered_label("Cinema", col("id")),
        city=rng.choice("place", list(domains.CITY_STATES)),
        state=rng.choice("place", list(domains.CITY_STATES.values())),
        hall_capacity=rng.integer("hall_capacity", *domains.CAPACITY_RANGE),
        address=words.random_street_address(rng, "address"),
    )


def promotions(spark: SparkSession, count: int, seed: int = SEED) -> DataFrame:
    """Generate promotions that all have a discount; the load clears it for non-discount types."""
    rng = RowRandomGenerator(col("id"), seed, "promotion_dt")
    return _dimension(
        spark,
        "promotion_dt",
        count,
        promotion_type=rng.choice("promotion_type", domains.PROMOTION_TYPES),
        discount=to_cents(rng.real("discount", *domains.DISCOUNT_RANGE)),
    )


def showings(spark: SparkSession, count: int, seed: int = SEED) -> DataFrame:
    """Generate the first ``count`` time slots from midnight, capped at one full day."""
    hour = floor((col("id") - 1) / domains.SHOWINGS_PER_HOUR)
    minute = RowRandomGenerator(col("id"), seed, "showing_dt").choice(
        "minute", domains.SHOWING_MINUTES
    )
    return _dimension(
        spark,
        "showing_dt",
        min(count, 24 * domains.SHOWINGS_PER_HOUR),
        show_date=lit(domains.SHOWING_DATE),
        show_time=time_of_day(hour, minute),
    )


def generate_transaction_rows(
    spark: SparkSession, dimensions: Warehouse, count: int, seed: int = SEED
) -> DataFrame:
    """Generate transactions with foreign keys sampled uniformly from those in ``dimensions``."""
    rng = RowRandomGenerator(col("transaction_id"), seed, FACT_TABLE)
    df = _id_range(spark, FIRST_TRANSACTION_ID, count).toDF("transaction_id")
    key_dfs = {
        key: dimensions[table].select(key) for table, key in DIMENSION_KEYS.items()
    }
    # Add foreign keys first so that a join to a large dimension shuffles narrow rows.
    for key, stats in _collect_key_stats(key_dfs).items():
        if count and not stats.size and key != "promotion_key":
            raise ValueError(f"there is no {key} to draw transactions from")
        df = _with_sampled_key(df, key_dfs[key], stats, rng.integer(key, 1, stats.size))

    is_online = rng.chance("is_online", domains.ONLINE_SHARE)
    is_promoted = rng.chance("is_promoted", domains.PROMOTED_SHARE)
    tickets = rng.weighted_choice("tickets_sold", domains.TICKET_SHARES)
    unit_price = rng.lognormal(
        "unit_price", domains.UNIT_PRICE_LOG_MEAN, domains.UNIT_PRICE_LOG_STDDEV
    )
    online_paymethod = when(is_online, rng.choice("paymethod", domains.ONLINE_PAYMENTS))
    column_exprs = {
        "promotion_key": when(is_promoted, col("promotion_key")),
        "paymethod": online_paymethod.otherwise(
            rng.choice("paymethod", domains.OFFLINE_PAYMENTS)
        ),
        "is_online": is_online,
        "browser": when(is_online, rng.choice("browser", domains.BROWSERS)),
        "total_price": ticket_total(col("unit_price"), col("tickets_sold")),
    }
    priced_df = df.withColumns({"tickets_sold": tickets, "unit_price": unit_price})
    return priced_df.withColumns(column_exprs).select(*TRANSACTION_SCHEMA.names)


def _id_range(spark: SparkSession, first: int, count: int) -> DataFrame:
    min_rows, max_rows = _ROWS_PER_TASK
    target_parallelism = min(spark.sparkContext.defaultParallelism, count // min_rows)
    num_partitions = max(1, target_parallelism, math.ceil(count / max_rows))
    return spark.range(first, first + count, numPartitions=num_partitions)


def _dimension(
    spark: SparkSession, table: str, count: int, **values: Column
) -> DataFrame:
    """Build a dimension, using the 1-based ``id`` as both surrogate key and business key."""
    return _id_range(spark, 1, count).select(
        *(
            values.get(field.name, col("id")).cast(field.dataType).alias(field.name)
            for field in SOURCE_SCHEMAS[table]
        )
    )


def _collect_key_stats(key_dfs: dict[str, DataFrame]) -> dict[str, Row]:
    """Collect the count, minimum and maximum of each dimension's keys in one job."""
    stats_dfs = {
        key: keys_df.agg(F.count("*"), F.min(key), F.max(key)).toDF(
            "size", "low", "high"
        )
        for key, keys_df in key_dfs.items()
    }
    return {stats.key: stats for stats in union_with_labels(stats_dfs, "key").collect()}


def _with_sampled_key(
    rows: DataFrame, keys_df: DataFrame, stats: Row, place: Column
) -> DataFrame:
    """Add the key whose 1-based ascending rank is ``place``. Contiguous keys need no join."""
    (key,) = keys_df.columns
    if not stats.size or stats.high - stats.low + 1 == stats.size:
        return rows.withColumn(key, lit(stats.low).cast("long") + (place - 1))
    if is_broadcastable(keys_df):
        ranked_df = broadcast(
            keys_df.withColumn("_place", row_number().over(Window.orderBy(key)))
        )
    else:
        ranked_df = with_row_numbers(keys_df, [key], "_place")
    return (
        rows.withColumn("_place", place)
        .join(ranked_df, "_place", "left")
        .drop("_place")
    )
