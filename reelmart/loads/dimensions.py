"""Prepare the six dimensions by normalizing their text and adding derived columns.

Every transformation is row-level and idempotent: nothing is shuffled, and no row is dropped or
merged.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    dayname,
    dayofmonth,
    lit,
    month,
    weekofyear,
    when,
    year,
)

from reelmart.functions import bands, dates, text
from reelmart.rules import AS_OF, NO_DISCOUNT_TYPE
from reelmart.schema import DIMENSION_KEYS, LOADED_SCHEMAS, PERCENT
from reelmart.sources.parquet import read_table, write_table
from reelmart.sources.scratch import resolve_output_dir
from reelmart.warehouse import Source, Warehouse, open_warehouse


def prepare_dates(days: DataFrame) -> DataFrame:
    """Add the calendar and ISO-week attributes of each day."""
    day = col("full_date")
    return _with_derived_columns(
        days,
        "date_dt",
        date_id=dates.date_id(day),
        day=dayofmonth(day),
        month=month(day),
        month_name=dates.month_name(day),
        year=year(day),
        week_of_year=weekofyear(day),
        week_start_date=dates.week_start(day),
        year_week=dates.iso_year_week(day),
        day_of_week=dayname(day),
        is_weekend=dates.is_weekend(day),
    )


def prepare_customers(customers: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Normalize addresses to a single line and add the age group on the ``as_of`` date."""
    return _with_derived_columns(
        customers,
        "customer_dt",
        address=text.single_line(col("address")),
        age_group=bands.age_group(dates.elapsed_years(lit(as_of), col("dob"))),
    )


def prepare_movies(movies: DataFrame) -> DataFrame:
    """Convert titles to title case and normalize the delimiters in cast lists."""
    return _with_derived_columns(
        movies,
        "movie_dt",
        title=text.title_case(col("title")),
        movie_cast=text.join_names(text.split_names(col("movie_cast"))),
    )


def prepare_cinemas(cinemas: DataFrame) -> DataFrame:
    """Fill null cinema names from the cinema id and add the hall size band."""
    return _with_derived_columns(
        cinemas,
        "cinema_dt",
        cinema_name=coalesce(
            "cinema_name", text.format_numbered_label("Cinema", col("cinema_id"))
        ),
        hall_size=bands.hall_size(col("hall_capacity")),
    )


def prepare_promotions(promotions: DataFrame) -> DataFrame:
    """Add promotion descriptions and set the discount to zero for ``NO_DISCOUNT_TYPE``."""
    promotion_type = col("promotion_type")
    zero_discount = when(promotion_type == NO_DISCOUNT_TYPE, lit(0).cast(PERCENT))
    return _with_derived_columns(
        promotions,
        "promotion_dt",
        description=concat(promotion_type, lit(" promotion")),
        discount=zero_discount.otherwise(col("discount")),
    )


def prepare_showings(showings: DataFrame) -> DataFrame:
    """Add the hour and day period of each showing; both are null if ``show_time`` is invalid."""
    hour = dates.hour_of(col("show_time"))
    return _with_derived_columns(
        showings, "showing_dt", hour=hour, period=bands.day_period(hour)
    )


def prepare_dimension(name: str, df: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Apply the named dimension's load transformations to ``df``."""
    transforms = {
        "date_dt": prepare_dates,
        "customer_dt": lambda customers: prepare_customers(customers, as_of),
        "movie_dt": prepare_movies,
        "cinema_dt": prepare_cinemas,
        "promotion_dt": prepare_promotions,
        "showing_dt": prepare_showings,
    }
    return transforms[name](df)


def prepare_warehouse(warehouse: Warehouse, as_of: date = AS_OF) -> Warehouse:
    """Return the warehouse with the load transformations applied to each dimension."""

    def open_table(name: str) -> DataFrame:
        return (
            prepare_dimension(name, warehouse[name], as_of)
            if name in DIMENSION_KEYS
            else warehouse[name]
        )

    return Warehouse(open_table)


def has_derived_columns(spark: SparkSession, warehouse_dir: str, name: str) -> bool:
    """Return whether the stored dimension has every column in its loaded schema."""
    return set(LOADED_SCHEMAS[name].names) <= set(
        read_table(spark, warehouse_dir, name).columns
    )


def open_prepared_warehouse(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> Warehouse:
    """Open the star schema, reading derived columns where stored and computing them otherwise."""
    prepared = prepare_warehouse(open_warehouse(spark, source), as_of)
    if isinstance(source, Warehouse):
        return prepared
    stored = open_warehouse(spark, source, LOADED_SCHEMAS)

    def open_table(name: str) -> DataFrame:
        # Movies have no derived column to detect a prior load, and preparing them is idempotent.
        is_detectable = name in DIMENSION_KEYS and name != "movie_dt"
        is_loaded = is_detectable and has_derived_columns(spark, source, name)
        return stored[name] if is_loaded else prepared[name]

    return Warehouse(open_table)


def build_date_dim(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the date dimension with month, weekday and ISO-week attributes."""
    return _load_dimension(spark, source, target, "date_dt")


def load_customer_dim(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    as_of: date = AS_OF
) -> DataFrame:
    """Load the customer dimension with single-line addresses and age groups on ``as_of``."""
    return _load_dimension(spark, source, target, "customer_dt", as_of)


def load_movie_dim(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the movie dimension with titles in title case and normalized cast lists."""
    return _load_dimension(spark, source, target, "movie_dt")


def load_cinema_dim(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the cinema dimension with hall size bands and id-based defaults for null names."""
    return _load_dimension(spark, source, target, "cinema_dt")


def load_promotion_dim(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the promotion dimension with descriptions and a zero discount for the type "None"."""
    return _load_dimension(spark, source, target, "promotion_dt")


def load_showing_dim(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the showing dimension with the hour and day period of each time slot."""
    return _load_dimension(spark, source, target, "showing_dt")


def _with_derived_columns(df: DataFrame, table: str, **columns: Column) -> DataFrame:
    return df.withColumns(columns).select(*LOADED_SCHEMAS[table].names)


def _load_dimension(
    spark: SparkSession,
    source: Source,
    target: str | None,
    table: str,
    as_of: date = AS_OF,
) -> DataFrame:
    df = prepare_warehouse(open_warehouse(spark, source), as_of)[table]
    return write_table(df, resolve_output_dir(spark, target), table)
