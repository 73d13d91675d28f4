"""Table definitions for the star schema (one fact table, six dimensions) and its source feeds.

A ``*_key`` is a surrogate key, unique in its dimension. A ``*_id`` is a business key and may have
duplicates. All fields are nullable, and the fact table does not guarantee referential integrity.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = LongType()
COUNT = LongType()
INT = IntegerType()
REAL = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
PERCENT = DecimalType(5, 2)
PRICE = DecimalType(12, 2)
SALES = DecimalType(22, 2)


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    input_cols = {name: col(name) for name in df.columns}
    return df.select(
        *(
            input_cols.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _drop_fields(schema: StructType, *names: str) -> StructType:
    return StructType([field for field in schema if field.name not in names])


FACT_TABLE = "transaction_ft"

DIMENSION_KEYS = {
    "date_dt": "date_key",
    "customer_dt": "customer_key",
    "movie_dt": "movie_key",
    "cinema_dt": "cinema_key",
    "promotion_dt": "promotion_key",
    "showing_dt": "showing_key",
}

# In load order: the fact table comes last because it references the dimensions.
STAR_TABLES = (*DIMENSION_KEYS, FACT_TABLE)

# The twelve columns of a ticket transaction.
TRANSACTION_SCHEMA = struct(
    transaction_id=KEY,
    **dict.fromkeys(DIMENSION_KEYS.values(), KEY),
    paymethod=TEXT,
    is_online=FLAG,
    browser=TEXT,
    tickets_sold=INT,
    total_price=PRICE,
)

# The stored fact table is partitioned by sale year using this column.
YEAR_PARTITION_COLUMN = "txn_year"

# Table schemas after loading, including derived columns.
LOADED_SCHEMAS = {
    "date_dt": struct(
        date_key=KEY,
        date_id=INT,
        full_date=DATE,
        day=INT,
        month=INT,
        month_name=TEXT,
        year=INT,
        week_of_year=INT,
        week_start_date=DATE,
        year_week=INT,
        day_of_week=TEXT,
        is_weekend=FLAG,
    ),
    "customer_dt": struct(
        customer_key=KEY,
        customer_id=KEY,
        name=TEXT,
        dob=DATE,
        address=TEXT,
        gender=TEXT,
        age_group=TEXT,
    ),
    "movie_dt": struct(
        movie_key=KEY,
        movie_id=KEY,
        release_date=DATE,
        language=TEXT,
        star=TEXT,
        movie_cast=TEXT,
        country=TEXT,
        title=TEXT,
        genre=TEXT,
        director=TEXT,
    ),
    "cinema_dt": struct(
        cinema_key=KEY,
        cinema_id=KEY,
        cinema_name=TEXT,
        city=TEXT,
        state=TEXT,
        hall_capacity=INT,
        hall_size=TEXT,
        address=TEXT,
    ),
    "promotion_dt": struct(
        promotion_key=KEY,
        promotion_id=KEY,
        promotion_type=TEXT,
        description=TEXT,
        discount=PERCENT,
    ),
    "showing_dt": struct(
        showing_key=KEY,
        showing_id=KEY,
        show_date=DATE,
        show_time=TEXT,
        hour=INT,
        period=TEXT,
    ),
    FACT_TABLE: StructType([*TRANSACTION_SCHEMA, *struct(loaded_at=TIMESTAMP_NTZ)]),
}

# Required input schemas: the star schema tables without derived columns, plus the three feeds.
SOURCE_SCHEMAS = {
    "date_dt": struct(date_key=KEY, full_date=DATE),
    "customer_dt": _drop_fields(LOADED_SCHEMAS["customer_dt"], "age_group"),
    "movie_dt": LOADED_SCHEMAS["movie_dt"],
    "cinema_dt": _drop_fields(LOADED_SCHEMAS["cinema_dt"], "hall_size"),
    "promotion_dt": _drop_fields(LOADED_SCHEMAS["promotion_dt"], "description"),
    "showing_dt": _drop_fields(LOADED_SCHEMAS["showing_dt"], "hour", "period"),
    FACT_TABLE: LOADED_SCHEMAS[FACT_TABLE],
    "purchase_feed": struct(
        purchase_id=KEY,
        sale_date=DATE,
        customer_id=KEY,
        movie_id=KEY,
        cinema_id=KEY,
        promotion_id=KEY,
        showing_id=KEY,
        paymethod=TEXT,
        is_online=FLAG,
        browser=TEXT,
        tickets_sold=INT,
        unit_price=DecimalType(9, 4),
    ),
    "fact_text_lines": struct(line_id=KEY, batch_id=KEY, raw_line=TEXT),
    "customer_feed": struct(
        change_id=KEY,
        customer_id=KEY,
        changed_at=TIMESTAMP_NTZ,
        name=TEXT,
        dob=DATE,
        address=TEXT,
        gender=TEXT,
    ),
}
