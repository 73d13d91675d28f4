"""Helpers for building small test warehouses and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.definitions import get_sql_definition
from reelmart.schema import SOURCE_SCHEMAS


def day_key(day: date | str) -> int:
    """Return the date key used by :func:`make_calendar`. Keys deliberately decrease over time."""
    return 800_000 - date.fromisoformat(str(day)).toordinal()


def make_calendar(
    start_date: str = "2014-01-01", end_date: str = "2026-12-31"
) -> list[dict]:
    start = date.fromisoformat(start_date)
    end = date.fromisoformat(end_date)
    days = (start + timedelta(n) for n in range((end - start).days + 1))
    return [{"date_key": day_key(day), "full_date": day} for day in days]


def make_sale(
    transaction_id: int,
    day: date | str = "2018-06-01",
    price: str | None = "10",
    **overrides,
):
    """Build a valid fact row with non-date foreign keys set to 1, then apply ``overrides``."""
    return {
        "transaction_id": transaction_id,
        "date_key": day_key(day),
        "customer_key": 1,
        "movie_key": 1,
        "cinema_key": 1,
        "showing_key": 1,
        "paymethod": "Card",
        "is_online": False,
        "tickets_sold": 1,
        "total_price": None if price is None else Decimal(price),
        "loaded_at": datetime.fromisoformat(str(day)),
        **overrides,
    }


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file using the source table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SOURCE_SCHEMAS[table_name])),
        path,
    )


def write_warehouse(warehouse_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables. ``date_dt`` defaults to a full calendar and the rest to empty."""
    tables.setdefault("date_dt", make_calendar())
    for name in SOURCE_SCHEMAS:
        write_rows(warehouse_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(warehouse_dir)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so reading it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_stored_table(
    spark: SparkSession, warehouse_dir: Path | str, table_name: str
) -> DataFrame:
    """Read a table directly from Parquet, as an external consumer would."""
    return spark.read.parquet(f"{warehouse_dir}/{table_name}.parquet")


def collect_rows(result: DataFrame) -> list[tuple]:
    table = result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def connect_duckdb(warehouse_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in ``warehouse_dir``."""
    connection = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        path = Path(warehouse_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"create view {name} as select * from read_parquet('{files}')"
            )
    return connection


def query_duckdb(warehouse_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(warehouse_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert rows are equal as multisets, comparing floats within 1e-9 and other values exactly."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual = Counter(actual)
    expected = Counter(expected)
    unmatched = (actual - expected, expected - actual)
    for got, wanted in zip(
        *(sorted(rows.elements(), key=_sort_key) for rows in unmatched)
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_definition(job, result: DataFrame, warehouse_dir: str) -> None:
    """Assert that the result's schema and rows match the job's SQL definition."""
    with connect_duckdb(warehouse_dir) as connection:
        expected = connection.sql(get_sql_definition(job))
        assert result.dtypes == list(
            zip(expected.columns, map(_to_spark_type, expected.types))
        )
        assert_same_rows(collect_rows(result), expected.fetchall())


def get_file_stats(directory: Path | str) -> dict[str, tuple[int, int]]:
    """Return each file's size and mtime, for checking that a directory was not modified."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {str(path): (path.stat().st_size, path.stat().st_mtime_ns) for path in files}


def physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(result: DataFrame) -> int:
    """Return the total shuffle records written by a DataFrame executed with AQE disabled."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    return sum_shuffle_records(result._jdf.queryExecution().executedPlan())


def _to_spark_type(duckdb_type) -> str:
    name = str(duckdb_type).lower()
    return {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}.get(
        name, name
    )


def _sort_key(row: tuple) -> list:
    """Build a sort key that compares floats last, so rounding errors cannot misalign rows."""
    return sorted(
        (isinstance(value, float), i, value is None, value)
        for i, value in enumerate(row)
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
