"""Partitioned Parquet writes that avoid sorting the rows first.

By default each task sorts its rows by the partition column and spills to disk when they exceed its
memory. Concurrent writers keep one file open per output partition, so no sort is needed.
"""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from reelmart.operators.sizing import has_large_inputs

_MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# A task that writes to more partitions than this falls back to sorting its remaining rows.
_MAX_CONCURRENT_WRITERS = 32


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    rows_per_file: int | None = None,
) -> None:
    """Write the rows to a new Parquet directory, optionally partitioned by ``partition_by``."""
    options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    if partition_by is None or not has_large_inputs(rows):
        rows.write.options(**options).parquet(path, partitionBy=partition_by)
        return
    with _with_concurrent_writers(rows) as isolated_df:
        isolated_df.write.options(**options).parquet(path, partitionBy=partition_by)


@contextmanager
def _with_concurrent_writers(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the rows in an isolated session with concurrent writers enabled.

    Changing the setting on the shared session would break other writes in progress.
    """
    spark = rows.sparkSession
    view_name = f"reelmart_{uuid4().hex}"
    isolated_session = spark.newSession()
    inherited_conf = isolated_session.conf.getAll
    for key, value in {
        _MAX_WRITERS_CONFIG_KEY: str(_MAX_CONCURRENT_WRITERS),
        **spark.conf.getAll,
    }.items():
        if inherited_conf.get(key) != value:
            # Spark rejects changes to application-wide configs, which apply to this session anyway.
            with suppress(AnalysisException):
                isolated_session.conf.set(key, value)
    rows.createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
