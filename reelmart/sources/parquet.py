"""Plain Parquet tables, stored as ``<base_dir>/<table>.parquet``.

Writes never delete data. Overwritten data moves to ``<base_dir>/_replaced``, where the directory's
owner can restore or purge it.

Once a maintenance job modifies a star schema table, it is stored as a :class:`SnapshotTable` in
``<base_dir>/<table>``. Reads then use the snapshot table, and writes replace both.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart.schema import STAR_TABLES, conform_to_schema
from reelmart.sources.files import Location, ManagedDirectory
from reelmart.sources.folders import write_parquet
from reelmart.sources.snapshots import SnapshotTable


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the plain Parquet table under ``base_dir``."""
    return f"{snapshot_table_path(base_dir, name)}.parquet"


def snapshot_table_path(base_dir: str, name: str) -> str:
    """Return the snapshot table path, used once a maintenance job has modified the table."""
    return f"{str(base_dir).rstrip('/')}/{name}"


def is_snapshot_table(spark: SparkSession, base_dir: str, name: str) -> bool:
    """Return whether this is a star schema table that has been converted to a snapshot table."""
    return name in STAR_TABLES and SnapshotTable.exists(
        spark, snapshot_table_path(base_dir, name)
    )


def table_exists(spark: SparkSession, base_dir: str, name: str) -> bool:
    """Return whether the table exists, even if empty. Output of a failed write does not count."""
    if is_snapshot_table(spark, base_dir, name):
        return True
    location = _resolve_table_location(spark, base_dir, name)
    if not location.is_folder():
        return location.exists()
    has_output = bool(location.names()) or (location / "_SUCCESS").exists()
    return has_output and not (location / "_temporary").exists()


def read_table(
    spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table with the given or stored schema, followed by any discovered partition columns."""
    if is_snapshot_table(spark, base_dir, name):
        df = SnapshotTable(spark, snapshot_table_path(base_dir, name)).read()
        return df if schema is None else conform_to_schema(df, schema)
    return spark.read.load(
        _resolve_table_location(spark, base_dir, name).path, "parquet", schema
    )


def has_rows(spark: SparkSession, base_dir: str, name: str) -> bool:
    """Return whether the table exists and is not empty."""
    exists = (
        is_snapshot_table(spark, base_dir, name)
        or _resolve_table_location(spark, base_dir, name).exists()
    )
    return exists and not read_table(spark, base_dir, name, StructType()).isEmpty()


def write_table(
    rows: DataFrame,
    base_dir: str,
    name: str,
    *,
    partition_by: str | None = None,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Create or overwrite a table and return a DataFrame that reads the written files."""
    spark = rows.sparkSession
    location = _resolve_table_location(spark, base_dir, name)
    if location.exists() or is_snapshot_table(spark, base_dir, name):
        staging_dir = write_to_staging(
            rows, base_dir, partition_by=partition_by, rows_per_file=rows_per_file
        )
        publish_table(spark, staging_dir, base_dir, name)
    else:
        write_parquet(rows, location.path, partition_by, rows_per_file)
    written_df = spark.read.schema(rows.schema).parquet(table_path(base_dir, name))
    return written_df.select(*rows.columns) if partition_by else written_df


def publish_table(
    spark: SparkSession, staging_dir: Location, base_dir: str, name: str
) -> None:
    """Replace the table with staged data. After a crash, jobs read either the old or new data."""
    root = Location(spark, base_dir)
    table_dir = Location(spark, table_path(base_dir, name))
    pending_dir = _pending_location(spark, base_dir, name)
    if pending_dir.exists() and not table_dir.exists():
        pending_dir.move_to(table_dir)
    _move_aside_if_exists(pending_dir, root)
    staging_dir.move_to(pending_dir)
    _move_aside_if_exists(table_dir, root)
    pending_dir.move_to(table_dir)
    if is_snapshot_table(spark, base_dir, name):
        _move_aside_if_exists(root / name, root)


def overwrite_partition(
    rows: DataFrame, base_dir: str, name: str, column: str, value: int
) -> DataFrame:
    """Overwrite one partition of a table and return the whole table."""
    spark = rows.sparkSession
    partition_dir = Location(spark, table_path(base_dir, name)) / f"{column}={value}"
    staging_dir = write_to_staging(
        rows.filter(rows[column] == value).drop(column), base_dir
    )
    _move_aside_if_exists(partition_dir, Location(spark, base_dir))
    staging_dir.move_to(partition_dir)
    return read_table(spark, base_dir, name, rows.schema).select(*rows.columns)


def write_to_staging(
    rows: DataFrame,
    base_dir: str,
    *,
    partition_by: str | None = None,
    rows_per_file: int | None = None,
) -> ManagedDirectory:
    """Write the rows to a staging directory under ``base_dir``, to be published by renaming."""
    staging_dir = ManagedDirectory(Location(rows.sparkSession, base_dir), "_staged")
    write_parquet(rows, staging_dir.path, partition_by, rows_per_file)
    return staging_dir


def _pending_location(spark: SparkSession, base_dir: str, name: str) -> Location:
    """Return the location that holds the new table version while the old one is archived."""
    return Location(spark, table_path(base_dir, f"{name}.next"))


def _resolve_table_location(spark: SparkSession, base_dir: str, name: str) -> Location:
    """Return the plain table's location, or the pending one if a publish failed between renames."""
    location = Location(spark, table_path(base_dir, name))
    if (
        location.exists()
        or not (pending_dir := _pending_location(spark, base_dir, name)).exists()
    ):
        return location
    return pending_dir


def _move_aside_if_exists(location: Location, base_dir: Location) -> None:
    """Archive a table or partition under ``_replaced`` if it exists."""
    if location.exists():
        location.move_to(ManagedDirectory(base_dir / "_replaced", location.name))
