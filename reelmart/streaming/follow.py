"""Read a table as a stream and apply each micro-batch to an output table exactly once."""

import math
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelmart.operators.sizing import get_input_files_signature
from reelmart.operators.totals import compute_content_digest
from reelmart.rules import ROWS_PER_FILE
from reelmart.schema import SOURCE_SCHEMAS, conform_to_schema
from reelmart.session import session_settings
from reelmart.sources.files import Location
from reelmart.sources.parquet import is_snapshot_table, write_to_staging, table_path
from reelmart.sources.scratch import short_lived_copies
from reelmart.sources.snapshots import SnapshotTable
from reelmart.warehouse import Source, Warehouse, open_warehouse

# By default a backlog is processed in about this many batches, or more if it has many files.
_DEFAULT_BATCH_COUNT = 3
_MAX_FILES_PER_BATCH = 10_000

# By default Spark ignores files over a week older than the newest, which would drop delayed files.
_MAX_FILE_AGE = "36500d"

# Running totals have one row per week or cinema, so a few state partitions suffice on any cluster.
_STATE_PARTITIONS = 4

# Prevents queries that start concurrently from restoring each other's session settings.
_QUERY_START_LOCK = threading.Lock()


def with_streaming_table(
    spark: SparkSession,
    source: Source,
    name: str,
    target: str,
    files_per_batch: int | None,
) -> Warehouse:
    """Return the warehouse with the named table replaced by a streaming DataFrame.

    A directory of files is streamed in place. Any other table is split into files in an inbox
    directory under the target, and each restart appends the rows added since. A table that is
    already streaming, for example from Kafka, is left unchanged.
    """
    warehouse = open_warehouse(spark, source)
    schema = SOURCE_SCHEMAS[name]
    if warehouse[name].isStreaming:
        return warehouse
    is_plain_table = not isinstance(source, Warehouse) and not is_snapshot_table(
        spark, source, name
    )
    stream_in_place = (
        is_plain_table and Location(spark, table_path(source, name)).is_folder()
    )
    inbox = Location(
        spark,
        table_path(source, name) if stream_in_place else f"{target}/deliveries/{name}",
    )
    _validate_inbox_unchanged(inbox, Location(spark, f"{target}/_followed/{name}.json"))
    if not stream_in_place:
        _append_new_rows_to_inbox(
            conform_to_schema(warehouse[name], schema), inbox, target
        )
    if files_per_batch is None:
        file_count, _ = get_input_files_signature(
            spark.read.schema(schema).parquet(inbox.path)
        )
        files_per_batch = min(
            max((file_count + 1) // _DEFAULT_BATCH_COUNT, 1), _MAX_FILES_PER_BATCH
        )
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": _MAX_FILE_AGE}
    stream_df = spark.readStream.schema(schema).options(**options).parquet(inbox.path)
    return warehouse.replace(**{name: stream_df.select(*schema.names)})


def apply_batches(
    stream_df: DataFrame,
    table: SnapshotTable,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> DataFrame:
    """Call ``process_batch(batch_df, batch_id)`` for each batch not yet committed to the table.

    ``process_batch`` must record ``batch=batch_id`` in its commit. Spark replays a batch if the
    query stops between that commit and its own checkpoint, and the batch ID identifies the replay.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(table, batch_id):
            with short_lived_copies():
                process_batch(batch_df, batch_id)

    _start_query(
        stream_df.writeStream.foreachBatch(process_if_uncommitted),
        table,
        trigger_interval,
    ).awaitTermination()
    return table.read()


def publish_totals(
    totals_df: DataFrame,
    table: SnapshotTable,
    transform: Callable[[DataFrame], DataFrame],
    trigger_interval: str | None,
) -> DataFrame:
    """Apply ``transform`` to the complete totals and overwrite the table after each batch.

    Overwriting the whole table makes replays idempotent.
    """

    def overwrite_table(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(transform(batch_df), batch=batch_id)

    writer = totals_df.writeStream.outputMode("complete").foreachBatch(overwrite_table)
    # A query copies the session's settings when it starts.
    state_conf = {"spark.sql.shuffle.partitions": str(_STATE_PARTITIONS)}
    with _QUERY_START_LOCK, session_settings(totals_df.sparkSession, state_conf):
        query = _start_query(writer, table, trigger_interval)
    query.awaitTermination()
    return table.read()


def is_batch_committed(table: SnapshotTable, batch_id: int) -> bool:
    """Return whether the batch is committed to the table. Only the last batch can be replayed."""
    last_batch_id = table.progress.get("batch", -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"the stream's checkpoint is behind {table.path}; use a new target"
        )
    return batch_id == last_batch_id


def _start_query(
    writer: DataStreamWriter, table: SnapshotTable, trigger_interval: str | None
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{table.path}/checkpoint"
    )


def _validate_inbox_unchanged(inbox: Location, metadata_file: Location) -> None:
    """Raise if the source was moved or rewritten after the stream first started.

    Spark tracks processed files by path, so the same rows would otherwise be counted twice.
    """
    archived_names = (inbox.parent / "_replaced").names()
    rewrite_count = sum(name.startswith(f"{inbox.name}-") for name in archived_names)
    metadata = {"path": inbox.qualified, "rewrites": rewrite_count}
    if not metadata_file.exists():
        metadata_file.create_json(metadata)
    initial_metadata = metadata_file.read_json()
    if (
        initial_metadata["path"] != metadata["path"]
        or initial_metadata["rewrites"] < rewrite_count
    ):
        raise ValueError(
            f"{initial_metadata['path']} has been replaced as the source; use a new target"
        )


def _append_new_rows_to_inbox(df: DataFrame, inbox: Location, target: str) -> None:
    """Append the rows missing from the inbox. If interrupted, the next run appends the rest."""
    if inbox.exists():
        existing_df = df.sparkSession.read.schema(df.schema).parquet(inbox.path)
        if compute_content_digest(existing_df) == compute_content_digest(df):
            return
        if not existing_df.exceptAll(df).isEmpty():
            raise ValueError(
                f"rows in {inbox.path} have left the source; use a new target"
            )
        df = df.exceptAll(existing_df)
    rows_per_file = min(math.ceil(df.count() / _DEFAULT_BATCH_COUNT), ROWS_PER_FILE)
    staging_dir = write_to_staging(df, target, rows_per_file=rows_per_file)
    for file_name in staging_dir.names():
        (staging_dir / file_name).move_to(inbox / file_name)
    staging_dir.remove()
