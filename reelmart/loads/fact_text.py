"""Export, import, quarantine and upsert fact rows in the delimited bulk-load format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from reelmart.loads.full import require_no_facts
from reelmart.loads.maintained import get_or_create_facts
from reelmart.operators.joins import lookup_join
from reelmart.operators.ordering import get_latest_per_key, with_row_numbers
from reelmart.operators.sieve import sift_for, sift_out
from reelmart.rules import ROWS_PER_FILE
from reelmart.schema import FACT_TABLE, TRANSACTION_SCHEMA
from reelmart.session import run_concurrently
from reelmart.sources.delimited import LineFormat, read_lines
from reelmart.sources.parquet import table_exists, write_table
from reelmart.sources.scratch import materialize, resolve_output_dir
from reelmart.warehouse import Source, open_warehouse

QUARANTINE_TABLE = "malformed_lines"

# Field order within a delimited line.
LINE_FIELDS = (
    "date_key",
    "customer_key",
    "movie_key",
    "cinema_key",
    "promotion_key",
    "showing_key",
    "transaction_id",
    "paymethod",
    "is_online",
    "browser",
    "tickets_sold",
    "total_price",
)
_LINE_FORMAT = LineFormat(
    StructType([TRANSACTION_SCHEMA[name] for name in LINE_FIELDS]), ["transaction_id"]
)


def parse_fact_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into typed rows with a ``line_id`` and malformed lines with a ``reason``."""
    raw_line = col("raw_line")
    valid_rows = lines.filter(_LINE_FORMAT.accepts(raw_line)).withColumns(
        _LINE_FORMAT.decode(raw_line)
    )
    malformed = lines.filter(~_LINE_FORMAT.accepts(raw_line)).withColumn(
        "reason", _LINE_FORMAT.first_fault(raw_line)
    )
    return valid_rows.select("line_id", *TRANSACTION_SCHEMA.names), malformed


def read_fact_text_files(
    spark: SparkSession, files: str, batch_id: int = 1
) -> DataFrame:
    """Read files into the ``fact_text_lines`` schema, numbering lines by file path and position."""
    lines = read_lines(spark, files).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        "raw_line",
    )
    return with_row_numbers(lines, ["file", "block", "place"], "line_id").select(
        "line_id", lit(batch_id).cast("long").alias("batch_id"), "raw_line"
    )


def export_fact_text(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Export the fact table as text files for database bulk loading and return the written lines.

    Files are written to a new ``transaction_ft.txt`` directory and can be re-imported losslessly.
    """
    path = f"{resolve_output_dir(spark, target)}/{FACT_TABLE}.txt"
    _LINE_FORMAT.write(open_warehouse(spark, source).facts, path, rows_per_file)
    transaction_id = _LINE_FORMAT.decode(col("raw_line"))["transaction_id"]
    return read_lines(spark, path).select(
        transaction_id.alias("transaction_id"), "raw_line"
    )


def import_fact_text(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Load delimited text into a new typed fact table and quarantine malformed lines.

    Input is read from ``files`` if given, otherwise from ``fact_text_lines``. Each line is either
    loaded into the fact table or written unchanged to ``malformed_lines``. Duplicates and
    referential integrity are not checked.
    """
    target = resolve_output_dir(spark, target)
    require_no_facts(spark, target)
    lines = _read_input_lines(spark, source, files)
    tables = dict(zip((FACT_TABLE, QUARANTINE_TABLE), parse_fact_lines(lines)))
    written = run_concurrently(
        spark, lambda name: write_table(tables[name], target, name), tables
    )
    input_count = lines.count()
    output_count = written[FACT_TABLE].count() + written[QUARANTINE_TABLE].count()
    if output_count != input_count:
        raise RuntimeError(
            f"{input_count} lines were delivered, but {output_count} are stored"
        )
    return written[FACT_TABLE]


def quarantine_fact_text(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Quarantine each malformed line with its first validation error, without loading any facts."""
    _, malformed = parse_fact_lines(_read_input_lines(spark, source, files))
    return write_table(malformed, resolve_output_dir(spark, target), QUARANTINE_TABLE)


def preview_fact_corrections(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Return each existing value a merge would change, with the old and new values as strings.

    This is a dry run of ``merge_fact_corrections``: it takes the same arguments and writes nothing
    to ``target``.
    """
    valid_rows, _ = parse_fact_lines(_read_input_lines(spark, source, files))
    latest_rows = materialize(
        get_latest_per_key(valid_rows, ["transaction_id"], ["line_id"])
    )
    fact_source = (
        target if target and table_exists(spark, target, FACT_TABLE) else source
    )
    facts = open_warehouse(spark, fact_source).facts.select(*TRANSACTION_SCHEMA.names)
    value_columns = TRANSACTION_SCHEMA.names[1:]
    incoming = latest_rows.select("transaction_id", struct(*value_columns).alias("new"))
    comparisons = (
        struct(
            lit(column).alias("column_name"),
            col(column).cast("string").alias("old_value"),
            col("new")[column].cast("string").alias("new_value"),
        )
        for column in value_columns
    )
    return (
        lookup_join(facts, incoming, ["transaction_id"])
        .select("transaction_id", inline(array(*comparisons)))
        .filter("old_value is distinct from new_value")
        .distinct()
    )


def merge_fact_corrections(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Upsert new and corrected transactions from delimited text into a deduplicated fact table.

    If the target has no fact table, it is initialized from the source. The last valid line for
    each transaction is upserted, all in a single commit. New transactions are appended, and an id
    range is rewritten only if a value in it changes. The returned ``outcome`` column reports the
    merge action for each row and is not persisted.
    """
    target = resolve_output_dir(spark, target)
    table = get_or_create_facts(spark, target, source)
    valid_rows, malformed = parse_fact_lines(_read_input_lines(spark, source, files))
    write_table(malformed, target, QUARANTINE_TABLE)
    incoming = materialize(
        get_latest_per_key(valid_rows, ["transaction_id"], ["line_id"])
    )
    row_struct = struct(*TRANSACTION_SCHEMA.names)
    existing = table.matching(incoming, "transaction_id")
    existing = materialize(
        existing.select("transaction_id", "purchase_id", row_struct.alias("before"))
    )
    existing_ids = existing.select("transaction_id")
    matched = sift_for(incoming, existing_ids).join(existing, "transaction_id")
    updates = materialize(
        matched.filter(~row_struct.eqNullSafe(col("before"))).drop("before")
    )
    upserts = updates.unionByName(
        sift_out(incoming, existing_ids), allowMissingColumns=True
    )
    table.exchange(updates, upserts, ["transaction_id"])

    outcome = when(isnull("before"), "inserted").otherwise("replaced").alias("outcome")
    outcomes = incoming.join(existing, "transaction_id", "left").select(
        "transaction_id", outcome
    )
    merged = table.read().select(*TRANSACTION_SCHEMA.names)
    return merged.join(outcomes, "transaction_id", "left").fillna({"outcome": "kept"})


def _read_input_lines(
    spark: SparkSession, source: Source, files: str | None
) -> DataFrame:
    if files:
        return read_fact_text_files(spark, files)
    return open_warehouse(spark, source)["fact_text_lines"]
