"""Helpers for reading corpus tables, joining labels, sampling training data and replacing text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    crc32,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from reelmart.schema import unique_column_name
from reelmart.sources.parquet import table_path

# About 50 MB as a hash table.
_MAX_BROADCAST_LABELS = 1_000_000


def read_corpus(spark: SparkSession, source: str, name: str = "documents") -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(table_path(source, name))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the ``doc_id`` string hashes (CRC-32) to ``fold``. False for a null ID."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def uniform_hash(column: str) -> Column:
    """Hash a column to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(column), 11) / 2.0**53


def get_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_docs: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``text`` and boolean ``label`` for labelled documents, optionally sampled.

    ``labels`` has ``doc_id`` and ``label`` columns. Null labels and IDs are ignored, and
    conflicting labels resolve to true. Sampling uses a hash of the ID, so it is deterministic.
    Up to a million labels are broadcast to avoid shuffling the texts.
    """
    doc_labels = (
        labels.select("doc_id", col("label").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    if max_docs is not None:
        doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    count = doc_labels.count()
    if max_docs is not None and count > max_docs:
        # Pre-filter to about twice the sample size to avoid sending all labels to a single task.
        id_hash = uniform_hash("doc_id")
        doc_labels = (
            doc_labels.filter(id_hash < 2 * max_docs / count)
            .orderBy(id_hash, "doc_id")
            .limit(max_docs)
        )
        count = max_docs
    if count <= _MAX_BROADCAST_LABELS:
        doc_labels = broadcast(doc_labels)
    return docs.select("doc_id", "text").join(doc_labels, "doc_id")


def row_key() -> Column:
    """Build a null-safe key from ``doc_id`` and a hash of the text.

    The key is a string because Spark reshuffles between steps keyed by a stored struct column.
    """
    return concat_ws(":", xxhash64("text"), "doc_id")


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and update ``n_chars``, if present, for rows whose text changed."""
    temp_col = unique_column_name(docs, "new_text")
    updates = {"text": col(temp_col)}
    if "n_chars" in docs.columns:
        length = F.length(temp_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(col(temp_col) != col("text"), length).otherwise(
            col("n_chars")
        )
    return docs.withColumn(temp_col, text).withColumns(updates).drop(temp_col)


def nest_original_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row as ``original`` so results cannot overwrite it."""
    return docs.select("text", struct("*").alias("original"))
