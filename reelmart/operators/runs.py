"""Gap and duplicate detection for sequential ID columns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, lit, shiftright

from reelmart.operators.ordering import with_row_numbers, with_series_columns
from reelmart.operators.unions import union_with_labels
from reelmart.sources.scratch import materialize

# Adjacent IDs are compared within blocks of 2**16, and each task processes one block at a time.
_BLOCK_BITS = 16


def find_gaps_and_duplicates(df: DataFrame, id_col: str) -> DataFrame:
    """Find the maximal runs of missing IDs and of duplicated IDs.

    Returns ``first_id``, ``last_id``, ``kind``, ``id_count`` and ``extra_rows`` (rows in excess of
    one per ID). Missing IDs are never enumerated, so gaps can be of any length.
    """
    candidates = materialize(
        _find_boundary_or_duplicate_ids(df.select(col(id_col).alias("id")))
    )
    runs = union_with_labels(
        {
            "missing": _find_gaps(candidates),
            "repeated": _find_duplicate_runs(candidates),
        },
        "kind",
    )
    run_length = col("last_id") - col("first_id") + 1
    return runs.select(
        "first_id", "last_id", "kind", run_length.alias("id_count"), "extra_rows"
    )


def _find_boundary_or_duplicate_ids(ids: DataFrame) -> DataFrame:
    """Return IDs that are duplicated or lack an adjacent ID in their block. Clean data has few."""
    current_id = col("id")
    block_window = Window.partitionBy("block").orderBy(current_id)
    return (
        ids.groupBy("id")
        .agg((count("*") - 1).alias("extra_rows"))
        .withColumn("block", shiftright(current_id, _BLOCK_BITS))
        .withColumn(
            "opens", ~(current_id - lag(current_id).over(block_window)).eqNullSafe(1)
        )
        .withColumn(
            "closes", ~(lead(current_id).over(block_window) - current_id).eqNullSafe(1)
        )
        .filter("opens or closes or extra_rows > 0")
        .drop("block")
    )


def _find_gaps(candidates: DataFrame) -> DataFrame:
    """Return the missing range, if any, between each run of consecutive IDs and the next."""
    boundaries = with_series_columns(
        candidates.filter("opens or closes").select("id", "opens"),
        by=[],
        order=["id"],
        columns=lambda window: {"previous": lag("id").over(window)},
        back=1,
    )
    return boundaries.filter("opens and previous + 1 < id").select(
        (col("previous") + 1).alias("first_id"),
        (col("id") - 1).alias("last_id"),
        lit(0).cast("long").alias("extra_rows"),
    )


def _find_duplicate_runs(candidates: DataFrame) -> DataFrame:
    """Group consecutive duplicated IDs into runs, within which ID minus row number is constant."""
    duplicates = candidates.filter("extra_rows > 0").select("id", "extra_rows")
    return (
        with_row_numbers(duplicates, ["id"], "place", start=0)
        .groupBy((col("id") - col("place")).alias("run"))
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.sum("extra_rows").alias("extra_rows"),
        )
        .drop("run")
    )
