"""Frequent value (heavy hitter) detection in one pass and bounded memory."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# Merge sketches in two stages, so that no task receives one from every input partition.
_MERGE_FAN_IN = 256

# Spark's limit on the number of counters per sketch.
_MAX_TRACKED = 1_000_000


def find_frequent_values(df: DataFrame, min_share: float) -> DataFrame:
    """Find the values in each column of ``df`` that occur in at least ``min_share`` of all rows.

    Returns ``column``, ``value``, ``approx_rows`` and the exact ``total_rows``. The columns must
    share a type, and nulls are excluded. There are no false negatives, no value below 80% of the
    threshold is reported, and the count error is at most 10% of the threshold.

    Only Misra-Gries sketches are shuffled, unless the threshold is so low it needs exact counts.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    # The error of a sketch with t counters is less than 3 / t of the total row count.
    num_counters = math.ceil(30 / min_share)
    counts_df = (
        _compute_approx_counts(df, num_counters)
        if num_counters <= _MAX_TRACKED
        else _compute_exact_counts(df)
    )
    is_frequent = col("approx_rows") >= col("total_rows") * (0.9 * min_share)
    return counts_df.filter(col("value").isNotNull() & is_frequent)


def _compute_approx_counts(df: DataFrame, num_counters: int) -> DataFrame:
    sketch_size = lit(num_counters)
    partial_df = df.groupBy(spark_partition_id() % _MERGE_FAN_IN).agg(
        count("*").alias("_rows"),
        *(
            call_function("approx_top_k_accumulate", col(name), sketch_size).alias(name)
            for name in df.columns
        ),
    )
    merged_df = (
        partial_df.unpivot("_rows", df.columns, "column", "sketch")
        .groupBy("column")
        .agg(
            call_function("approx_top_k_combine", col("sketch"), sketch_size).alias(
                "sketch"
            ),
            F.sum("_rows").alias("total_rows"),
        )
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), sketch_size)
    return merged_df.select(
        "column", inline(top_k).alias("value", "approx_rows"), "total_rows"
    )


def _compute_exact_counts(df: DataFrame) -> DataFrame:
    return (
        df.unpivot([], df.columns, "column", "value")
        .groupBy("column", "value")
        .agg(count("*").alias("approx_rows"))
        .withColumn("total_rows", df.agg(count("*")).scalar())
    )
