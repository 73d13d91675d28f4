"""Aggregation by dimension labels, and content digests for change detection."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64


def aggregate_by_labels(
    df: DataFrame,
    dimension: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    output_col: str,
    agg_func: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Aggregate ``measure`` by ``group_cols``, which may come from ``df`` or the dimension.

    The dimension's first column is the join key. Rows are pre-aggregated by key, then joined and
    re-aggregated by label. The raw rows are therefore never shuffled for the join, regardless of
    dimension size or key skew, and are grouped on numeric keys rather than strings.
    """
    join_key = dimension.columns[0]
    fact_cols = [column for column in group_cols if column not in dimension.columns]
    key_totals = df.groupBy(join_key, *fact_cols).agg(
        agg_func(measure).alias(output_col)
    )
    return (
        key_totals.join(dimension, join_key)
        .groupBy(*group_cols)
        .agg(agg_func(output_col).alias(output_col))
    )


def compute_content_digest(df: DataFrame) -> list[int]:
    """Return the row count and sum of row hashes, both independent of order and partitioning."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(28,0)")
    return [int(total or 0) for total in df.agg(count("*"), F.sum(row_hash)).first()]
