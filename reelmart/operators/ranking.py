"""Ranking in descending order with nulls first, as SQL databases commonly sort them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    dense_rank,
    desc_nulls_first,
    floor,
    lit,
    log1p,
    signum,
    spark_partition_id,
)

from reelmart.operators.joins import lookup_join
from reelmart.operators.ordering import with_running_totals
from reelmart.sources.scratch import materialize

# Each log-scale band is about 0.4% wide, so 20-digit values need fewer than 25,000 bands.
_BANDS_PER_LOG_UNIT = 256


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    rank_col: str,
    *,
    dense: bool = False,
    large_groups: bool = False,
) -> DataFrame:
    """Add each row's rank within its group. Ties rank as 1, 1, 3, or as 1, 1, 2 with ``dense``.

    Set ``large_groups`` unless every group is known to fit in a single task.
    """
    if large_groups:
        selected_rank = col("dense_rank" if dense else "rank").alias(rank_col)
        return with_ranks_and_cumulative(df, group_cols, measure).select(
            *df.columns, selected_rank
        )
    rank_window = Window.partitionBy(*group_cols).orderBy(desc_nulls_first(measure))
    rank = dense_rank() if dense else F.rank()
    return df.withColumn(rank_col, rank.over(rank_window).cast("long"))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    n: int,
    rank_col: str,
    *,
    large_groups: bool = False,
) -> DataFrame:
    """Return the dense-ranked rows with each group's top ``n`` distinct values, including ties.

    Spark prunes each partition to its local top ``n`` before the shuffle, provided ``n`` is within
    the window group limit threshold. That leaves few rows unless there are many ties. With
    ``large_groups``, or above the threshold, the remaining rows are ranked with a skew-safe plan.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n <= threshold and not large_groups:
        return _filter_by_dense_rank(df, group_cols, measure, n, rank_col)
    with_partition_id = df.withColumn("_part", spark_partition_id())
    candidates = _filter_by_dense_rank(
        with_partition_id, [*group_cols, "_part"], measure, n, rank_col
    ).select(*df.columns)
    ranked = rank_within(
        candidates, group_cols, measure, rank_col, dense=True, large_groups=True
    )
    return ranked.filter(col(rank_col) <= n)


def top_k(df: DataFrame, measure: str, k: int, tie_break: str) -> DataFrame:
    """Return the overall top ``k`` rows by ``measure``, breaking ties by lowest ``tie_break``."""
    return df.orderBy(desc_nulls_first(measure), tie_break).limit(k)


def with_ranks_and_cumulative(
    df: DataFrame, group_cols: Sequence[str], measure: str
) -> DataFrame:
    """Add ``rank``, ``dense_rank`` and ``cumulative`` within groups of any size.

    ``cumulative`` sums the measure over all rows ranked at least as high. Rows are aggregated per
    distinct value, running totals are computed in narrow magnitude bands, and the results are
    joined back. This avoids skew from both very large groups and heavily tied values.
    """
    df = materialize(df)
    value_totals = df.groupBy(*group_cols, measure).agg(
        count("*").alias("_ties"), F.sum(measure).alias("_amount")
    )
    value_ranks = with_running_totals(
        value_totals,
        group_cols,
        order=desc_nulls_first(measure),
        block=-_magnitude_band(col(measure)),
        amounts={
            "rank": col("_ties"),
            "dense_rank": lit(1),
            "cumulative": col("_amount"),
        },
    ).withColumn("rank", col("rank") - col("_ties") + 1)
    return lookup_join(
        df,
        value_ranks.drop("_ties", "_amount"),
        [*group_cols, measure],
        nulls_match=True,
    )


def sort_for_report(df: DataFrame, *columns: str) -> DataFrame:
    """Sort ascending, with null labels last."""
    return df.orderBy(*map(asc_nulls_last, columns))


def _filter_by_dense_rank(
    df: DataFrame, group_cols: Sequence[str], measure: str, n: int, rank_col: str
) -> DataFrame:
    rank_window = Window.partitionBy(*group_cols).orderBy(desc_nulls_first(measure))
    # Cast after filtering: Spark only pushes down the window group limit for an uncast rank.
    return (
        df.withColumn(rank_col, dense_rank().over(rank_window))
        .filter(col(rank_col) <= n)
        .withColumn(rank_col, col(rank_col).cast("long"))
    )


def _magnitude_band(value: Column) -> Column:
    value = value.cast("double")
    return floor(signum(value) * log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
