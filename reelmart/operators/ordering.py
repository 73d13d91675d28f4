"""Ordered window operations for groups too large for one task.

Spark evaluates each window partition in a single task. These operators split a group into ordered
blocks, process the blocks in parallel and exchange only the data needed across block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from reelmart.operators.joins import has_hot_key, join_on_labels
from reelmart.sources.scratch import materialize

BLOCK_ROWS = 20_000


def with_row_numbers(
    rows: DataFrame, order: Sequence[str | Column], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers from ``start``. ``order`` must have no ties.

    Rows are range-partitioned and materialized once, which fixes their partition assignment. A
    row's number is then its position in its partition plus the sizes of all preceding partitions.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    # One row per shuffle partition, regardless of the input size.
    sizes_df = partitioned_df.groupBy("_range").agg(
        count("*").alias("size"), F.min("_serial").alias("first")
    )
    preceding_count = F.sum("size").over(Window.orderBy("_range")) - col("size")
    offsets_df = sizes_df.select(
        "_range", (preceding_count - col("first")).alias("_shift")
    )
    return (
        partitioned_df.join(broadcast(offsets_df), "_range")
        .withColumn(name, col("_serial") + col("_shift") + start)
        .drop("_range", "_serial", "_shift")
    )


def with_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Column,
    block: Column,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a running total of each amount per group, including the current row.

    ``order`` must have no ties within a group, and ``block`` must be non-decreasing in that order,
    with nulls first. Each window partition holds one block of a group, or one row per block.
    """
    rows = rows.withColumns({"_block": block, **amounts})
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        rows.groupBy(*by, "_block")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            *by,
            "_block",
            *(_sum_over(name, preceding_window).alias(f"_{name}") for name in amounts),
        )
    )
    running_window = (
        Window.partitionBy(*by, "_block")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals_df = rows.withColumns(
        {name: _sum_over(name, running_window) for name in amounts}
    )
    return (
        join_on_labels(local_totals_df, offsets_df, [*by, "_block"])
        .withColumns({name: col(name) + col(f"_{name}") for name in amounts})
        .drop("_block", *(f"_{name}" for name in amounts))
    )


def with_series_columns(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    columns: Callable[[WindowSpec], Mapping[str, Column]] | None = None,
    *,
    back: int = 0,
    ahead: int = 0,
    number: str | None = None,
    like: DataFrame | None = None,
    block_rows: int = BLOCK_ROWS,
    tasks: int = 0,
) -> DataFrame:
    """Add window columns that read at most ``back`` preceding and ``ahead`` following rows.

    ``columns`` receives the ordered window and returns the new columns by name. ``number`` names
    an extra column of 1-based row numbers per group. ``order`` must have no ties within a group.

    Hot groups, detected by sampling, are split into blocks of ``block_rows``; the rest use a plain
    window, with the same result. If ``rows`` is expensive to recompute, pass a cheaper DataFrame
    with a similar key distribution as ``like`` to sample instead. ``tasks`` is the number of
    tasks for the non-hot groups; 0 lets Spark decide.
    """
    if not by:
        return _apply_window_in_blocks(
            rows, by, order, columns, back, ahead, number, block_rows
        )
    window = Window.partitionBy(*by).orderBy(*order)
    new_columns = {number: row_number().over(window).cast("long")} if number else {}
    new_columns |= columns(window) if columns else {}
    is_hot = has_hot_key(rows if like is None else like, by, tasks)
    non_hot_df = rows if is_hot is None else rows.filter(~is_hot)
    non_hot_df = (
        non_hot_df.repartition(tasks, *by) if tasks else non_hot_df
    ).withColumns(new_columns)
    if is_hot is None:
        return non_hot_df
    hot_df = _apply_window_in_blocks(
        rows.filter(is_hot), by, order, columns, back, ahead, number, block_rows
    )
    return non_hot_df.unionByName(hot_df)


def _apply_window_in_blocks(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    columns: Callable[[WindowSpec], Mapping[str, Column]] | None,
    back: int,
    ahead: int,
    number: str | None,
    block_rows: int,
) -> DataFrame:
    """Apply the window per block, replicating boundary rows so no task needs a whole group."""
    indexed_df = with_row_numbers(rows, [*by, *order], "_place", start=0)
    row_index = col("_place")
    target_blocks = sequence(
        _block(row_index - ahead, block_rows), _block(row_index + back, block_rows)
    )
    blocks_df = indexed_df.withColumn("_block", explode(target_blocks))
    window = Window.partitionBy("_block", *by).orderBy("_place")
    new_columns = dict(columns(window)) if columns else {}
    if number:
        # The window reuses the partitioning of this join.
        spanning_df = _find_groups_spanning_blocks(indexed_df, by, block_rows).hint(
            "shuffle_hash"
        )
        blocks_df = blocks_df.join(spanning_df, "_block", "left")
        spanning_group_start = when(row_index <= col("_end"), col("_start"))
        group_start = spanning_group_start.otherwise(first(row_index).over(window))
        new_columns = {number: row_index - group_start + 1, **new_columns}
    deduplicated_df = blocks_df.withColumns(new_columns).filter(
        col("_block") == _block(row_index, block_rows)
    )
    return deduplicated_df.select(*rows.columns, *new_columns)


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting by ``order_by`` descending with nulls last.

    Spark keeps one candidate per key and input partition before the shuffle, so hot keys cost no
    more than any other.
    """
    recency_window = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order_by))
    ranked_df = rows.withColumn("_age", row_number().over(recency_window))
    return ranked_df.filter(col("_age") == 1).drop("_age")


def _sum_over(name: str, window: WindowSpec) -> Column:
    return coalesce(F.sum(name).over(window), lit(0))


def _block(place: Column, block_rows: int) -> Column:
    return call_function("div", place, lit(block_rows))


def _find_groups_spanning_blocks(
    indexed_df: DataFrame, by: Sequence[str], block_rows: int
) -> DataFrame:
    """For each block that starts mid-group, return that group's first and last row index."""
    first_block = _block(col("_start"), block_rows)
    last_block = _block(col("_end"), block_rows)
    return (
        indexed_df.groupBy(*by)
        .agg(F.min("_place").alias("_start"), F.max("_place").alias("_end"))
        .filter(last_block > first_block)
        .select(
            explode(sequence(first_block + 1, last_block)).alias("_block"),
            "_start",
            "_end",
        )
    )
