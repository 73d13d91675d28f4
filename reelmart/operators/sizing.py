"""Size estimates used to choose between simple plans and plans that distribute the work."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.session import shuffle_partitions

_MIN_BYTES_PER_TASK = 128 * 2**10
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 1_000_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from file sizes and runs no job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``.

    Such a table may be sent to every executor, and none of its groups can overload a task.
    Rows of unknown size are never small.
    """
    return not rows.isStreaming and estimate_size_bytes(
        rows
    ) <= _get_broadcast_threshold(rows)


def get_broadcastable_fraction(rows: DataFrame) -> float:
    """Return the fraction of rows that fits in a broadcast, or 0 if broadcasting is disabled."""
    return min(
        max(_get_broadcast_threshold(rows), 0) / max(estimate_size_bytes(rows), 1), 1.0
    )


def has_small_inputs(rows: DataFrame) -> bool:
    """Return whether the combined size of the plan's inputs is within the broadcast threshold.

    Spark estimates a join as the product of its sides, so input size better indicates whether skew
    handling is worth a job. It does not bound the output size, so do not use it to pick broadcasts.
    """
    return _estimate_input_bytes(rows) <= _get_broadcast_threshold(rows)


def has_large_inputs(rows: DataFrame) -> bool:
    """Return whether stored inputs exceed the broadcast threshold. Micro-batches are excluded."""
    relations = (
        leaf for leaf in _get_plan_leaves(rows) if leaf.nodeName() == "LogicalRelation"
    )
    return sum(
        int(relation.stats().sizeInBytes()) for relation in relations
    ) > _get_broadcast_threshold(rows)


def choose_partition_count(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, or fewer for small inputs."""
    return min(
        shuffle_partitions(rows.sparkSession),
        _estimate_input_bytes(rows) // _MIN_BYTES_PER_TASK + 1,
    )


def choose_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a shuffle task count that lets each task sort or aggregate its rows in memory.

    Spark sizes partitions by compressed bytes and never exceeds the session's partition count, so
    by default the number of rows per task grows with the table.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return max(parallelism, row_count // _MAX_ROWS_PER_TASK + 1)


def limit_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce by input size to avoid small files. Assumes the output is no larger than that."""
    num_partitions = choose_partition_count(rows)
    return (
        rows.coalesce(num_partitions)
        if num_partitions < shuffle_partitions(rows.sparkSession)
        else rows
    )


def get_input_files_signature(rows: DataFrame) -> tuple[int, int]:
    """Return the input file count and a hash of the paths, without copying them out of the JVM."""
    files = rows._jdf.inputFiles()
    return len(
        files
    ), rows.sparkSession._jvm.org.apache.commons.lang3.ArrayUtils.hashCode(files)


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def _estimate_input_bytes(rows: DataFrame) -> int:
    return sum(int(leaf.stats().sizeInBytes()) for leaf in _get_plan_leaves(rows))


def _get_plan_leaves(rows: DataFrame) -> list:
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]
