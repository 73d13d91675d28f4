"""High-cardinality aggregations with bounded task sizes.

With nearly as many groups as rows, map-side aggregation saves nothing and needs a hash table as
large as the task's input. Rows are instead shuffled unaggregated, into as many tasks as they need.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from reelmart.operators.joins import has_hot_key


def summarize_by_key(
    df: DataFrame,
    keys: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
    tasks: int,
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Compute ``summarize(df)``, whose groupings and window partitions must all include ``keys``.

    All of its steps reuse one shuffle. Only hot keys, detected by sampling, are aggregated
    map-side, so that none overloads a task. If ``df`` is expensive to recompute, pass a cheaper
    DataFrame with a similar key distribution as ``like`` to sample instead.
    """
    is_hot = has_hot_key(df if like is None else like, keys, tasks)
    if is_hot is None:
        return summarize(df.repartition(tasks, *keys))
    non_hot_df = summarize(df.filter(~is_hot).repartition(tasks, *keys))
    return non_hot_df.unionByName(summarize(df.filter(is_hot)))
