"""A star join for denormalizing full fact rows, where shuffles dominate the cost.

When a dimension is too large to broadcast, a subset of it still fits, and its hot keys account for
a disproportionate share of the facts. Those rows are broadcast, and only the facts for other keys
are shuffled. Hot keys are picked by sampling, which affects the plan but never the result.
"""

from collections.abc import Collection, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from reelmart.operators.joins import semi_join, anti_join, star_join
from reelmart.operators.sizing import (
    estimate_size_bytes,
    is_broadcastable,
    get_broadcastable_fraction,
)
from reelmart.operators.unions import union_all
from reelmart.sources.scratch import materialize

_SAMPLE_FRACTION = 0.1
# Each split dimension doubles the number of fact table scans.
_MAX_SPLIT_DIMENSIONS = 2
# Target this fraction of the broadcast threshold, to leave headroom for size estimation errors.
_FILL = 0.9


def denormalize(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    optional_keys: Collection[str] = (),
) -> DataFrame:
    """Return the same rows as :func:`star_join`, broadcasting the hot rows of large dimensions.

    ``facts`` is scanned several times, so it should be materialized.
    """
    large_dim_keys = [
        key for key, dimension in dimensions.items() if not is_broadcastable(dimension)
    ]
    large_dim_keys.sort(key=lambda key: estimate_size_bytes(dimensions[key]))
    splits = [(facts, dimensions)]
    for key in large_dim_keys[:_MAX_SPLIT_DIMENSIONS]:
        hot_rows = _select_hot_dimension_rows(dimensions[key], key, facts)
        if hot_rows is not None:
            hot_keys = hot_rows.select(key)
            hot_splits = [
                (semi_join(df, hot_keys), {**dims, key: hot_rows})
                for df, dims in splits
            ]
            splits = hot_splits + [
                (anti_join(df, hot_keys), dims) for df, dims in splits
            ]
    return union_all(
        star_join(df, dims, optional_keys, bounded=True) for df, dims in splits
    )


def _select_hot_dimension_rows(
    dimension: DataFrame, key: str, facts: DataFrame
) -> DataFrame | None:
    """Return as many of the most referenced dimension rows as fit in a broadcast, or None."""
    if not (fraction := get_broadcastable_fraction(dimension)):
        return None
    key_counts = materialize(
        facts.select(key).sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    # Safe to collect: one row per distinct frequency, and n facts yield fewer than sqrt(2n) of them.
    histogram = sorted(
        key_counts.groupBy("count").agg(count("*")).collect(), reverse=True
    )
    cumulative_keys = dict(
        zip((row[0] for row in histogram), accumulate(row[1] for row in histogram))
    )
    max_keys = dimension.count() * fraction * _FILL
    while cutoffs := [
        frequency
        for frequency, num_keys in cumulative_keys.items()
        if num_keys <= max_keys
    ]:
        min_frequency = min(cutoffs)
        hot_rows = materialize(
            semi_join(
                dimension, key_counts.filter(col("count") >= min_frequency).select(key)
            )
        )
        if is_broadcastable(hot_rows):
            return hot_rows
        max_keys = (
            cumulative_keys[min_frequency]
            * get_broadcastable_fraction(hot_rows)
            * _FILL
        )
    return None
