"""Many-to-one joins that handle skewed join keys.

Small lookup tables are broadcast to avoid a shuffle. Large ones need a shuffle join, where hot
keys are detected by sampling and salted across many buckets, with the matching lookup row
replicated to each bucket. Sampling affects only partition balance, never the result.
"""

import threading
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from reelmart.operators.frequent import find_frequent_values
from reelmart.operators.sizing import (
    is_broadcastable,
    has_small_inputs,
    choose_task_count,
    choose_partition_count,
)
from reelmart.schema import unique_column_name
from reelmart.session import shuffle_partitions

_SAMPLE_FRACTION = 0.02
_SALT_BUCKETS_PER_PARTITION = 4
_MAX_SALT_BUCKETS = 4096


class HotKeyCache:
    """Cache of a table's hot keys, detected once per key column and reused across joins."""

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._found: dict[str, _Lanes] = {}
        self._searching = threading.Lock()

    def lanes(self, keys: Sequence[str]) -> list["_Lanes"]:
        """Return the salting plan for each key column, computing uncached plans in one pass."""
        with self._searching:
            uncached = [key for key in keys if key not in self._found]
            self._found.update(
                zip(uncached, _plan_salting(self._rows, [[key] for key in uncached]))
            )
        return [self._found[key] for key in keys]


def star_join(
    facts_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    optional: Collection[str] = (),
    hot_keys: HotKeyCache | None = None,
    *,
    bounded: bool = False,
) -> DataFrame:
    """Join facts to ``dimensions``, a mapping from unique key column to dimension table.

    Unmatched facts are dropped unless the key is listed in ``optional``. Small dimensions that
    may filter the facts are joined before any shuffle, and those that would widen them after.
    ``hot_keys`` may come from a table that the facts were derived from. With ``bounded``, the
    number of shuffle tasks is chosen from actual row counts.
    """
    join_types = {key: "left" if key in optional else "inner" for key in dimensions}
    broadcast_keys = [
        key for key, dim_df in dimensions.items() if is_broadcastable(dim_df)
    ]
    shuffle_keys = [key for key in dimensions if key not in broadcast_keys]
    deferred_keys = [
        key
        for key in broadcast_keys
        if key in optional or _has_string_columns(dimensions[key])
    ]

    def broadcast_join(rows: DataFrame, key: str) -> DataFrame:
        return rows.join(broadcast(dimensions[key]), key, join_types[key])

    facts_df = reduce(
        broadcast_join,
        [key for key in broadcast_keys if key not in deferred_keys],
        facts_df,
    )
    if bounded and shuffle_keys:
        max_rows = max(
            df.count() for df in (facts_df, *(dimensions[key] for key in shuffle_keys))
        )
        tasks = choose_task_count(facts_df.sparkSession, max_rows)
        salt_plans = _plan_salting(facts_df, [[key] for key in shuffle_keys], tasks)
    else:
        tasks = 0
        salt_plans = (hot_keys or HotKeyCache(facts_df)).lanes(shuffle_keys)
    for key, salt_plan in zip(shuffle_keys, salt_plans):
        # Hash only the key columns for the salt, so the scan can still prune unused columns.
        salted_df = salt_plan.place(salt_plan.deal(facts_df, dimensions), tasks)
        replicated_df = salt_plan.place(salt_plan.copy(dimensions[key]), tasks)
        facts_df = salted_df.join(replicated_df, salt_plan.keys, join_types[key]).drop(
            salt_plan.name
        )
    return reduce(broadcast_join, deferred_keys, facts_df)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    tasks: int = 0,
) -> DataFrame:
    """Join ``rows`` to a lookup table that has one row, or only a few, per join key.

    If ``rows`` is large it is sampled first, so it should be cheap to read twice. ``tasks`` sets
    the task count of a shuffle join, unless ``nulls_match`` makes the join null-safe.
    """
    join = join_on_labels if nulls_match else type(rows).join
    if is_broadcastable(lookup_df):
        return join(rows, broadcast(lookup_df), list(keys), how)
    (salt_plan,) = _plan_salting(rows, [keys], tasks)
    salted_df = salt_plan.place(salt_plan.deal(rows, rows.columns), tasks)
    return join(
        salted_df,
        salt_plan.place(salt_plan.copy(lookup_df), tasks),
        salt_plan.keys,
        how,
    ).drop(salt_plan.name)


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins ``rows`` to successive lookup tables, for iterative algorithms.

    The rows are shuffled once and cached. Results must be materialized before the context exits.
    """
    (salt_plan,) = _plan_salting(rows, [[key]])
    salted_df = salt_plan.deal(rows, rows.columns).repartition(
        choose_partition_count(rows), *salt_plan.keys
    )

    def join(lookup_df: DataFrame) -> DataFrame:
        return salted_df.join(
            salt_plan.copy(lookup_df).hint("shuffle_hash"), salt_plan.keys
        ).drop(salt_plan.name)

    salted_df.persist()
    try:
        yield join
    finally:
        salted_df.unpersist()


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all of its columns.

    If ``keys`` is small, it is broadcast to avoid shuffling ``rows``.
    """
    return rows.join(_broadcast_or_distinct(keys), keys.columns, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, the complement of :func:`semi_join`."""
    return rows.join(_broadcast_or_distinct(keys), keys.columns, "left_anti")


def has_hot_key(rows: DataFrame, keys: Sequence[str], tasks: int = 0) -> Column | None:
    """Return a predicate matching the hot keys found by sampling, or None if there are none."""
    return _plan_salting(rows, [keys], tasks)[0].is_hot


def join_on_labels(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class _Lanes:
    """Salting plan for one join. If there are no hot keys, neither side is salted."""

    name: str
    keys: list[str]
    is_hot: Column | None = None
    count: int = 1

    def deal(self, rows: DataFrame, hash_columns: Collection[str]) -> DataFrame:
        """Assign each hot-key row a salt that is stable across task retries.

        The salt hashes ``hash_columns`` and the partition ID, which spreads out duplicate rows.
        """
        if self.is_hot is None:
            return rows
        salt = pmod(F.hash(spark_partition_id(), *hash_columns), self.count)
        return rows.withColumn(self.name, when(self.is_hot, salt).otherwise(0))

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate hot-key rows to every salt bucket."""
        if self.is_hot is None:
            return lookup_df
        max_salt = when(self.is_hot, self.count - 1).otherwise(0)
        return lookup_df.withColumn(self.name, explode(sequence(lit(0), max_salt)))

    def place(self, df: DataFrame, tasks: int) -> DataFrame:
        """Repartition one side of the join into ``tasks`` partitions; 0 lets Spark decide."""
        return df.repartition(tasks, *self.keys) if tasks else df


def _broadcast_or_distinct(keys: DataFrame) -> DataFrame:
    return broadcast(keys) if is_broadcastable(keys) else keys.distinct()


def _has_string_columns(df: DataFrame) -> bool:
    return any(dtype == "string" for _, dtype in df.dtypes)


def _plan_salting(
    rows: DataFrame, key_sets: Sequence[Sequence[str]], tasks: int = 0
) -> list[_Lanes]:
    """Build a salting plan for each set of join keys, detecting all hot keys in one pass.

    A key is hot if it exceeds one salt bucket's share of the rows, so at most about one key per
    bucket can qualify. Keys are compared by hash, so composite and null keys need no special case.
    """
    if not key_sets:
        return []
    salt_column = unique_column_name(rows, "_lane")
    unsalted_plans = [_Lanes(salt_column, list(keys)) for keys in key_sets]
    if rows.isStreaming or has_small_inputs(rows):
        return unsalted_plans
    num_partitions = max(tasks, shuffle_partitions(rows.sparkSession))
    num_buckets = min(_SALT_BUCKETS_PER_PARTITION * num_partitions, _MAX_SALT_BUCKETS)
    key_hashes = [
        xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
        for keys in key_sets
    ]
    hashes_df = rows.select(
        *(key_hash.alias(str(i)) for i, key_hash in enumerate(key_hashes))
    )
    hot_hashes = defaultdict(list)
    for row in find_frequent_values(
        hashes_df.sample(_SAMPLE_FRACTION, seed=0), 1 / num_buckets
    ).collect():
        hot_hashes[int(row["column"])].append(row["value"])
    return [
        (
            _Lanes(
                salt_column,
                [*keys, salt_column],
                key_hashes[i].isin(hot_hashes[i]),
                num_buckets,
            )
            if hot_hashes[i]
            else unsalted_plans[i]
        )
        for i, keys in enumerate(key_sets)
    ]
