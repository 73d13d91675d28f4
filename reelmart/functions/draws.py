"""Deterministic per-row random values.

``rand(seed)`` depends on partitioning and on row order in a retried task. These expressions hash
the row ID instead, so each row gets the same values across partitionings, retries and runs.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    cos,
    date_add,
    datediff,
    element_at,
    exp,
    floor,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

# Hash bits used per sample: the most a double can represent exactly after adding the 0.5 offset.
_RANDOM_BITS = 52


@dataclass(frozen=True)
class RowRandomGenerator:
    """Random value generator keyed by ``row_id``. Each stream name gives independent values."""

    row_id: Column
    seed: int
    scope: str

    def uniform(self, name: str) -> Column:
        """Sample a double uniformly from the open interval (0, 1)."""
        stream_seed = xxhash64(lit(f"{self.seed}/{self.scope}/{name}"))
        bits = shiftrightunsigned(xxhash64(stream_seed, self.row_id), 64 - _RANDOM_BITS)
        return (bits + 0.5) * 2.0**-_RANDOM_BITS

    def chance(self, name: str, probability: float) -> Column:
        """Return true with the given probability. True rows stay true at any higher probability."""
        return self.uniform(name) < probability

    def real(self, name: str, low: float, high: float) -> Column:
        """Sample a double uniformly between ``low`` and ``high``."""
        return self.uniform(name) * (high - low) + low

    def integer(self, name: str, low: int | Column, high: int | Column) -> Column:
        """Sample an integer from ``low`` to ``high``, inclusive."""
        return floor(self.uniform(name) * (high - low + 1)) + low

    def day(self, name: str, start: date | Column, end: date | Column) -> Column:
        """Sample a date from ``start`` to ``end``, inclusive."""
        start, end = lit(start), lit(end)
        return date_add(start, self.integer(name, 0, datediff(end, start)).cast("int"))

    def birth_date(self, name: str, as_of: date, min_age: int, max_age: int) -> Column:
        """Sample a birth date for an age of ``min_age`` to ``max_age``, inclusive, on ``as_of``."""
        cutoff_date = add_months(lit(as_of), -12 * (max_age + 1))
        return self.day(
            name, date_add(cutoff_date, 1), add_months(lit(as_of), -12 * min_age)
        )

    def choice(self, name: str, values: Sequence) -> Column:
        """Sample one of ``values``. The same name selects the same index in equal-length lists."""
        return element_at(
            lit(list(values)), self.integer(name, 1, len(values)).cast("int")
        )

    def weighted_choice(self, name: str, weights: Mapping[object, float]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight."""
        sample = self.uniform(name) * sum(weights.values())
        *bounds, (last, _) = zip(weights, accumulate(weights.values()))
        return coalesce(
            *(when(sample < bound, value) for value, bound in bounds), lit(last)
        )

    def lognormal(self, name: str, log_mean: float, log_stddev: float) -> Column:
        """Sample from a log-normal distribution using the Box-Muller transform."""
        radius = sqrt(log(self.uniform(f"{name}/radius")) * -2)
        normal = radius * cos(self.uniform(f"{name}/angle") * math.tau)
        return exp(normal * log_stddev + log_mean)
