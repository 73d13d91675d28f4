"""Labelled buckets for ages, hall capacities and hours of the day."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import when

Bands = Sequence[tuple[str, int | None]]

# (label, inclusive upper bound) pairs in ascending order. The last band is unbounded.
AGE_GROUPS: Bands = (
    ("0-20", 20),
    ("21-30", 30),
    ("31-40", 40),
    ("41-50", 50),
    ("51+", None),
)
HALL_SIZES: Bands = (("Small", 139), ("Mid", 239), ("Large", None))
DAY_PERIODS: Bands = (("Night", 5), ("Morning", 11), ("Afternoon", 17), ("Night", None))


def band(value: Column, bands: Bands) -> Column:
    """Return the label of the first band whose upper bound is at least ``value``."""
    label = when(value.isNull(), None)
    for name, upper_bound in bands[:-1]:
        label = label.when(value <= upper_bound, name)
    return label.otherwise(bands[-1][0])


def age_group(age: Column) -> Column:
    """Map an age in years to its age group. Negative ages map to the youngest group."""
    return band(age, AGE_GROUPS)


def hall_size(capacity: Column) -> Column:
    """Classify a seating capacity as Small, Mid or Large."""
    return band(capacity, HALL_SIZES)


def day_period(hour: Column) -> Column:
    """Classify an hour of the day as Morning, Afternoon or Night."""
    return band(hour, DAY_PERIODS)
