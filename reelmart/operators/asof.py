"""As-of (point-in-time) joins against versioned records, at daily granularity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct

from reelmart.operators.joins import lookup_join
from reelmart.operators.ordering import get_latest_per_key
from reelmart.sources.scratch import materialize


def as_of_day_join(
    df: DataFrame, versions_df: DataFrame, key: str, date_column: str, valid_from: str
) -> DataFrame:
    """Join each row to the latest version of its key in effect at the end of the row's date.

    Unmatched rows get nulls. Joining on the key alone would compare every row of a hot key with
    every version of it. Instead, both sides are deduplicated to one row per key and date, which
    bounds the rows per key, and versions are forward-filled across those dates. ``df`` is read
    more than once, so materialize it first if it is expensive to compute.
    """
    value_columns = [name for name in versions_df.columns if name != key]
    dated_versions_df = versions_df.withColumn(
        date_column, col(valid_from).cast("date")
    )
    daily_versions_df = materialize(
        get_latest_per_key(dated_versions_df, [key, date_column], [valid_from]).select(
            key, date_column, struct(*value_columns).alias("_version")
        )
    )
    lookup_keys_df = (
        df.select(key, date_column)
        .distinct()
        .join(daily_versions_df.select(key).distinct(), key, "left_semi")
    )
    # The default window frame includes all rows with the same date.
    effective_version = last("_version", ignorenulls=True).over(
        Window.partitionBy(key).orderBy(date_column)
    )
    filled_df = (
        daily_versions_df.unionByName(lookup_keys_df, allowMissingColumns=True)
        .withColumn("_in_force", effective_version)
        .filter("_version is null and _in_force is not null")
        .select(key, date_column, "_in_force.*")
    )
    return lookup_join(df, materialize(filled_df), [key, date_column], "left")
