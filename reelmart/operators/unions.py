"""Helpers for unioning multiple DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_labels(
    dfs_by_label: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Union the DataFrames, adding each one's label as the first column."""
    return union_all(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
