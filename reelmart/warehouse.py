"""Warehouse table access and the star join used by most jobs."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cache, cached_property, reduce
from operator import or_
from os import PathLike

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from reelmart.functions.dates import is_weekend, month_start, week_start
from reelmart.operators.joins import HotKeyCache, star_join
from reelmart.operators.sizing import estimate_size_bytes, choose_task_count
from reelmart.operators.widening import denormalize
from reelmart.schema import (
    FACT_TABLE,
    SOURCE_SCHEMAS,
    STAR_TABLES,
    YEAR_PARTITION_COLUMN,
)
from reelmart.sources.parquet import read_table

YearRange = tuple[int, int]
Attributes = Sequence[str | Column]

# Date attributes derived from ``full_date`` that can also be requested by name.
_DATE_ATTRIBUTES = {
    "sale_year": F.year,
    "month_start": month_start,
    "week_start_date": week_start,
    "is_weekend": is_weekend,
}

# Below this size, a full fact table scan is faster than computing data-skipping predicates.
_SKIPPING_PAYS_FROM_BYTES = 128 * 2**20


class Warehouse:
    """A collection of named tables, opened lazily so a job only requires those it reads."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> "Warehouse":
        """Create a warehouse from a mapping of table names to DataFrames."""
        return cls(dict(tables).__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def __contains__(self, name: str) -> bool:
        try:
            self[name]
        except KeyError:
            return False
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return True

    def replace(self, **tables: DataFrame) -> "Warehouse":
        """Return a copy with the given tables replaced, e.g. to use a streaming fact table."""
        return Warehouse(lambda name: tables[name] if name in tables else self[name])

    def create_views(self) -> None:
        """Register the seven star schema tables as temporary views under their table names."""
        for name in STAR_TABLES:
            self[name].createOrReplaceTempView(name)

    @property
    def facts(self) -> DataFrame:
        """The fact table without its year partition column."""
        return self[FACT_TABLE].drop(YEAR_PARTITION_COLUMN)

    @cached_property
    def fact_tasks(self) -> int:
        """The number of tasks needed to shuffle up to as many rows as the fact table has."""
        return choose_task_count(self.facts.sparkSession, self.facts.count())

    def sales(
        self,
        *,
        where: Column | None = None,
        years: YearRange | None = None,
        optional: Collection[str] = (),
        wide: bool = False,
        bounded: bool = False,
        **attributes: Attributes,
    ) -> DataFrame:
        """Join the fact table to the named dimensions, adding the requested attributes of each.

        ``sales(date=["sale_year"], cinema=["city"], movie=[])`` adds two columns and drops rows
        whose date, cinema or movie key is null or unmatched. An attribute may be an expression,
        which is evaluated per dimension row instead of per sale.

        ``where`` filters on fact columns, ``years`` filters to an inclusive range of calendar
        years, and dimensions listed in ``optional`` are left-joined. Set ``wide`` when keeping
        most fact columns: it trades extra fact table scans for a smaller shuffle. With ``wide``
        or ``bounded``, rows are counted in order to limit the number of rows per join task.
        """
        fact_df = self.facts if years is None else self._facts_near(years)
        if where is not None:
            fact_df = fact_df.filter(where)
        if years is not None:
            attributes = {"date": [], **attributes}
        dimensions = {
            f"{name}_key": self._dimension(name, columns, years)
            for name, columns in attributes.items()
        }
        optional_keys = [f"{name}_key" for name in optional]
        if wide:
            return denormalize(fact_df, dimensions, optional_keys)
        return star_join(
            fact_df, dimensions, optional_keys, self._hot_keys, bounded=bounded
        )

    @cached_property
    def _hot_keys(self) -> HotKeyCache:
        return HotKeyCache(self[FACT_TABLE])

    def _dimension(
        self, name: str, columns: Attributes, years: YearRange | None
    ) -> DataFrame:
        dim_df = self[f"{name}_dt"]
        if name == "date":
            columns = [_resolve_date_attribute(attribute) for attribute in columns]
            if years is not None:
                dim_df = dim_df.filter(F.year("full_date").between(*years))
        return dim_df.select(f"{name}_key", *columns)

    def _facts_near(self, years: YearRange) -> DataFrame:
        """Return a superset of the facts in ``years``, pruned as far as the storage layout allows.

        Spark cannot push a date dimension filter down to the fact table. Year partitions are
        pruned directly, except for the null partition, whose dates may have been added to the
        dimension since the load. Without year partitions, each year's date key range is pushed
        down for Parquet min/max data skipping. This is correct for any key order and effective
        when the facts are stored in arrival order.
        """
        fact_df = self[FACT_TABLE]
        year = F.col(YEAR_PARTITION_COLUMN)
        if YEAR_PARTITION_COLUMN in fact_df.columns:
            return fact_df.filter(year.between(*years) | year.isNull()).drop(
                YEAR_PARTITION_COLUMN
            )
        if (
            fact_df.isStreaming
            or estimate_size_bytes(fact_df) < _SKIPPING_PAYS_FROM_BYTES
        ):
            return fact_df
        date_df = self._dimension("date", ["sale_year"], years)
        key_ranges = (
            date_df.groupBy("sale_year")
            .agg(F.min("date_key"), F.max("date_key"))
            .collect()
        )
        predicates = (
            F.col("date_key").between(low, high) for _, low, high in key_ranges
        )
        return fact_df.filter(reduce(or_, predicates, lit(False)))


def _resolve_date_attribute(attribute: str | Column) -> str | Column:
    if isinstance(attribute, str) and attribute in _DATE_ATTRIBUTES:
        return _DATE_ATTRIBUTES[attribute](F.col("full_date")).alias(attribute)
    return attribute


Source = str | PathLike | Warehouse


def open_warehouse(
    spark: SparkSession,
    source: Source,
    schemas: Mapping[str, StructType] = SOURCE_SCHEMAS,
) -> Warehouse:
    """Open a warehouse directory as written by load and maintenance jobs.

    If ``source`` is already a ``Warehouse``, it is returned unchanged.
    """
    if isinstance(source, Warehouse):
        return source

    def open_table(name: str) -> DataFrame:
        df = read_table(spark, str(source), name, schemas[name])
        # Partition discovery can move columns to the end of the schema or add new ones.
        columns = [
            col
            for col in (*schemas[name].names, YEAR_PARTITION_COLUMN)
            if col in df.columns
        ]
        return df if df.columns == columns else df.select(*columns)

    return Warehouse(open_table)
