"""Publishing the eight standard reports in one job."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reelmart.functions.money import sales_sum, sum_or_zero
from reelmart.operators.unions import union_with_labels
from reelmart.plans import reports
from reelmart.session import run_concurrently
from reelmart.sources.parquet import write_table
from reelmart.sources.scratch import materialize, resolve_output_dir
from reelmart.warehouse import Source, Warehouse, open_warehouse

# Each report with the place of its measure among its columns; the name may depend on a parameter.
_MEASURE_COUNTS = {
    reports.cinema_sales_rank: 2,
    reports.director_movie_rank: 2,
    reports.city_browser_rank: 2,
    reports.top_movies_by_gender: 2,
    reports.top_cinemas_by_city: 2,
    reports.weekly_sales_moving_avg: 3,
    reports.top_moving_avg_weeks: 2,
    reports.city_peak_moving_avg: 1,
}

# The reports that need only each cinema's sales and tickets per day.
_DAILY_TOTALS_REPORTS = (
    reports.cinema_sales_rank,
    reports.top_cinemas_by_city,
    reports.weekly_sales_moving_avg,
    reports.top_moving_avg_weeks,
    reports.city_peak_moving_avg,
)


def run_report_suite(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    parameters: Mapping[str, Mapping] | None = None,
) -> DataFrame:
    """Publish the eight standard reports as tables, in place of those of an earlier run.

    ``parameters`` overrides defaults per report, as in ``{"top_cinemas_by_city": {"n": 3}}``. Five
    of the reports share one scan of the fact. Returns each stored table's rows and measure total.
    """
    parameters = parameters or {}
    unknown = set(parameters) - {report.__name__ for report in _MEASURE_COUNTS}
    if unknown:
        raise ValueError(f"there is no report named {', '.join(sorted(unknown))}")
    settings = {
        report: {**(report.__kwdefaults__ or {}), **parameters.get(report.__name__, {})}
        for report in _MEASURE_COUNTS
    }
    target = resolve_output_dir(spark, target)
    warehouse = open_warehouse(spark, source)
    daily = _with_daily_totals(
        warehouse, [settings[report] for report in _DAILY_TOTALS_REPORTS]
    )

    def publish(report) -> DataFrame:
        tables = daily if report in _DAILY_TOTALS_REPORTS else warehouse
        stored = write_table(
            report(spark, tables, **settings[report]), target, report.__name__
        )
        total = sum_or_zero(stored.columns[_MEASURE_COUNTS[report]]).cast("double")
        return stored.agg(count("*").alias("row_count"), total.alias("measure_total"))

    summaries = run_concurrently(spark, publish, _MEASURE_COUNTS)
    return union_with_labels(
        {report.__name__: row for report, row in summaries.items()}, "report"
    )


def _with_daily_totals(warehouse: Warehouse, settings: list[Mapping]) -> Warehouse:
    """The warehouse with one fact row per day and cinema, for the years that any report needs."""
    years = [year for each in settings for year in each.get("years") or [each["year"]]]
    totals = (
        warehouse.sales(years=(min(years), max(years)))
        .groupBy("date_key", "cinema_key")
        .agg(
            sales_sum().alias("total_price"),
            F.sum("tickets_sold").alias("tickets_sold"),
        )
    )
    return warehouse.replace(transaction_ft=materialize(totals))
