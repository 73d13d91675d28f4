"""Tests that approximate aggregations stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from reelmart import open_warehouse
from reelmart.plans import estimates
from tests.support import day_key, query_duckdb, collect_rows, write_warehouse

SALES_JOIN_SQL = (
    "transaction_ft join date_dt using (date_key) join cinema_dt using (cinema_key)"
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact, max_relative_error):
    """Assert that at least 95% of estimates are within 5% and none exceeds the maximum error.

    The last value of each row is the count; the preceding values form the key.
    """
    exact_counts = {row[:-1]: row[-1] for row in exact}
    assert len(estimated) == len(exact_counts)
    errors = [
        abs(row[-1] - exact_counts[row[:-1]]) / exact_counts[row[:-1]]
        for row in estimated
    ]
    assert sum(error > 0.05 for error in errors) <= 0.05 * len(errors)
    assert all(error <= max_relative_error for error in errors)


def test_city_audience(spark, folder):
    exact_sql = f"""
        select ['city_year', 'city', 'year', 'all'][grouping(city, year(full_date)) + 1],
               city, year(full_date), count(*), count(distinct customer_key)
        from {SALES_JOIN_SQL} where customer_key is not null
        group by cube (city, year(full_date)) having count(*) > 0
    """
    estimated = collect_rows(estimates.approx_city_audience(spark, folder))
    assert_close_counts(estimated, query_duckdb(folder, exact_sql), 0.10)


def test_rolling_audience(spark, folder):
    exact_sql = f"""
        select distinct cinema_key, date_trunc('week', full_date)::date as monday,
               count(*) over span, count(distinct customer_key) over span
        from {SALES_JOIN_SQL} where customer_key is not null
        window span as (partition by cinema_key order by monday range interval 49 day preceding)
    """
    estimated = collect_rows(estimates.approx_rolling_audience(spark, folder))
    assert_close_counts(estimated, query_duckdb(folder, exact_sql), 0.15)


def test_large_overlapping_audiences_are_not_double_counted(spark, tmp_path):
    facts_df = spark.range(400_000).selectExpr(
        "id % 300000 as customer_key",
        "1L as cinema_key",
        f"if(id < 200000, {day_key('2017-12-31')}L, {day_key('2018-01-01')}L) as date_key",
    )
    source = write_warehouse(tmp_path, cinema_dt=[{"cinema_key": 1}])
    warehouse = open_warehouse(spark, source).replace(transaction_ft=facts_df)
    total = (
        estimates.approx_city_audience(spark, warehouse)
        .filter("group_level = 'all'")
        .first()
    )
    assert total.approx_customers == pytest.approx(300_000, rel=0.03)
    weekly_rows = sorted(
        collect_rows(estimates.approx_rolling_audience(spark, warehouse))
    )
    assert [row[-1] for row in weekly_rows] == pytest.approx(
        [200_000, 300_000], rel=0.05
    )


def test_price_quantiles(spark, folder):
    exact_sql = f"""
        select city, year(full_date), list_sort(list(total_price::double / tickets_sold))
        from {SALES_JOIN_SQL} where tickets_sold > 0 and total_price is not null group by 1, 2
    """
    groups = {
        (city, year): prices for city, year, prices in query_duckdb(folder, exact_sql)
    }
    estimated = collect_rows(estimates.approx_ticket_price_quantiles(spark, folder))
    assert len(estimated) == len(groups)
    for city, year, size, *quantiles in estimated:
        prices = groups[city, year]
        assert size == len(prices) and quantiles == sorted(quantiles)
        for probability, price in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            first = bisect_left(prices, price - 1e-6) + 1
            last = bisect_right(prices, price + 1e-6)
            tolerance = 0.005 * size + 1
            assert (
                first <= last
                and first - tolerance <= probability * size <= last + tolerance
            )


def test_frequent_keys(spark, folder):
    exact_sql = """
        select key_column, key_value, count(*) from transaction_ft
        unpivot (key_value for key_column in (customer_key, movie_key, cinema_key, promotion_key))
        group by 1, 2
    """
    counts = {
        (column, value): count
        for column, value, count in query_duckdb(folder, exact_sql)
    }
    [(total,)] = query_duckdb(folder, "select count(*) from transaction_ft")
    estimated = collect_rows(estimates.approx_frequent_keys(spark, folder))
    required_keys = {key for key, count in counts.items() if count >= 0.005 * total}
    assert required_keys <= {row[:2] for row in estimated}
    for column, value, approx_rows, total_rows in estimated:
        assert total_rows == total and counts[column, value] >= 0.004 * total
        assert abs(approx_rows - counts[column, value]) <= 0.001 * total
