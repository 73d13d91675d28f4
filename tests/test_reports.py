"""Test the eight standard reports against hand-computed, ordered results for ten sales."""

from datetime import date

import pytest

from reelmart.plans import reports
from tests.support import physical_plan, collect_rows, make_sale, write_warehouse

# Columns: sale date, customer key, movie key, cinema key, online flag, browser, tickets, price.
SALES_ROWS = [
    ("2017-12-31", 2, 1, 1, False, None, 1, "10"),
    ("2018-01-01", 1, 1, 1, True, "Chrome", 2, "20"),
    ("2018-01-08", 2, 2, 2, True, "Safari", 4, "30"),
    ("2018-06-14", 1, 3, 1, True, "Chrome", 1, "10"),
    ("2018-06-15", 1, 2, 3, True, None, 1, "12"),
    ("2018-07-02", 3, 3, 4, False, "Edge", 4, "40"),
    ("2018-12-31", 4, 1, 4, True, "Firefox", 4, "24"),
    ("2019-01-01", 2, 2, 4, False, None, 1, "8"),
    ("2020-02-28", 2, 3, 4, False, None, 1, "7"),
    ("2020-02-29", 2, 3, 4, False, None, 1, "9"),
]
FIELDS = (
    "customer_key",
    "movie_key",
    "cinema_key",
    "is_online",
    "browser",
    "tickets_sold",
)


@pytest.fixture(scope="module")
def golden(tmp_path_factory):
    cities = ["Austin", "Austin", "Austin", "Dallas", "Dallas"]
    customers = [
        ("M", date(1978, 6, 15)),
        ("F", date(1980, 2, 29)),
        ("U", date(1990, 1, 1)),
    ]
    movies = [
        ("Red Sky", "Director 1"),
        ("Blue Sea", "Director 1"),
        ("Red Sky", "Director 2"),
    ]
    return write_warehouse(
        tmp_path_factory.mktemp("golden"),
        cinema_dt=[
            {"cinema_key": key, "cinema_name": f"Cinema {key}", "city": city}
            for key, city in enumerate(cities, 1)
        ],
        customer_dt=[
            {"customer_key": key, "gender": gender, "dob": dob}
            for key, (gender, dob) in enumerate([*customers, ("F", None)], 1)
        ],
        movie_dt=[
            {"movie_key": key, "title": title, "director": director}
            for key, (title, director) in enumerate(movies, 1)
        ],
        transaction_ft=[
            make_sale(transaction_id, day, price, **dict(zip(FIELDS, values)))
            for transaction_id, (day, *values, price) in enumerate(SALES_ROWS)
        ],
    )


def test_cinema_sales_rank_skips_ranks_after_ties(spark, golden):
    assert collect_rows(reports.cinema_sales_rank(spark, golden)) == [
        ("Austin", "Cinema 1", 30, 1),
        ("Austin", "Cinema 2", 30, 1),
        ("Austin", "Cinema 3", 12, 3),
        ("Dallas", "Cinema 4", 64, 1),
    ]
    assert collect_rows(reports.cinema_sales_rank(spark, golden, year=2020)) == [
        ("Dallas", "Cinema 4", 16, 1)
    ]


def test_director_movie_rank_excludes_purchase_on_fortieth_birthday(spark, golden):
    assert collect_rows(reports.director_movie_rank(spark, golden)) == [
        ("Director 1", "Blue Sea", 38, 1),
        ("Director 1", "Red Sky", 30, 2),
        ("Director 2", "Red Sky", 57, 1),
    ]
    assert collect_rows(reports.director_movie_rank(spark, golden, age_below=30)) == [
        ("Director 2", "Red Sky", 40, 1)
    ]


def test_city_browser_rank_counts_only_online_sales(spark, golden):
    assert collect_rows(reports.city_browser_rank(spark, golden)) == [
        ("Austin", "Chrome", 2, 1),
        ("Austin", "Safari", 1, 2),
        ("Dallas", "Firefox", 1, 1),
    ]


def test_top_movies_groups_by_title_and_includes_ties(spark, golden):
    expected = [
        ("F", "Blue Sea", 4, 1),
        ("F", "Red Sky", 4, 1),
        ("M", "Red Sky", 3, 1),
        ("M", "Blue Sea", 1, 2),
    ]
    assert collect_rows(reports.top_movies_by_gender(spark, golden)) == expected
    assert (
        collect_rows(reports.top_movies_by_gender(spark, golden, n=1)) == expected[:3]
    )
    assert collect_rows(reports.top_movies_by_gender(spark, golden, genders=["U"])) == [
        ("U", "Red Sky", 4, 1)
    ]


def test_top_cinemas_uses_dense_rank(spark, golden):
    assert collect_rows(reports.top_cinemas_by_city(spark, golden)) == [
        ("Austin", "Cinema 1", 4, 1),
        ("Austin", "Cinema 2", 4, 1),
        ("Austin", "Cinema 3", 1, 2),
        ("Dallas", "Cinema 4", 8, 1),
    ]
    assert reports.top_cinemas_by_city(spark, golden, n=1).count() == 3


def test_moving_avg_assigns_new_years_eve_to_next_iso_year(spark, golden):
    assert collect_rows(reports.weekly_sales_moving_avg(spark, golden)) == [
        (201801, date(2018, 1, 1), 20, 20.0),
        (201802, date(2018, 1, 8), 30, 25.0),
        (201824, date(2018, 6, 11), 22, 24.0),
        (201827, date(2018, 7, 2), 40, 28.0),
        (201901, date(2018, 12, 31), 24, 27.2),
    ]


def test_moving_avg_column_name_includes_window_size(spark, golden):
    result_df = reports.weekly_sales_moving_avg(spark, golden, weeks=2)
    assert [row.ma_2week for row in result_df.collect()] == [20, 25, 26, 31, 32]


def test_top_moving_avg_weeks_sorts_by_average_descending(spark, golden):
    assert collect_rows(reports.top_moving_avg_weeks(spark, golden)) == [
        (201901, date(2018, 12, 31), 29.0),
        (201827, date(2018, 7, 2), 28.0),
        (201802, date(2018, 1, 8), 25.0),
    ]


def test_moving_avg_ties_break_by_earliest_week_despite_floating_point_error(
    spark, tmp_path
):
    mondays = ["2018-01-01", "2018-01-08", "2018-01-15"]
    assert 0.27 / 3 > 0.09
    source = write_warehouse(
        tmp_path,
        transaction_ft=[make_sale(n, day, "0.09") for n, day in enumerate(mondays)],
    )
    assert reports.top_moving_avg_weeks(spark, source, k=1).first().year_week == 201801


def test_city_peak_moving_avg_includes_first_week(spark, golden):
    assert collect_rows(reports.city_peak_moving_avg(spark, golden)) == [
        ("Dallas", 40.0),
        ("Austin", 20.5),
    ]


def test_report_prunes_unused_fact_columns(spark, golden):
    plan = physical_plan(reports.cinema_sales_rank(spark, golden))
    assert "struct<date_key:bigint,cinema_key:bigint,total_price:decimal(12,2)>" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "report", [reports.top_movies_by_gender, reports.top_cinemas_by_city]
)
def test_top_n_limit_is_applied_before_shuffle(spark, golden, report):
    limit_nodes = [
        line
        for line in physical_plan(report(spark, golden)).split("\n")
        if "Limit" in line
    ]
    assert any("WindowGroupLimit" in line and "Partial" in line for line in limit_nodes)
