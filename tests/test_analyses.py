"""Tests for analysis and audit jobs on a small sales dataset with hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from reelmart.loads import accounts
from reelmart.plans import channels, cinemas, customers, movies, trends
from tests.support import assert_same_rows, collect_rows, make_sale, write_warehouse

# The Mondays of four consecutive weeks. The third week has no sales.
WEEK_1, WEEK_2, WEEK_3, WEEK_4 = date(2017, 12, 25), *(
    date(2018, 1, day) for day in (1, 8, 15)
)
DECEMBER = date(2017, 12, 1)
JANUARY = date(2018, 1, 1)
SATURDAY = date(2018, 1, 6)
MOVED = datetime(2018, 1, 1, 23, 59)
MARRIED = datetime(2018, 1, 10)


def make_records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    def make_fact(
        transaction_id,
        day,
        price,
        tickets,
        customer,
        movie,
        cinema,
        browser=None,
        promotion=None,
    ):
        keys = {"customer_key": customer, "movie_key": movie, "cinema_key": cinema}
        channel = {
            "browser": browser,
            "is_online": bool(browser),
            "promotion_key": promotion,
        }
        return make_sale(
            transaction_id, day, price, tickets_sold=tickets, **keys, **channel
        )

    warehouse_dir = write_warehouse(
        tmp_path_factory.mktemp("worked"),
        transaction_ft=[
            make_fact(1, WEEK_1, "10", 1, customer=1, movie=1, cinema=1),
            make_fact(2, WEEK_2, "20", 2, customer=1, movie=1, cinema=1, browser="Fox"),
            make_fact(2, WEEK_2, "20", 2, customer=1, movie=1, cinema=1, browser="Fox"),
            make_fact(
                3,
                SATURDAY,
                "50",
                4,
                customer=3,
                movie=2,
                cinema=2,
                browser="fox ",
                promotion=1,
            ),
            make_fact(7, WEEK_4, None, 3, customer=1, movie=2, cinema=1)
            | {"paymethod": "Cash"},
            make_fact(
                8,
                WEEK_4,
                "5",
                1,
                customer=2,
                movie=1,
                cinema=3,
                browser="Owl",
                promotion=404,
            ),
        ],
        customer_dt=make_records(
            "customer_key customer_id name dob address",
            (1, 10, "Ann", date(1997, 1, 1), "1 Row"),
            (2, 10, "Ann B", None, "2 Row"),
            (3, 30, "Cy", date(1990, 1, 1), "2 Row"),
            (4, 40, " ANN B", None, "2 ROW"),
        ),
        movie_dt=make_records(
            "movie_key title genre release_date movie_cast",
            (1, "Tide", "Farce", date(2017, 12, 26), "Al, Bo,,Al"),
            (2, "Echo", "Farce", SATURDAY, "Bo ,Di"),
        ),
        cinema_dt=make_records(
            "cinema_key cinema_name city state hall_capacity",
            (1, "Rex", "Alder", "QA", 2),
            (2, "Lux", "Alder", "QA", 200),
            (3, "Orb", "Birch", "QA", None),
        ),
        promotion_dt=[
            {"promotion_key": 1, "promotion_type": "Campus", "discount": Decimal(10)}
        ],
        showing_dt=[{"showing_key": 1, "show_time": "18:00:00"}],
        customer_feed=make_records(
            "change_id customer_id changed_at name address",
            (1, 10, MOVED, "Ann", "typo"),
            (2, 10, MOVED, "Ann", "9 Way"),
            (3, 10, datetime(2018, 1, 5), "Ann", "9 Way"),
            (4, 10, MARRIED, "Ann C", "9 Way"),
            (5, 30, None, "undated", None),
        ),
    )

    def assert_job_output(job, *expected, where="true", **job_kwargs):
        assert_same_rows(
            collect_rows(job(spark, warehouse_dir, **job_kwargs).filter(where)),
            expected,
        )

    return assert_job_output


def test_customer_rankings(answer):
    answer(
        customers.customer_spend_rank,
        (1, 50, 1, 1, 100),
        (3, 50, 1, 1, 100),
        (2, 5, 3, 2, 105),
    )
    answer(
        customers.top_customers_by_city,
        ("Alder", 2017, 10, 1, 10, 1),
        ("Alder", 2018, 10, 7, 40, 1),
        ("Birch", 2018, 10, 1, 5, 1),
        n=1,
    )


def test_customer_moving_avg_spend(answer):
    answer(
        customers.customer_moving_avg_spend,
        (1, 1, WEEK_1, 1, None, 10.0),
        (2, 1, WEEK_2, 2, 7, 15.0),
        (7, 1, WEEK_4, 3, 14, 20.0),
        (8, 2, WEEK_4, 1, None, 5.0),
        (3, 3, SATURDAY, 1, None, 50.0),
        purchases=2,
    )


def test_customer_cohort_retention_and_identity_groups(answer):
    answer(
        customers.customer_cohort_retention,
        (DECEMBER, 0, 1, 1, 1.0, 10),
        (DECEMBER, 1, 1, 1, 1.0, 45),
        (JANUARY, 0, 1, 1, 1.0, 50),
    )
    same_identity_rows = ((key, 1, 3, 55) for key in (1, 2, 4))
    answer(customers.customer_identity_groups, *same_identity_rows, (3, 3, 1, 50))


def test_cinema_rank_by_year(answer):
    answer(
        cinemas.cinema_rank_by_year,
        ("Alder", "Rex", 2017, 10, 1, None, None),
        ("Alder", "Lux", 2018, 50, 1, None, None),
        ("Alder", "Rex", 2018, 40, 2, 1, 4.0),
        ("Birch", "Orb", 2018, 5, 1, None, None),
    )


def test_regional_sales_rollup(answer):
    answer(
        cinemas.regional_sales_rollup,
        (2018, "cinema", "QA", "Alder", "Rex", 3, 7, 40, 1),
        (2018, "cinema", "QA", "Alder", "Lux", 1, 4, 50, 1),
        (2018, "cinema", "QA", "Birch", "Orb", 1, 1, 5, 1),
        (2018, "city", "QA", "Alder", None, 4, 11, 90, 2),
        (2018, "city", "QA", "Birch", None, 1, 1, 5, 1),
        (2018, "state", "QA", None, None, 5, 12, 95, 3),
        (2018, "chain", None, None, None, 5, 12, 95, 3),
        where="sale_year = 2018",
    )


def test_showing_period_cube(answer):
    cells = [
        ("Weekday", "Small", 4, 8, 50),
        ("Weekday", "Unknown", 1, 1, 5),
        ("Weekend", "Mid", 1, 4, 50),
        ("Weekday", "All", 5, 9, 55),
        ("Weekend", "All", 1, 4, 50),
        ("All", "Small", 4, 8, 50),
        ("All", "Unknown", 1, 1, 5),
        ("All", "Mid", 1, 4, 50),
        ("All", "All", 6, 13, 105),
    ]
    answer(
        cinemas.showing_period_cube,
        *((p, *cell) for p in ("Night", "All") for cell in cells),
    )


def test_hall_occupancy(answer):
    answer(
        cinemas.hall_occupancy,
        (1, 2017, 1, 0.5, 0.5, 0),
        (1, 2018, 2, 1.25, 1.5, 1),
        (2, 2018, 1, 0.02, 0.02, 0),
    )


def test_state_browser_rank(answer):
    answer(
        channels.state_browser_rank,
        ("state", "QA", None, "Fox", 2, 0.5, 1),
        ("state", "QA", None, "fox ", 1, 0.25, 2),
        ("state", "QA", None, "Owl", 1, 0.25, 2),
        ("city", "QA", "Alder", "Fox", 2, 2 / 3, 1),
        ("city", "QA", "Alder", "fox ", 1, 1 / 3, 2),
        ("city", "QA", "Birch", "Owl", 1, 1.0, 1),
    )


def test_channel_payment_share(answer):
    answer(
        channels.channel_payment_share,
        ("Alder", DECEMBER, False, "Card", 1, 10, 1.0, 1.0),
        ("Alder", JANUARY, True, "Card", 3, 90, 1.0, 0.75),
        ("Alder", JANUARY, False, "Cash", 1, 0, 1.0, 0.25),
        ("Birch", JANUARY, True, "Card", 1, 5, 1.0, 1.0),
    )


def test_promotion_sales_summary(answer):
    answer(
        channels.promotion_sales_summary,
        (2017, "unpromoted", None, 1, 10, 0, 1.0, 1.0),
        (2018, "unpromoted", None, 3, 40, 0, 7 / 3, 1.0),
        (2018, "promoted", "Campus", 1, 50, 5, 4.0, 12 / 7),
        (2018, "unknown", None, 1, 5, 0, 1.0, 3 / 7),
    )


def test_weekly_sales(answer):
    expected = ("QA", 201801, WEEK_2, 90), ("QA", 201803, WEEK_4, 5)
    answer(trends.weekly_sales, *expected, years=(2018, 2018), by=["state"])


def test_cinema_time_series_zero_fill_weeks_without_sales(answer):
    answer(
        trends.cinema_calendar_moving_avg,
        (1, WEEK_1, 1, 10, 10.0),
        (1, WEEK_2, 2, 40, 25.0),
        (1, WEEK_3, 0, 0, 20.0),
        (1, WEEK_4, 1, 0, 0.0),
        (2, WEEK_2, 1, 50, 50.0),
        (3, WEEK_4, 1, 5, 5.0),
        weeks=2,
    )
    answer(
        trends.smoothed_cinema_sales,
        (1, WEEK_1, 10, 10.0, 0.0),
        (1, WEEK_2, 40, 25.0, 3.0),
        (1, WEEK_3, 0, 14.0, 0.2),
        (1, WEEK_4, 0, 7.1, -1.22),
        where="cinema_key = 1",
        level_weight=0.5,
        trend_weight=0.2,
    )


def test_weekly_sales_anomalies(answer):
    # Alder's weekly sales are 10, 90, 0, 0. The absolute z-score is 0.88 in week 3, 0.71 in week 4.
    low_anomaly = "Alder", WEEK_3, 0, 50.0, 80 / 2**0.5, "low"
    answer(trends.weekly_sales_anomalies, low_anomaly, weeks=2, deviations=0.8)


def test_movie_time_series_skip_weeks_without_sales(answer):
    answer(
        movies.movie_weekly_moving_avg,
        (1, 201752, 10, 10.0, False),
        (1, 201801, 40, 25.0, True),
        (1, 201803, 5, 22.5, False),
        (2, 201801, 50, 50.0, True),
        (2, 201803, None, 50.0, False),
        weeks=2,
    )
    answer(
        movies.weekly_box_office_chart,
        (WEEK_1, "Tide", 10, 1, None, 1),
        (WEEK_2, "Echo", 50, 1, None, 1),
        (WEEK_4, "Tide", 5, 1, None, 2),
        n=1,
    )
    answer(
        movies.weekly_box_office_chart,
        (WEEK_2, "Tide", 40, 2, 1, 2),
        where="previous_rank > 0",
    )


def test_genre_sales_by_age_group_and_week_since_release(answer):
    answer(
        movies.genre_rank_by_age_group,
        ("0-20", "Farce", 10, 1, 1),
        ("21-30", "Farce", 90, 2, 1),
        (None, "Farce", 5, 1, 1),
    )
    answer(
        movies.movie_run_curve,
        ("Farce", 0, 1, 10, 10, 10 / 105),
        ("Farce", 1, 2, 90, 100, 100 / 105),
        ("Farce", 2, 1, 0, 100, 100 / 105),
        ("Farce", 3, 1, 5, 105, 1.0),
    )


def test_cast_sales_rank(answer):
    actors = ("Bo", 2, 105, 1), ("Al", 1, 55, 2), ("Di", 1, 50, 3)
    answer(movies.cast_sales_rank, *(("Farce", *actor) for actor in actors))


def test_customer_scd2_history_and_point_in_time_sales_join(answer):
    version_1 = (1, "Ann", None, "9 Way", None)
    version_2 = (2, "Ann C", None, "9 Way", None)
    answer(
        accounts.customer_dim_history,
        (10, *version_1, MOVED, MARRIED, False),
        (10, *version_2, MARRIED, None, True),
    )
    answer(
        accounts.sales_with_customer_history,
        (1, WEEK_1, 10, 10, 0, "Ann", date(1997, 1, 1), "1 Row", None),
        *[(2, WEEK_2, 20, 10, *version_1)] * 2,
        (3, SATURDAY, 50, 30, 0, "Cy", date(1990, 1, 1), "2 Row", None),
        (7, WEEK_4, None, 10, *version_2),
        (8, WEEK_4, 5, 10, *version_2),
    )
