"""Test that synthetic tables have the expected values and distributions and are deterministic."""

import math
import re
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise, product
from statistics import NormalDist

import pytest
from reelmart.plans.suite import run_report_suite
from reelmart.schema import DIMENSION_KEYS
from reelmart.synthetic import generate, tables
from tests.support import assert_same_rows, get_file_stats, query_duckdb, collect_rows

# Expected values for a generated warehouse, defined independently of the generator's constants.
GENRES = "Action Comedy Drama Sci-Fi Horror Romance Thriller Animation".split()
COUNTRIES = "USA UK France India Korea Japan Canada Egypt".split()
LANGUAGES = "English Spanish French Arabic Hindi Korean Japanese".split()
STARS = [f"Star {letter}" for letter in "ABCDE"]
RELEASE_RANGE = date(2000, 1, 1), date(2026, 12, 31)
BROWSERS = "Chrome Safari Firefox Edge Opera Brave".split()
ONLINE_PAYMENTS = "Card ApplePay GooglePay PayPal".split()
TICKET_SHARES = {1: 55, 2: 25, 3: 10, 4: 6, 5: 3, 6: 1}
PROMOTION_TYPES = "None Student Weekend Holiday Member BOGO".split()
PLACES = """
    New York NY, Los Angeles CA, Chicago IL, Houston TX, Phoenix AZ, Philadelphia PA,
    San Antonio TX, San Diego CA, Dallas TX, San Jose CA, Austin TX, Jacksonville FL
"""


def assert_distribution(values, weights):
    """Assert that only values in `weights` occur, at their expected frequencies.

    Each count may differ from its expectation by up to five standard deviations plus ten.
    """
    counts = Counter(values)
    weights = Counter(weights)
    assert set(counts) <= set(weights)
    for value, weight in weights.items():
        probability = weight / weights.total()
        expected = counts.total() * probability
        assert (
            abs(counts[value] - expected)
            <= 5 * math.sqrt(expected * (1 - probability)) + 10
        ), value


def get_year_per_day(start_date, end_date):
    return [
        (start_date + timedelta(n)).year
        for n in range((end_date - start_date).days + 1)
    ]


@pytest.fixture(scope="module")
def generated(spark, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("generated"))
    sizes = {
        "customers": 500,
        "movies": 90,
        "cinemas": 6000,
        "promotions": 3000,
        "showings": 99,
    }
    counts_df = generate.generate_warehouse(spark, target, transactions=20_000, **sizes)
    assert counts_df.first() == (4748, 500, 90, 6000, 3000, 72, 20_000)
    return target


def test_customer_dim_values_and_distributions(spark, empty):
    columns = (
        generate.generate_customer_dim(spark, empty, rows=150_000).toArrow().to_pydict()
    )
    assert columns["customer_key"] == columns["customer_id"] == list(range(1, 150_001))
    min_dob = date(1946, 1, 1)
    max_dob = date(2011, 12, 31)
    assert (min(columns["dob"]), max(columns["dob"])) == (min_dob, max_dob)
    assert_distribution(
        ((dob.year, gender) for dob, gender in zip(columns["dob"], columns["gender"])),
        product(get_year_per_day(min_dob, max_dob), "MF"),
    )
    assert all(
        re.fullmatch(r"[A-Z][a-z]+ [A-Z][a-z]+", name) for name in columns["name"]
    )
    assert all(
        re.fullmatch(r"\d+ \w+ \w+, \w+ \d{5}", address)
        for address in columns["address"]
    )
    assert len(set(columns["name"])) > 100_000
    assert set(columns["age_group"]) == {"0-20", "21-30", "31-40", "41-50", "51+"}


def test_movie_dim_values_and_distributions(spark, empty):
    columns = (
        generate.generate_movie_dim(spark, empty, rows=40_000).toArrow().to_pydict()
    )
    assert columns["movie_key"] == columns["movie_id"] == list(range(1, 40_001))
    assert_distribution(
        zip(columns["genre"], columns["country"]), product(GENRES, COUNTRIES)
    )
    assert_distribution(
        zip(columns["star"], columns["language"]), product(STARS, LANGUAGES)
    )
    assert_distribution(columns["director"], [f"Director {n + 1}" for n in range(400)])
    assert_distribution(
        (len(cast.split(", ")) for cast in columns["movie_cast"]), range(2, 7)
    )
    assert_distribution(
        (day.year for day in columns["release_date"]), get_year_per_day(*RELEASE_RANGE)
    )
    assert all(
        re.fullmatch(r"[A-Z][a-z]+ [A-Z][a-z]+", title) for title in columns["title"]
    )
    assert len(set(columns["title"])) > 39_900


def test_transaction_distributions_with_non_contiguous_dimension_keys(spark, awkward):
    facts_df = generate.generate_transaction_fact(spark, awkward, rows=100_000)
    columns = facts_df.toArrow().to_pydict()
    assert sorted(columns["transaction_id"]) == list(range(10_000_000, 10_100_000))
    for table, key in DIMENSION_KEYS.items():
        weights = {
            value: 0.35
            for (value,) in query_duckdb(awkward, f"select {key} from {table}")
        }
        if key == "promotion_key":
            weights[None] = 0.65 * len(weights)
        assert_distribution(columns[key], weights)
    assert_distribution(
        zip(columns["movie_key"], columns["cinema_key"]),
        product(set(columns["movie_key"]), set(columns["cinema_key"])),
    )

    online_weights = dict.fromkeys(
        product([True], BROWSERS, ONLINE_PAYMENTS), 0.45 / 24
    )
    offline_weights = {(False, None, "Cash"): 0.275, (False, None, "Card"): 0.275}
    channels = zip(columns["is_online"], columns["browser"], columns["paymethod"])
    assert_distribution(channels, online_weights | offline_weights)
    assert_distribution(columns["tickets_sold"], TICKET_SHARES)

    unit_prices = [
        float(total) / n
        for total, n in zip(columns["total_price"], columns["tickets_sold"])
    ]
    assert min(unit_prices) == 6 and max(unit_prices) <= 30
    price_cdf = [
        0,
        *(NormalDist(2.3, 0.25).cdf(math.log(price)) for price in range(7, 31)),
        1,
    ]
    price_weights = {
        price: high - low for price, (low, high) in enumerate(pairwise(price_cdf), 6)
    }
    assert_distribution(map(int, unit_prices), price_weights)


@pytest.mark.parametrize(
    "job, table",
    [
        (generate.generate_customer_dim, "customer_dt"),
        (generate.generate_movie_dim, "movie_dt"),
        (generate.generate_transaction_fact, "transaction_ft"),
    ],
)
def test_same_seed_generates_same_rows_regardless_of_partitioning(
    spark, request, monkeypatch, tiny, job, table
):
    baseline_rows = collect_rows(job(spark, tiny))
    assert [(len(baseline_rows),)] == query_duckdb(
        tiny, f"select count(*) from {table}"
    )
    assert set(baseline_rows).isdisjoint(collect_rows(job(spark, tiny, seed=7)))
    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(tables, "_ROWS_PER_TASK", (1, len(baseline_rows) // 11))
    assert_same_rows(collect_rows(job(spark, tiny)), baseline_rows)


def test_generating_transactions_requires_dimension_keys(spark, empty):
    assert generate.generate_transaction_fact(spark, empty).isEmpty()
    with pytest.raises(ValueError, match="no .*_key"):
        generate.generate_transaction_fact(spark, empty, rows=1)


def test_cinema_promotion_and_showing_dim_values(generated):
    city_states = [tuple(place.strip().rsplit(" ", 1)) for place in PLACES.split(",")]
    assert_distribution(
        query_duckdb(generated, "select city, state from cinema_dt"), city_states
    )
    cinema_stats_sql = """
        select min(hall_capacity), max(hall_capacity),
               bool_and(cinema_name = 'Cinema ' || cinema_id)
        from cinema_dt
    """
    assert query_duckdb(generated, cinema_stats_sql) == [(80, 350, True)]

    promotions = query_duckdb(
        generated, "select promotion_type, discount from promotion_dt"
    )
    assert_distribution((promo_type for promo_type, _ in promotions), PROMOTION_TYPES)
    assert all(
        discount == 0 if promo_type == "None" else 5 <= discount <= 35
        for promo_type, discount in promotions
    )

    showings = query_duckdb(
        generated,
        "select show_date, hour, show_time from showing_dt order by showing_key",
    )
    assert [row[:2] for row in showings] == [
        (date(2014, 1, 1), n // 3) for n in range(72)
    ]
    assert {show_time[3:] for *_, show_time in showings} == {
        "00:00",
        "15:00",
        "30:00",
        "45:00",
    }


def test_generating_into_non_empty_target_fails_without_modifying_files(
    spark, generated
):
    stats_before = get_file_stats(generated)
    with pytest.raises(FileExistsError):
        generate.generate_warehouse(spark, generated)
    assert get_file_stats(generated) == stats_before
