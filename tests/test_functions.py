"""Tests for column expressions against Python's date, string and decimal behaviour."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from reelmart.functions import bands, dates, money, text
from reelmart.loads.dimensions import prepare_dates
from reelmart.synthetic import tables
from tests.support import make_df, collect_rows


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against (*inputs, expected) cases."""

    def assert_cases(function, types, cases):
        schema = ", ".join(
            f"c{index} {dtype}" for index, dtype in enumerate(types.split())
        )
        input_df = make_df(spark, [case[:-1] for case in cases], schema)
        results = collect_rows(input_df.select(function(*map(col, input_df.columns))))
        assert [(*case[:-1], *result) for case, result in zip(cases, results)] == list(
            cases
        )

    return assert_cases


def test_calendar_attributes_match_python(spark):
    start_date = date(1998, 12, 20)
    end_date = date(2028, 1, 10)
    rows = prepare_dates(
        tables.generate_date_rows(spark, start_date, end_date)
    ).collect()
    assert len(rows) == (end_date - start_date).days + 1
    for row in rows:
        day = start_date + timedelta(row.date_key - 1)
        iso = day.isocalendar()
        assert row.asDict() == {
            "date_key": row.date_key,
            "date_id": int(f"{day:%Y%m%d}"),
            "full_date": day,
            "day": day.day,
            "month": day.month,
            "month_name": f"{day:%B}",
            "year": day.year,
            "week_of_year": iso.week,
            "week_start_date": date.fromisocalendar(iso.year, iso.week, 1),
            "year_week": int(f"{day:%G%V}"),
            "day_of_week": f"{day:%a}",
            "is_weekend": iso.weekday in (6, 7),
        }


def test_completed_and_elapsed_years_differ_around_birthdays(check):
    cases = [
        (date(2018, 6, 14), date(1978, 6, 15), 39, 40),
        (date(2018, 6, 15), date(1978, 6, 15), 40, 40),
        (date(2019, 2, 28), date(1980, 2, 29), 38, 39),
        (date(2019, 3, 1), date(1980, 2, 29), 39, 39),
        (date(2019, 3, 1), date(2019, 3, 2), 0, -1),
        (date(2019, 3, 1), None, None, None),
    ]
    check(dates.completed_years, "date date", [case[:3] for case in cases])
    check(dates.elapsed_years, "date date", [(*case[:2], case[3]) for case in cases])


def test_year_of_date_id(check):
    check(
        dates.year_of_date_id, "int", [(20181231, 2018), (20140101, 2014), (None, None)]
    )


def test_time_of_day_formatting_and_parsing(check):
    check(
        dates.time_of_day,
        "int int",
        [(0, 0, "00:00:00"), (23, 45, "23:45:00"), (1, None, None)],
    )
    invalid = [
        None,
        "",
        "24:00:00",
        "7:00:00",
        "07:00",
        "07:00:60",
        "07:00:00\n",
        "07:00:00 ",
    ]
    valid = [("00:00:00", 0), ("09:15:00", 9), ("23:59:59", 23)]
    check(dates.hour_of, "string", valid + [(time, None) for time in invalid])


@pytest.mark.parametrize(
    "function, expected",
    [
        (
            bands.day_period,
            {"Night": [0, 5, 18, 23], "Morning": [6, 11], "Afternoon": [12, 17]},
        ),
        (bands.hall_size, {"Small": [-1, 139], "Mid": [140, 239], "Large": [240]}),
        (bands.age_group, {"0-20": [-3, 20], "21-30": [21, 30], "31-40": [31, 40]}),
        (bands.age_group, {"41-50": [41, 50], "51+": [51, 126]}),
    ],
)
def test_band_boundaries(check, function, expected):
    cases = [(value, label) for label, values in expected.items() for value in values]
    check(function, "int", [*cases, (None, None)])


def test_title_case_matches_python(check):
    titles = [
        "half-lit MOON's",
        "  éTÉ\tindien ",
        "2nd 🎬take",
        "aゾb",
        "",
        "ПРИВЕТ мир",
        "a\nb",
    ]
    check(
        text.title_case,
        "string",
        [*((title, title.title()) for title in titles), (None, None)],
    )


def test_names_and_addresses_are_normalized(check):
    casts = [
        (" Al ,Bo,, Al,", "Al, Bo, Al"),
        (" , ", ""),
        ("\tCy", "\tCy"),
        (None, None),
    ]
    check(lambda cast: text.join_names(text.split_names(cast)), "string", casts)
    check(
        text.single_line,
        "string",
        [("1 Row\r\nTown\n", "1 Row\r, Town, "), (None, None)],
    )
    check(
        text.comparable,
        "string",
        [(" ÉLA  Ruun ", "éla  ruun"), ("  ", None), (None, None)],
    )


def test_ticket_total_clamps_unit_price_and_rounds_total_half_even(check):
    cases = [
        ("6.005", 1, "6.00"),
        ("6.015", 1, "6.02"),
        ("8.3349", 3, "25.00"),
        ("6.005", -1, "-6.00"),
        ("-4", 2, "12.00"),
        ("999", 2, "60.00"),
        ("30", 2**31 - 1, None),
        (None, 1, None),
        ("10", None, None),
    ]
    parsed = [
        (price and Decimal(price), n, total and Decimal(total))
        for price, n, total in cases
    ]
    check(money.ticket_total, "decimal(9,4) int", parsed)
