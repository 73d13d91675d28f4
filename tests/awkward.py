"""A small synthetic warehouse of edge cases for the tests.

It covers nulls in every nullable column, negative keys and keys beyond 32 bits, skew (one customer
has a third of the sales), tied totals from low-cardinality prices, and malformed bulk-load lines.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import make_calendar, day_key, write_warehouse

KEYS = [-7, 0, *range(1, 22), 2**31, 2**53 + 1, 2**53 + 2]
UNKNOWN_KEYS = [None, 404, 2**40]

TEXTS = [
    None,
    "",
    " ",
    "plain",
    "Plain",
    "plain ",
    'a"b',
    "a\tb\r\n",
    "\\N",
    "\\\\t\\",
    "é🎬",
]
NAMES = [
    None,
    "",
    "  ",
    "Ann Vale",
    " ANN VALE",
    "Éla Ruun",
    "éla ruun",
    "Ann  Vale",
    "Ob",
    "Ti",
]
ADDRESSES = [
    None,
    "",
    "1 Row\nTown",
    "1 ROW\nTOWN ",
    "2 Row\r\n\tTown",
    "3 Way",
    "x" * 40_000,
]
BIRTH_DATES = [
    None,
    "1900-01-01",
    "1978-06-15",
    "1980-02-29",
    "1998-01-01",
    "2005-12-31",
    "2031-05-17",
]
GENDERS = ["M", "M", "F", "F", "m", "F ", "", None]
TITLES = [
    None,
    "",
    "red sky",
    "Red Sky",
    "half-lit MOON's",
    " éTÉ 2nd 🎬x",
    "ゾルa bゾc",
    "Ⓐⓑc",
]
CASTS = [
    None,
    "",
    " , ,",
    "Al",
    "Solo",
    "Al,Bo",
    " Bo , Cy,,Al, Bo",
    "cy,Di\t,Ed",
    "Ed, Flo, Al",
]
TIMES = [
    None,
    "",
    "00:00:00",
    "05:59:59",
    "06:00:00",
    "11:45:00",
    "12:00:00",
    "17:59:59",
]
TIMES += [
    "18:00:00",
    "24:00:00",
    "9:00:00",
    "09:60:00",
    "09:00:00\n",
    " 09:00:00",
    "０９:00:00",
]
PRICES = [
    None,
    "-10.00",
    "0.00",
    "5.99",
    "6.00",
    "10.00",
    "10.00",
    "20.00",
    "30.50",
    "180.01",
]
TICKETS = [None, -1, 0, 1, 1, 1, 2, 2, 6, 7]

NUMERIC_STRINGS = [
    "1",
    "2",
    "-3",
    "007",
    "\\N",
    "9223372036854775807",
    "-9223372036854775808",
]
BAD_FIELDS = [
    "",
    " 1",
    "1\n",
    "+1",
    "1.",
    "1.234",
    "1e3",
    "１",
    "x",
    "T",
    "\\N",
    "\\\\N",
    "-",
    ".5",
]
BAD_FIELDS += ["9223372036854775808", "2147483648", "10000000000", "0" * 45 + "1", "-0"]


def write_edge_case_warehouse(directory: Path, seed: int = 1) -> str:
    choice = random.Random(seed).choice
    sale_dates = _make_sale_dates()
    return write_warehouse(
        directory,
        date_dt=make_calendar(),
        customer_dt=[
            {**_make_dimension_ids("customer", key, choice), **_make_person(choice)}
            for key in KEYS
        ],
        movie_dt=[
            {**_make_dimension_ids("movie", key, choice), **_make_movie(choice)}
            for key in KEYS
        ],
        cinema_dt=[
            {**_make_dimension_ids("cinema", key, choice), **_make_cinema(choice)}
            for key in KEYS
        ],
        promotion_dt=[
            {**_make_dimension_ids("promotion", key, choice), **_make_promotion(choice)}
            for key in KEYS
        ],
        showing_dt=[
            {**_make_dimension_ids("showing", key, choice), "show_time": time}
            for key, time in zip(KEYS, TIMES * 2)
        ],
        transaction_ft=_with_duplicates(
            [_make_sale(n, sale_dates, choice) for n in _make_transaction_ids(choice)],
            choice,
        ),
        purchase_feed=_with_duplicates(
            [_make_purchase(n**5, sale_dates, choice) for n in range(-50, 450)], choice
        ),
        fact_text_lines=[
            {"line_id": n * 3, "batch_id": n // 200, "raw_line": _make_raw_line(choice)}
            for n in range(900)
        ],
        customer_feed=_with_duplicates(
            [_make_customer_change(n, choice) for n in range(400)], choice
        ),
    )


def _make_sale_dates() -> list[date]:
    dense_dates = [
        date(2017, 11, 1) + timedelta(5 * n) for n in range(90) if not 30 < n < 38
    ]
    monthly_dates = [date(2023, 6, 1) + timedelta(31 * n) for n in range(42)]
    boundary_dates = [
        "2014-01-01",
        "2016-01-01",
        "2018-06-14",
        "2018-06-15",
        "2018-12-31",
        "2019-01-01",
    ]
    boundary_dates += [
        "2020-02-28",
        "2020-02-29",
        "2020-03-30",
        "2021-02-28",
        "2026-12-31",
    ]
    return (
        dense_dates
        + monthly_dates
        + [date.fromisoformat(day) for day in boundary_dates]
    )


def _make_transaction_ids(choice) -> list[int]:
    dense_ids = [n for n in range(65_536 - 1500, 65_536 + 1500) if choice(range(10))]
    return [-(2**40), -1, 0, 1, 2, *dense_ids, 2**33, 2**60, 2**60 + 1]


def _with_duplicates(rows: list[dict], choice) -> list[dict]:
    return [row for row in rows for _ in range(choice([1, 1, 1, 2, 3]))]


def _convert_or_none(convert, text):
    return None if text is None else convert(text)


def _make_dimension_ids(dimension: str, key: int, choice) -> dict:
    return {f"{dimension}_key": key, f"{dimension}_id": choice([key] * 7 + [5])}


def _make_person(choice) -> dict:
    return {
        "name": choice(NAMES),
        "dob": _convert_or_none(date.fromisoformat, choice(BIRTH_DATES)),
        "address": choice(ADDRESSES),
        "gender": choice(GENDERS),
    }


def _make_movie(choice) -> dict:
    return {
        "release_date": choice(
            [None, date(2000, 1, 1), date(2018, 1, 5), date(2018, 6, 15)]
        ),
        "star": choice(NAMES),
        "movie_cast": choice(CASTS),
        "title": choice(TITLES),
        "genre": choice([None, "Farce", "farce", "Ghost"]),
        "director": choice([None, "Uma", "Uma ", "Vic"]),
    }


def _make_cinema(choice) -> dict:
    return {
        "cinema_name": choice(
            [None, "Rex", "rex", "Lux", "Odeum", "Orb", "Star", "Zed"]
        ),
        "city": choice([None, "Alder", "Alder", "Alder", "alder", "Birch"]),
        "state": choice([None, "QA", "QB"]),
        "hall_capacity": choice([None, -1, 0, 2, 139, 140, 239, 240]),
        "address": choice(TEXTS),
    }


def _make_promotion(choice) -> dict:
    return {
        "promotion_type": choice([None, "None", "None", "none", "None ", "Campus"]),
        "discount": _convert_or_none(
            Decimal, choice([None, "0", "12.35", "100", "999.99"])
        ),
    }


def _make_channel(choice) -> dict:
    return {
        "paymethod": choice(["Cash", "Cash", "Card", "cash", *TEXTS[:2], *TEXTS[-4:]]),
        "is_online": choice([True, True, False, False, None]),
        "browser": choice(TEXTS),
        "tickets_sold": choice(TICKETS * 50 + [2**31 - 1]),
    }


def _make_sale(transaction_id: int, sale_dates: list[date], choice) -> dict:
    sale_date = choice(sale_dates)
    row = {
        "transaction_id": transaction_id,
        "date_key": choice([day_key(sale_date)] * 30 + UNKNOWN_KEYS),
        "customer_key": choice(KEYS + UNKNOWN_KEYS + [1] * 14),
        "movie_key": choice(KEYS + UNKNOWN_KEYS),
        "cinema_key": choice(KEYS + UNKNOWN_KEYS),
        "promotion_key": choice(KEYS + UNKNOWN_KEYS + [None] * 30),
        "showing_key": choice(KEYS + UNKNOWN_KEYS),
        **_make_channel(choice),
        "total_price": _convert_or_none(
            Decimal, choice(PRICES * 50 + ["9999999999.99"])
        ),
        "loaded_at": datetime.fromisoformat(
            f"{sale_date} {choice(['00:00', '02:30', '23:59:59.999999'])}"
        )
        + timedelta(choice([-2, 0, 0, 0, 7, 8, 400])),
    }
    if row["cinema_key"] == 3 or row["movie_key"] == 3:
        row.update(total_price=None, tickets_sold=None)
    return row


def _make_purchase(purchase_id: int, sale_dates: list[date], choice) -> dict:
    unit_prices = [
        None,
        "-1",
        "5.9999",
        "6.005",
        "6.015",
        "8.3325",
        "30.0001",
        "99999.9999",
    ]
    return {
        "purchase_id": purchase_id,
        "sale_date": choice(sale_dates + [None, date(1970, 1, 1)] * 3),
        "customer_id": choice(KEYS + UNKNOWN_KEYS + [5] * 14),
        "movie_id": choice(KEYS * 2 + UNKNOWN_KEYS),
        "cinema_id": choice(KEYS * 2 + UNKNOWN_KEYS),
        "promotion_id": choice(KEYS + UNKNOWN_KEYS + [None] * 30),
        "showing_id": choice(KEYS * 2 + UNKNOWN_KEYS),
        **_make_channel(choice),
        "unit_price": _convert_or_none(Decimal, choice(unit_prices)),
    }


def _make_raw_line(choice) -> str | None:
    texts = [
        "",
        "Card",
        "\\N",
        "\\\\N",
        "a\\tb",
        "\\\\t",
        "\\\\\\n",
        "\\x\\",
        ' "q" ',
        "é\\r\n",
    ]
    fields = [choice(NUMERIC_STRINGS) for _ in range(6)]
    fields += [
        str(choice([1] * 20 + [2**60, 2**61, *range(65_520, 65_550), *range(10, 40)]))
    ]
    fields += [
        choice(texts),
        choice(["t", "f", "\\N"]),
        choice(texts),
        choice(NUMERIC_STRINGS[:5]),
    ]
    fields += [
        choice(["8", "8.0", "8.25", "-0.5", "\\N", "9999999999.99", "-9999999999.99"])
    ]
    if not choice(range(3)):
        fields[choice(range(12))] = choice(BAD_FIELDS)
    line = "\t".join(fields)
    return choice(
        [line] * 40 + [None, "", line[:9], line + "\t", line + line, ",".join(fields)]
    )


def _make_customer_change(change_id: int, choice) -> dict:
    timestamps = [datetime(2025, 3, 9, 2, 30) + timedelta(n) for n in range(25)]
    fixed_attributes = {"name": "Ob", "dob": None, "address": "3 Way", "gender": "F"}
    return {
        "change_id": change_id,
        "customer_id": choice(KEYS[:15] + UNKNOWN_KEYS + [-99, 77, 78] + [5] * 10),
        "changed_at": choice([None, *timestamps]),
        **choice([fixed_attributes, _make_person(choice)]),
    }
