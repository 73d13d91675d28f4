"""Tests for model accuracy against baselines on held-out data, data leakage and edge cases."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, mode

from reelmart import open_warehouse
from reelmart.models import loyalty
from reelmart.models.forecast import forecast_city_weekly_sales
from reelmart.models.loyalty import predict_customer_return, segment_customers
from reelmart.models.prices import fit_ticket_price_model
from reelmart.models.recommend import recommend_movies
from reelmart.schema import PRICE
from tests.support import (
    assert_same_rows,
    query_duckdb,
    collect_rows,
    make_sale,
    write_warehouse,
)

PURCHASES_JOIN_SQL = """
    (select distinct * from transaction_ft) join date_dt using (date_key)
    join customer_dt using (customer_key)
"""


def filter_sales_before(spark, folder, cutoff_date):
    warehouse = open_warehouse(spark, folder)
    filtered_df = warehouse.sales(date=["full_date"]).where(
        col("full_date") < cutoff_date
    )
    return warehouse.replace(transaction_ft=filtered_df.drop("full_date"))


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank()
    n_pos = labels.sum()
    return (ranks[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


@pytest.mark.parametrize(
    "job",
    [
        forecast_city_weekly_sales,
        predict_customer_return,
        segment_customers,
        recommend_movies,
        fit_ticket_price_model,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert collect_rows(job(spark, empty)) == []


@pytest.mark.parametrize("warehouse", ["sample", "awkward"])
def test_forecasts_cover_full_year_and_beat_naive_baseline(spark, request, warehouse):
    folder = request.getfixturevalue(warehouse)
    weekly_sql = """
        select city, date_trunc('week', full_date)::date, sum(total_price), min(year(full_date))
        from transaction_ft join date_dt using (date_key) join cinema_dt using (cinema_key)
        where city is not null group by 1, 2
    """
    weekly_rows = query_duckdb(folder, weekly_sql)
    sales = Counter(
        {(city, monday): total or 0 for city, monday, total, _ in weekly_rows}
    )
    cities = {city for city, *_, year in weekly_rows if year < 2026}
    mondays = [date(2026, 1, 5) + timedelta(weeks=n) for n in range(51)]
    rows = collect_rows(forecast_city_weekly_sales(spark, folder))
    expected = [
        (city, monday, sales[city, monday]) for city in cities for monday in mondays
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(0 <= forecast < float("inf") for *_, forecast in rows)
    if warehouse == "sample":
        error = sum(abs(float(actual) - forecast) for *_, actual, forecast in rows)
        naive_error = sum(
            abs(total - sales[city, day - timedelta(7)])
            for city, day, total in expected
        )
        assert error <= 0.85 * float(naive_error)


@pytest.mark.parametrize(
    "kept, price",
    [
        ("full_date not between '2025-07-01' and '2025-12-31'", "total_price"),
        ("full_date not between '2026-03-01' and '2026-08-31'", "total_price"),
        ("full_date >= '2022-04-01' and is_largest", "total_price"),
        ("full_date >= '2025-10-01'", "total_price"),
        (
            "true",
            "total_price * if(full_date in ('2025-12-01', '2026-03-02'), 5000, 1)",
        ),
    ],
    ids=[
        "closed before",
        "closed during",
        "one young city",
        "one quarter",
        "bulk bookings",
    ],
)
def test_forecasts_beat_naive_baseline_on_irregular_histories(
    spark, data_dir, kept, price
):
    warehouse = open_warehouse(spark, data_dir / "sf0.1")
    sales_df = warehouse.sales(date=["full_date", "week_start_date"], cinema=["city"])
    largest_city = sales_df.agg(mode("city")).first()[0]
    sales_df = sales_df.withColumn("is_largest", col("city") == largest_city).where(
        kept
    )
    sales_df = sales_df.withColumn("total_price", expr(price).cast(PRICE))
    weekly_rows = collect_rows(
        sales_df.groupBy("city", "week_start_date").sum("total_price")
    )
    lagged = Counter(
        {(city, day + timedelta(7)): total or 0 for city, day, total in weekly_rows}
    )
    modified_warehouse = warehouse.replace(
        transaction_ft=sales_df.select(*warehouse.facts.columns)
    )
    rows = collect_rows(forecast_city_weekly_sales(spark, modified_warehouse))
    error = sum(abs(float(actual) - forecast) for *_, actual, forecast in rows)
    naive_error = sum(abs(actual - lagged[city, day]) for city, day, actual, _ in rows)
    assert error <= 0.95 * float(naive_error)


def test_forecast_has_no_look_ahead_leakage(spark, sample):
    monday = date(2026, 1, 5)
    full_df, truncated_df = (
        forecast_city_weekly_sales(spark, source).where(
            col("week_start_date") == monday
        )
        for source in (sample, filter_sales_before(spark, sample, monday))
    )
    assert_same_rows(
        collect_rows(full_df.drop("week_sales")),
        collect_rows(truncated_df.drop("week_sales")),
    )


def test_forecast_falls_back_to_mean_for_city_with_minimal_history(spark, tmp_path):
    source = write_warehouse(
        tmp_path,
        cinema_dt=[
            {"cinema_key": 1, "city": "Alder"},
            {"cinema_key": 2, "city": "Birch"},
        ],
        transaction_ft=[
            make_sale(1, "2025-12-31", "12"),
            make_sale(2, "2026-01-01", cinema_key=2),
        ],
    )
    rows = sorted(collect_rows(forecast_city_weekly_sales(spark, source)))
    assert [row[-1] for row in rows] == pytest.approx(
        [12, 24 / 5, 8 / 5, 5 / 5] + [0] * 47
    )


@pytest.mark.parametrize("warehouse", ["sample", "awkward"])
def test_return_score_auc_meets_recency_baseline(spark, request, warehouse):
    folder = request.getfixturevalue(warehouse)
    expected_sql = f"""
        select customer_key, count(*) filter (year(full_date) < 2026),
               date '2026-01-01' - max(full_date) filter (year(full_date) < 2026),
               bool_or(year(full_date) = 2026)
        from {PURCHASES_JOIN_SQL} group by 1 having bool_or(year(full_date) = 2025)
    """
    result = predict_customer_return(spark, folder)
    assert_same_rows(
        collect_rows(result.drop("return_score")), query_duckdb(folder, expected_sql)
    )
    scored = result.toArrow().to_pandas()
    assert scored.return_score.between(0, 1).all()
    if warehouse == "sample":
        baseline_auc = area_under_curve(-scored.recency_days, scored.returned)
        assert (
            area_under_curve(scored.return_score, scored.returned)
            >= baseline_auc - 0.02
        )


def test_return_scores_respond_to_small_training_set(spark, tmp_path):
    def predict(*examples):
        facts = [(9, "2025-06-01"), *examples]
        source = write_warehouse(
            tmp_path,
            customer_dt=[{"customer_key": key} for key in range(10)],
            transaction_ft=[
                make_sale(n, day, customer_key=key)
                for n, (key, day) in enumerate(facts)
            ],
        )
        return (
            predict_customer_return(spark, source)
            .where("customer_key = 9")
            .first()
            .return_score
        )

    initial, repeat = (
        [(key, day) for key in range(3)] for day in ("2024-06-01", "2025-02-01")
    )
    assert 0 < predict(*initial) < predict() < predict(*initial, *repeat) < 1


def test_return_scores_have_no_target_leakage(spark, sample):
    sources = sample, filter_sales_before(spark, sample, date(2026, 1, 1))
    full_df, truncated_df = (
        predict_customer_return(spark, source).drop("returned") for source in sources
    )
    assert sorted(collect_rows(full_df)) == sorted(collect_rows(truncated_df))


@pytest.mark.parametrize("warehouse", ["sample", "awkward"])
def test_segments_are_compact_and_converged(spark, request, warehouse):
    folder = request.getfixturevalue(warehouse)
    expected_sql = f"""
        select customer_key, count(*), max(max(full_date)) over () - max(full_date),
               count(*) filter (is_online) / count(*)
        from {PURCHASES_JOIN_SQL} group by 1
    """
    rows = collect_rows(segment_customers(spark, folder))
    assert_same_rows([row[:-1] for row in rows], query_duckdb(folder, expected_sql))
    _, purchases, recency, online_share, labels = map(np.array, zip(*rows))
    features = np.column_stack([np.log1p(recency), np.log(purchases), online_share])
    features = (features - features.mean(0)) / features.std(0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), labels].sum() <= (features**2).sum() / 2
    )


@pytest.mark.parametrize("kinds", [1, 5, 6])
def test_segments_are_non_empty_with_few_distinct_points(
    spark, tmp_path, monkeypatch, kinds
):
    two_cluster_kmeans = loyalty.KMeans(k=2, weightCol="weight")
    monkeypatch.setattr(loyalty, "KMeans", lambda **_: two_cluster_kmeans)
    days = [date(2018, 1, 1) + timedelta(min(key, kinds - 1)) for key in range(40)]
    source = write_warehouse(
        tmp_path,
        customer_dt=[{"customer_key": key} for key in range(40)],
        transaction_ft=[
            make_sale(key, day, customer_key=key) for key, day in enumerate(days)
        ],
    )
    actual = set(
        collect_rows(segment_customers(spark, source).select("recency_days", "segment"))
    )
    assert len(actual) == kinds
    assert {segment for _, segment in actual} == set(range(min(kinds, 5)))


def get_purchase_histories(folder):
    """Return each online customer's ordered training movies and held-out movie, if any."""
    histories_sql = """
        select customer_key, list(movie_key order by last) from (
            select customer_key, movie_key, max(transaction_id) as last
            from transaction_ft join customer_dt using (customer_key)
                 join movie_dt using (movie_key)
            where is_online group by 1, 2
        ) group by 1
    """
    training = dict(query_duckdb(folder, histories_sql))
    return training, {
        key: movies.pop() for key, movies in training.items() if len(movies) >= 3
    }


@pytest.mark.parametrize(
    "warehouse, memory", [("sample", 5), ("awkward", 5), ("tiny", 3)]
)
def test_recommendations_are_top_unseen_movies_and_beat_popularity_baseline(
    spark, request, warehouse, memory
):
    if warehouse == "tiny":
        request.getfixturevalue("as_if_large")
    folder = request.getfixturevalue(warehouse)
    training, held_out = get_purchase_histories(folder)
    buyer_counts = Counter(movie for movies in training.values() for movie in movies)
    prior = {
        movie: count / buyer_counts.total() for movie, count in buyer_counts.items()
    }
    transitions = defaultdict(Counter)
    for movies in training.values():
        for lag in range(1, memory + 1):
            for earlier, later in zip(movies, movies[lag:]):
                transitions[earlier][later] += 1 / lag

    scores_by_customer = defaultdict(dict)
    recommendations_df = recommend_movies(spark, folder, memory=memory)
    for customer, rank, movie, score in sorted(collect_rows(recommendations_df)):
        scores_by_customer[customer][movie] = score
        assert rank == len(scores_by_customer[customer])
    assert set(scores_by_customer) <= set(training)
    for customer, seen in training.items():
        scores = {
            movie: transitions[seen[-1]][movie] + prior[movie]
            for movie in prior.keys() - seen
        }
        actual = scores_by_customer[customer]
        assert actual == pytest.approx({movie: scores[movie] for movie in actual})
        assert list(actual.values()) == pytest.approx(
            sorted(scores.values(), reverse=True)[:10]
        )

    if warehouse == "sample":
        popular = sorted(buyer_counts, key=lambda movie: (-buyer_counts[movie], movie))
        baseline = sum(
            movie
            in islice(
                (other for other in popular if other not in training[customer]), 10
            )
            for customer, movie in held_out.items()
        )
        assert (
            sum(
                movie in scores_by_customer[customer]
                for customer, movie in held_out.items()
            )
            > 2 * baseline
        )


@pytest.mark.parametrize("warehouse", ["tiny", "awkward"])
def test_price_model_matches_least_squares_on_all_rows(spark, request, warehouse):
    folder = request.getfixturevalue(warehouse)
    observations_sql = """
        select city, list([ln(total_price::double / tickets_sold), 1, year(full_date) - 2014,
                           (isodow(full_date) > 5)::int, is_online::int,
                           (promotion_key is not null)::int])
        from (select distinct * from transaction_ft) join date_dt using (date_key)
             join cinema_dt using (cinema_key)
        where tickets_sold > 0 and total_price > 0 and is_online is not null group by city
    """
    expected = []
    for city, rows in query_duckdb(folder, observations_sql):
        log_prices = np.array(rows)[:, 0]
        design = np.array(rows)[:, 1:]
        weights, _, rank, _ = np.linalg.lstsq(design, log_prices)
        stats = [
            *weights.tolist(),
            float(np.sqrt(np.mean((log_prices - design @ weights) ** 2))),
        ]
        can_fit = len(rows) >= 30 and rank == 5
        expected.append((city, len(rows), *(stats if can_fit else [None] * 6)))
    assert_same_rows(collect_rows(fit_ticket_price_model(spark, folder)), expected)


def test_price_model_returns_nulls_for_collinear_features(spark, tmp_path):
    days = [date(2017, 12, 1) + timedelta(n) for n in range(60)]
    facts = [
        make_sale(n, day, is_online=n % 2 == 1, promotion_key=n % 2 or None)
        for n, day in enumerate(days)
    ]
    source = write_warehouse(
        tmp_path, cinema_dt=[{"cinema_key": 1}], transaction_ft=facts
    )
    assert collect_rows(fit_ticket_price_model(spark, source)) == [
        (None, 60, *[None] * 6)
    ]
