"""Test that high-cardinality aggregations scale partitions with input size, with the same results."""

import re

import pytest

from reelmart.definitions import get_sql_definition
from reelmart.models.recommend import recommend_movies
from reelmart.operators import sizing
from reelmart.plans.cinemas import hall_occupancy
from reelmart.session import session_settings
from tests.support import (
    assert_same_rows,
    physical_plan,
    query_duckdb,
    collect_rows,
    make_sale,
    write_warehouse,
)

SALES, ROWS_PER_TASK = 12_000, 1_000


@pytest.fixture(scope="module")
def busy(tmp_path_factory):
    """Write a warehouse with skewed sales.

    A third of the sales share one customer and screening. Every tenth sale is duplicated.
    """

    def make_skewed_sale(n):
        key_seed = n if n % 3 else 0
        keys = {
            "customer_key": key_seed % 997,
            "movie_key": n * n % 1009,
            "cinema_key": key_seed % 50,
        }
        return make_sale(
            n,
            f"{2017 + key_seed % 2}-06-{1 + key_seed % 29:02}",
            is_online=True,
            **keys,
        )

    facts = [make_skewed_sale(n) for n in range(SALES)]
    return write_warehouse(
        tmp_path_factory.mktemp("busy"),
        transaction_ft=facts + facts[::10],
        customer_dt=[{"customer_key": n} for n in range(997)],
        movie_dt=[{"movie_key": n} for n in range(1009)],
        cinema_dt=[{"cinema_key": n, "hall_capacity": 49 - n} for n in range(50)],
        showing_dt=[{"showing_key": 1}],
    )


@pytest.fixture
def in_small_tasks(spark, monkeypatch):
    def run_job(job, source):
        """Run the large-table plan; return its rows and each shuffle's keys and partition count."""
        monkeypatch.setattr(sizing, "_MAX_ROWS_PER_TASK", ROWS_PER_TASK)
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            result_df = job(spark, source)
            exchanges = re.findall(
                r"Exchange hashpartitioning\((.*), (\d+)\), ", physical_plan(result_df)
            )
            return collect_rows(result_df), [
                (keys, int(num_partitions)) for keys, num_partitions in exchanges
            ]

    return run_job


def test_recommendation_ranking_uses_bounded_partition_sizes(
    spark, busy, in_small_tasks
):
    expected = collect_rows(recommend_movies(spark, busy))
    rows, shuffles = in_small_tasks(recommend_movies, busy)
    assert_same_rows(rows, expected)
    for key in ("place", "customer_key"):
        assert (
            max(num_partitions for keys, num_partitions in shuffles if key in keys)
            > 2 * len(rows) / ROWS_PER_TASK
        )


def test_screening_aggregation_uses_bounded_partition_sizes(busy, in_small_tasks):
    rows, shuffles = in_small_tasks(hall_occupancy, busy)
    assert_same_rows(rows, query_duckdb(busy, get_sql_definition(hall_occupancy)))
    assert (
        max(num_partitions for keys, num_partitions in shuffles if "full_date" in keys)
        > SALES / ROWS_PER_TASK
    )
