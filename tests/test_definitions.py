"""Tests that every job with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelmart.catalog import JOBS
from reelmart.definitions import get_sql_definition
from reelmart.session import session_settings
from tests.support import assert_matches_definition, physical_plan

JOBS_WITH_SQL_DEFINITION = [
    name for name, job in JOBS.items() if get_sql_definition(job)
]

# Jobs that use a different plan when tables are too large to broadcast or to rank in one task.
SIZE_DEPENDENT_JOBS = """
    director_movie_rank top_movies_by_gender load_transaction_fact wide_sales_mart
    upsert_customer_dim repair_reloaded_customers customer_spend_rank weekly_box_office_chart
    cast_sales_rank movies_bought_together sales_with_customer_history top_customers_by_city
    regional_sales_rollup customer_identity_groups customer_moving_avg_spend label_variant_audit
    preview_fact_corrections update_warehouse add_placeholder_members stream_unique_transactions
    stream_fact_text_ingest stream_customer_spells
""".split()

# Jobs that handle times of day, or values that overflow or fail to parse.
CONFIG_SENSITIVE_JOBS = """
    build_date_dim refresh_weekly_sales customer_dim_history stream_arrival_monitor
    load_transaction_fact import_fact_text fact_rule_audit extend_date_dim
""".split()


def check(spark, name, folder):
    result = JOBS[name](spark, folder)
    plan = physical_plan(result)
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
    assert_matches_definition(JOBS[name], result, folder)


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected checks concurrently, since one job on tables this small leaves cores idle."""
    tests = (item for item in request.session.items if "outcomes" in item.fixturenames)
    cases = [
        (test.callspec.params["warehouse"], test.callspec.params["name"])
        for test in tests
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            (warehouse, name): pool.submit(
                check, spark, name, request.getfixturevalue(warehouse)
            )
            for warehouse, name in cases
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
@pytest.mark.parametrize("warehouse", ["sample", "awkward", "empty"])
def test_job_matches_sql_definition(outcomes, warehouse, name):
    outcomes[warehouse, name].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_large_table_plan_matches_sql_definition(spark, as_if_large, awkward, name):
    check(spark, name, awkward)


@pytest.mark.parametrize("name", CONFIG_SENSITIVE_JOBS)
def test_results_are_independent_of_time_zone_and_ansi_mode(spark, awkward, name):
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ansi.enabled": "false",
    }
    with session_settings(spark, settings):
        check(spark, name, awkward)
