"""Tests for the report suite, user SQL scripts and the CLI."""

from datetime import date, datetime

import pytest

from reelmart.catalog import JOBS
from reelmart.cli import build_parser
from reelmart.loads.full import load_warehouse
from reelmart.plans.reports import director_movie_rank
from reelmart.plans.script import run_sql_script, split_statements
from reelmart.plans.suite import run_report_suite
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    query_duckdb,
    collect_rows,
    read_stored_table,
)


def test_suite_rerun_overwrites_previous_output(spark, tiny, tmp_path):
    overrides = {"top_moving_avg_weeks": {"weeks": 2, "k": 7, "year": 2024}}
    summary_df = run_report_suite(spark, tiny, str(tmp_path), parameters=overrides)
    assert summary_df.filter("report = 'top_moving_avg_weeks'").first().row_count == 7
    for row in run_report_suite(spark, tiny, str(tmp_path)).collect():
        assert_matches_definition(
            JOBS[row.report], read_stored_table(spark, tmp_path, row.report), tiny
        )


def test_suite_rejects_parameters_for_unknown_report(spark, tiny):
    with pytest.raises(ValueError, match="no report named typo"):
        run_report_suite(spark, tiny, parameters={"typo": {}})


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    statements = [
        "-- it's; fine\nselect ';', 'a'';', 'b\\';'",
        'select `a;b`, ";" /* ;\n */, 1',
    ]
    assert split_statements(";\n".join(statements) + ";; -- the end;\n") == statements


def test_sql_script_reads_stored_columns_and_writes_each_result(
    spark, awkward, tmp_path
):
    warehouse_path = str(tmp_path / "loaded")
    script_path = tmp_path / "script.sql"
    load_warehouse(spark, awkward, warehouse_path, as_of=date(2200, 1, 1))
    script_path.write_text("""
        create or replace temporary view young as
        select * from transaction_ft join date_dt using (date_key)
                      join customer_dt using (customer_key)
        where extract(year from age(full_date, dob)) <= 39;
        -- name: by_title
        select director, title, sum(total_price) from young join movie_dt using (movie_key)
        group by all;
        select distinct age_group, age_group from customer_dt where dob is not null
        """)
    summary_df = run_sql_script(
        spark, warehouse_path, str(tmp_path), script=str(script_path)
    )
    expected = collect_rows(
        director_movie_rank(spark, warehouse_path).drop("movie_rank")
    )
    assert sorted(collect_rows(summary_df)) == [
        ("by_title", 2, "director, title, sum(total_price)", len(expected)),
        ("result_03", 3, "age_group, age_group_2", 1),
    ]
    assert_same_rows(
        collect_rows(read_stored_table(spark, tmp_path, "by_title")), expected
    )
    assert collect_rows(read_stored_table(spark, tmp_path, "result_03")) == [
        ("51+", "51+")
    ]


def test_bundled_summary_script_runs_without_derived_columns(spark, tiny, tmp_path):
    assert all(
        row.row_count for row in run_sql_script(spark, tiny, str(tmp_path)).collect()
    )
    monthly_df = read_stored_table(spark, tmp_path, "monthly_sales").select(
        "year", "month", "total_sales"
    )
    expected_sql = """
        select year(full_date), month(full_date), sum(total_price)
        from transaction_ft join date_dt using (date_key) group by 1, 2
    """
    assert_same_rows(collect_rows(monthly_df), query_duckdb(tiny, expected_sql))


@pytest.mark.parametrize(
    "line, name, value",
    [
        ("top_cinemas_by_city here --years 2015 2016", "years", [2015, 2016]),
        ("top_movies_by_gender here --genders F U", "genders", ["F", "U"]),
        ("generate_warehouse there --as-of 2020-02-29", "as_of", date(2020, 2, 29)),
        (
            "refresh_weekly_sales here --until 2020-01-01T05:00",
            "until",
            datetime(2020, 1, 1, 5),
        ),
        ("recommend_movies here --no-hold-out", "hold_out", False),
        ("sample_warehouse here --fraction 0.5", "fraction", 0.5),
        (
            'run_report_suite here --parameters {"a":{"n":1}}',
            "parameters",
            {"a": {"n": 1}},
        ),
    ],
)
def test_cli_options_are_parsed_to_parameter_types(line, name, value):
    assert getattr(build_parser().parse_args(line.split()), name) == value
