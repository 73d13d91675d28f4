"""Tests for load job output, including failure recovery and idempotent reruns."""

import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from reelmart import open_warehouse
from reelmart import warehouse as warehouse_module
from reelmart.loads import accounts, extracts, fact_text
from reelmart.loads.dimensions import load_customer_dim
from reelmart.loads.full import load_warehouse
from reelmart.loads.resumable import resume_copy
from reelmart.loads.weekly import refresh_weekly_sales
from reelmart.plans.reports import top_cinemas_by_city
from reelmart.schema import (
    DIMENSION_KEYS,
    FACT_TABLE,
    LOADED_SCHEMAS,
    STAR_TABLES,
    TRANSACTION_SCHEMA,
)
from reelmart.sources.files import Location
from reelmart.sources.snapshots import SnapshotTable
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    get_file_stats,
    physical_plan,
    query_duckdb,
    collect_rows,
    make_sale,
    read_stored_table,
    write_warehouse,
)


def assert_same_facts(spark, left, right):
    assert_same_rows(
        *(collect_rows(open_warehouse(spark, path).facts) for path in (left, right))
    )


@pytest.fixture(scope="module")
def loaded(spark, awkward, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("loaded"))
    load_warehouse(spark, awkward, target, rows_per_file=500)
    return target


def test_load_preserves_all_facts_and_limits_rows_per_file(spark, awkward, loaded):
    assert_same_facts(spark, loaded, awkward)
    per_file = (
        read_stored_table(spark, loaded, FACT_TABLE)
        .groupBy("_metadata.file_path")
        .count()
    )
    assert per_file.agg(F.max("count")).first()[0] == 500
    for name in DIMENSION_KEYS:
        assert read_stored_table(spark, loaded, name).schema == LOADED_SCHEMAS[name]


def test_second_load_fails_without_modifying_target(spark, awkward, loaded):
    before = get_file_stats(loaded)
    with pytest.raises(FileExistsError):
        load_warehouse(spark, awkward, loaded)
    assert get_file_stats(loaded) == before


def test_reports_on_loaded_warehouse_prune_year_partitions(spark, loaded):
    report = top_cinemas_by_city(spark, loaded)
    assert re.search(
        r"PartitionFilters: \[\(+txn_year#\d+ >= 2014", physical_plan(report)
    )
    assert_matches_definition(top_cinemas_by_city, report, loaded)


def test_reports_on_large_unpartitioned_fact_push_down_date_filter(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "_SKIPPING_PAYS_FROM_BYTES", 0)
    report = top_cinemas_by_city(spark, sample)
    assert "GreaterThanOrEqual(date_key" in physical_plan(report)
    assert_matches_definition(top_cinemas_by_city, report, sample)
    assert top_cinemas_by_city(spark, sample, years=(1990, 1991)).isEmpty()


def test_load_can_be_retried_after_fact_table_failure(spark, tiny, tmp_path):
    target = write_warehouse(tmp_path)
    warehouse = open_warehouse(spark, tiny)
    failure = when(col("tickets_sold") == 6, raise_error(lit("simulated failure")))
    failing_df = warehouse.facts.withColumn("browser", failure.cast("string"))
    with pytest.raises(Exception, match="simulated failure"):
        load_warehouse(spark, warehouse.replace(transaction_ft=failing_df), target)
    assert_matches_definition(load_warehouse, load_warehouse(spark, tiny, target), tiny)
    assert spark.sql("select count(*), max(year_week) from date_dt").first() == (
        4748,
        202653,
    )


def test_age_groups_use_as_of_date(spark, tmp_path):
    source = write_warehouse(
        tmp_path, customer_dt=[{"customer_key": 1, "dob": date(2000, 1, 1)}]
    )
    assert load_customer_dim(spark, source).first().age_group == "21-30"
    assert (
        load_customer_dim(spark, source, as_of=date(2015, 1, 1)).first().age_group
        == "0-20"
    )


@pytest.mark.parametrize("stop_before", ["transaction_ft-1.json", "load_batch=1"])
def test_copy_resumes_after_mid_batch_interrupt(
    spark, awkward, tmp_path, monkeypatch, stop_before
):
    target = str(tmp_path)
    original_move = Location.move_to

    def move_or_interrupt(self, destination):
        if destination.name == stop_before:
            raise KeyboardInterrupt
        original_move(self, destination)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "move_to", move_or_interrupt)
        resume_copy(spark, awkward, target, fact_batches=3)
    assert collect_rows(
        read_stored_table(spark, target, FACT_TABLE).select("load_batch").distinct()
    ) == [(0,)]
    committed_files = get_file_stats(tmp_path / f"{FACT_TABLE}.parquet")

    assert resume_copy(spark, awkward, target, fact_batches=7)
    assert committed_files.items() < get_file_stats(target).items()
    copy = open_warehouse(spark, target)
    original = open_warehouse(spark, awkward)
    for name in STAR_TABLES:
        assert_same_rows(collect_rows(copy[name]), collect_rows(original[name]))

    final_files = get_file_stats(target)
    assert resume_copy(spark, awkward, target, fact_batches=3)
    assert get_file_stats(target) == final_files


def test_copy_rejects_different_source_and_unrelated_target(
    spark, awkward, tiny, tmp_path
):
    assert not resume_copy(spark, awkward, str(tmp_path), fact_batches=2, max_steps=1)
    with pytest.raises(ValueError, match="other source"):
        resume_copy(spark, tiny, str(tmp_path), fact_batches=2)
    with pytest.raises(FileExistsError):
        resume_copy(spark, tiny, awkward, fact_batches=2)


def test_fact_text_export_import_round_trip(spark, awkward, tmp_path):
    fact_text.export_fact_text(spark, awkward, str(tmp_path), rows_per_file=1000)
    folder = tmp_path / f"{FACT_TABLE}.txt"
    lines_by_file = [
        file.read_bytes().split(b"\n")[:-1] for file in sorted(folder.glob("part-*"))
    ]
    assert max(map(len, lines_by_file)) == 1000
    imported_df = fact_text.import_fact_text(
        spark, awkward, str(tmp_path), files=str(folder)
    )
    original_df = open_warehouse(spark, awkward).facts.select(*TRANSACTION_SCHEMA.names)
    assert_same_rows(
        collect_rows(imported_df.drop("line_id")), collect_rows(original_df)
    )
    exported_ids = [
        int(line.split(b"\t")[6]) for lines in lines_by_file for line in lines
    ]
    numbered_rows = sorted(
        collect_rows(imported_df.select("line_id", "transaction_id"))
    )
    assert numbered_rows == list(enumerate(exported_ids, 1))


def test_every_line_is_imported_or_quarantined(spark, awkward, tmp_path):
    facts_df = fact_text.import_fact_text(spark, awkward, str(tmp_path))
    malformed_df = read_stored_table(spark, tmp_path, fact_text.QUARANTINE_TABLE)
    assert_matches_definition(fact_text.quarantine_fact_text, malformed_df, awkward)
    ids = facts_df.select("line_id").union(malformed_df.select("line_id"))
    assert_same_rows(
        collect_rows(ids), query_duckdb(awkward, "select line_id from fact_text_lines")
    )


def test_merge_fact_corrections_is_idempotent(spark, awkward, tmp_path):
    first = collect_rows(
        fact_text.merge_fact_corrections(spark, awkward, str(tmp_path))
    )
    second = collect_rows(
        fact_text.merge_fact_corrections(spark, awkward, str(tmp_path))
    )
    assert {row[-1] for row in second} == {"kept", "replaced"}
    table = SnapshotTable(spark, str(tmp_path / FACT_TABLE))
    assert_same_rows(
        collect_rows(table.read().drop("purchase_id")), [row[:-1] for row in first]
    )
    malformed_df = read_stored_table(spark, tmp_path, fact_text.QUARANTINE_TABLE)
    assert_matches_definition(fact_text.quarantine_fact_text, malformed_df, awkward)


def test_customer_upsert_is_idempotent(spark, awkward, tmp_path):
    first = collect_rows(accounts.upsert_customer_dim(spark, awkward, str(tmp_path)))
    second = collect_rows(accounts.upsert_customer_dim(spark, awkward, str(tmp_path)))
    assert_same_rows(second, [(*row[:-1], "kept") for row in first])
    null_id_rows = query_duckdb(awkward, "from customer_feed where customer_id is null")
    assert_same_rows(
        collect_rows(read_stored_table(spark, tmp_path, accounts.REJECTED_TABLE)),
        null_id_rows,
    )


def test_customer_upsert_change_detection_is_null_safe(spark, tmp_path):
    source = write_warehouse(
        tmp_path,
        customer_dt=[
            {"customer_key": key, "customer_id": key, "name": "Ob"} for key in (-5, -4)
        ],
        customer_feed=[
            {"change_id": 1, "customer_id": -5, "name": "Ob"},
            {"change_id": 2, "customer_id": -4},
            {"change_id": 3, "customer_id": 9},
        ],
    )
    merged_df = accounts.upsert_customer_dim(spark, source).select(
        "customer_key", "outcome"
    )
    assert dict(collect_rows(merged_df)) == {-5: "kept", -4: "updated", -3: "inserted"}


def test_customer_repair_preserves_sale_to_customer_mapping(spark, awkward, tmp_path):
    accounts.repair_reloaded_customers(spark, awkward, str(tmp_path))
    sales_sql = """
        select transaction_ft.* exclude (customer_key), customer_id
        from transaction_ft left join customer_dt using (customer_key)
    """
    assert_same_rows(
        query_duckdb(tmp_path, sales_sql), query_duckdb(awkward, sales_sql)
    )
    dedup_sql = """
        select * replace (row_number() over (order by customer_id) as customer_key)
        from (select distinct on (customer_id) * from customer_dt order by customer_key)
    """
    assert_same_rows(
        query_duckdb(tmp_path, "from customer_dt"), query_duckdb(awkward, dedup_sql)
    )


def test_weekly_refresh_processes_each_fact_exactly_once(spark, tmp_path):
    source = tmp_path / "source"
    target = str(tmp_path / "target")
    late_load_time = datetime(2020, 5, 5, 12)

    def refresh(*facts, **options):
        write_warehouse(source, cinema_dt=[{"cinema_key": 1}], transaction_ft=facts)
        weekly_rows = refresh_weekly_sales(spark, source, target, **options).collect()
        return {row.year_week: (row.week_sales, row.outcome) for row in weekly_rows}

    sales = [
        make_sale(1, "2018-01-01"),
        make_sale(2, "2018-01-08", None),
        make_sale(3, "2018-07-01"),
    ]
    assert refresh(*sales) == {
        201801: (10, "kept"),
        201802: (None, "kept"),
        201826: (10, "inserted"),
    }
    assert refresh(*sales)[201826] == (10, "kept")
    late_sale = make_sale(4, "2018-01-09", "2.50", loaded_at=late_load_time)
    assert refresh(late_sale, until=late_load_time)[201802] == (None, "kept")
    assert refresh(late_sale) == {
        201801: (10, "kept"),
        201802: (Decimal("2.50"), "updated"),
        201826: (10, "kept"),
    }


def test_weekly_refresh_fails_on_new_facts_with_null_loaded_at(spark, tmp_path):
    def refresh(*facts):
        source = write_warehouse(
            tmp_path, cinema_dt=[{"cinema_key": 1}], transaction_ft=facts
        )
        return (
            refresh_weekly_sales(spark, source, str(tmp_path / "target"))
            .first()
            .txn_count
        )

    first_load = [make_sale(1), make_sale(2, loaded_at=None)]
    assert refresh(*first_load) == refresh(*first_load) == 2
    with pytest.raises(ValueError, match="without loaded_at"):
        refresh(*first_load, make_sale(3, loaded_at=None))


def test_mart_partition_overwrite_preserves_other_years(spark, tiny, tmp_path):
    def count_rows_by_year(mart_df):
        return Counter(dict(collect_rows(mart_df.groupBy("sale_year").count())))

    def get_other_partition_stats():
        files = get_file_stats(tmp_path / f"{extracts.MART_TABLE}.parquet")
        return {
            path: stats for path, stats in files.items() if "sale_year=2018" not in path
        }

    before = count_rows_by_year(extracts.wide_sales_mart(spark, tiny, str(tmp_path)))
    stats_before = get_other_partition_stats()
    warehouse = open_warehouse(spark, tiny)
    doubled = warehouse.replace(transaction_ft=warehouse.facts.union(warehouse.facts))
    after = count_rows_by_year(
        extracts.wide_sales_mart(spark, doubled, str(tmp_path), year=2018)
    )
    assert after == before + Counter({2018: before[2018]})
    emptied = warehouse.replace(transaction_ft=warehouse.facts.limit(0))
    after = count_rows_by_year(
        extracts.wide_sales_mart(spark, emptied, str(tmp_path), year=2018)
    )
    assert set(after) == set(before) - {2018}
    assert get_other_partition_stats() == stats_before


def test_sample_is_uniform_and_has_exactly_the_referenced_dimension_rows(
    spark, sample, tmp_path
):
    sampled = collect_rows(extracts.sample_warehouse(spark, sample, str(tmp_path)))
    population = query_duckdb(
        sample, "select distinct * exclude (loaded_at) from transaction_ft"
    )
    assert len(set(sampled)) == len(sampled) and set(sampled) < set(population)
    years = dict(query_duckdb(sample, "select date_key, year(full_date) from date_dt"))
    for get_stratum in (
        lambda row: 0,
        lambda row: years.get(row[1]),
        lambda row: row[4],
    ):
        sample_counts = Counter(map(get_stratum, sampled))
        for stratum, size in Counter(map(get_stratum, population)).items():
            assert abs(sample_counts[stratum] - 0.1 * size) <= 1.5 * size**0.5 + 5
    for table, key in DIMENSION_KEYS.items():
        foreign_keys = {row[TRANSACTION_SCHEMA.names.index(key)] for row in sampled}
        expected = [
            row
            for row in query_duckdb(sample, f"from {table}")
            if row[0] in foreign_keys
        ]
        assert_same_rows(query_duckdb(tmp_path, f"from {table}"), expected)


def test_larger_sample_contains_smaller_sample_after_repartition(spark, awkward):
    warehouse = open_warehouse(spark, awkward)
    repartitioned = warehouse.replace(transaction_ft=warehouse.facts.repartition(5))
    small = set(collect_rows(extracts.sample_warehouse(spark, warehouse)))
    assert small < set(
        collect_rows(extracts.sample_warehouse(spark, repartitioned, fraction=0.12))
    )
    assert small != set(
        collect_rows(extracts.sample_warehouse(spark, warehouse, seed=1))
    )
