"""Test maintenance jobs and reports on shared warehouse tables, across failures and reruns."""

import math
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from reelmart import open_warehouse
from reelmart.loads import compaction
from reelmart.loads.accounts import upsert_customer_dim
from reelmart.loads.dimensions import build_date_dim, open_prepared_warehouse
from reelmart.loads.fact_text import merge_fact_corrections, preview_fact_corrections
from reelmart.loads.full import load_warehouse
from reelmart.loads.members import add_dimension_members, extend_date_dim
from reelmart.loads.placeholders import add_placeholder_members
from reelmart.loads.update import update_warehouse
from reelmart.plans.cinemas import cinema_rank_by_year
from reelmart.plans.reports import cinema_sales_rank
from reelmart.schema import DIMENSION_KEYS, FACT_TABLE, STAR_TABLES
from reelmart.sources.snapshots import SnapshotTable
from tests.support import (
    assert_same_rows,
    make_calendar,
    day_key,
    query_duckdb,
    collect_rows,
    make_sale,
    read_stored_table,
    write_rows,
    write_warehouse,
)

JUNE_DATE_KEY = day_key("2018-06-01")


def line(line_id, transaction_id, price):
    fields = [
        JUNE_DATE_KEY,
        1,
        1,
        1,
        "\\N",
        1,
        transaction_id,
        "Card",
        "f",
        "\\N",
        1,
        price,
    ]
    return {"line_id": line_id, "batch_id": 1, "raw_line": "\t".join(map(str, fields))}


def make_purchase(purchase_id, day="2018-06-01", **overrides):
    natural_keys = {
        f"{name}_id": 100 for name in ("customer", "movie", "cinema", "showing")
    }
    sale_fields = {
        "sale_date": date.fromisoformat(day),
        "tickets_sold": 1,
        "unit_price": Decimal(7),
    }
    return {"purchase_id": purchase_id, **sale_fields, **natural_keys, **overrides}


def write_minimal_warehouse(path, **overrides):
    """Write a June 2018 calendar, one member (key 1, id 100) per other dimension, and one sale."""
    default_tables = {
        name: [{key: 1, key[:-3] + "id": 100}] for name, key in DIMENSION_KEYS.items()
    }
    default_tables |= {
        "date_dt": make_calendar("2018-06-01", "2018-06-30"),
        FACT_TABLE: [make_sale(5)],
    }
    return write_warehouse(path, **(default_tables | overrides))


def get_table_files(spark, path):
    return {
        name: set(open_warehouse(spark, path)[name].inputFiles())
        for name in STAR_TABLES
    }


def test_orphaned_sale_counts_in_yearly_totals_after_extending_date_dim(
    spark, tmp_path
):
    source = write_minimal_warehouse(
        tmp_path / "source",
        transaction_ft=[make_sale(1), make_sale(2, date_key=JUNE_DATE_KEY + 1)],
    )
    target = str(tmp_path / "target")
    load_warehouse(spark, source, target)
    date_range = {"first_day": date(2018, 5, 31), "last_day": date(2018, 7, 1)}
    inserted_df = extend_date_dim(spark, source, target, **date_range).filter(
        "outcome = 'inserted'"
    )
    keys = collect_rows(inserted_df.select("date_key", "date_id").orderBy("date_key"))
    assert keys == [(JUNE_DATE_KEY + 1, 20180531), (JUNE_DATE_KEY + 2, 20180701)]
    for report in (cinema_sales_rank, cinema_rank_by_year):
        assert report(spark, target).first().total_sales == 20
    assert (
        extend_date_dim(spark, source, target, **date_range)
        .filter("outcome = 'kept'")
        .count()
        == 32
    )

    build_date_dim(spark, source, target)
    assert open_warehouse(spark, target)["date_dt"].count() == 30


def test_extend_date_dim_builds_from_range_without_existing_table(spark, tmp_path):
    dates_df = extend_date_dim(
        spark, tmp_path, first_day=date(2010, 1, 1), last_day=date(2010, 1, 4)
    )
    expected = [(1, 200953), (2, 200953), (3, 200953), (4, 201001)]
    assert sorted(collect_rows(dates_df.select("date_key", "year_week"))) == expected


def test_new_members_are_inserted_with_attributes_and_existing_rows_unchanged(
    spark, tmp_path
):
    cinemas = [
        {"cinema_id": 9, "city": "Alder"},
        {"cinema_id": 9, "hall_capacity": 300},
    ]
    cinemas += [
        {"cinema_id": 100, "city": "Birch"},
        {"cinema_id": 8},
        {"city": "Cedar"},
    ]
    write_rows(tmp_path / "new/cinema_dt.parquet", "cinema_dt", cinemas)
    source = write_minimal_warehouse(tmp_path / "source")
    target = str(tmp_path / "target")
    for expected_inserts in (2, 0):
        members_df = add_dimension_members(
            spark, source, target, members=str(tmp_path / "new")
        )
        assert members_df.filter("outcome = 'inserted'").count() == expected_inserts
    assert sorted(
        collect_rows(
            open_prepared_warehouse(spark, target)["cinema_dt"].drop("state", "address")
        )
    ) == [
        (1, 100, "Cinema 100", None, None, None),
        (2, 8, "Cinema 8", None, None, None),
        (3, 9, "Cinema 9", "Alder", 300, "Large"),
    ]


def test_update_resumes_idempotently_and_retries_rejected_purchases(
    spark, tmp_path, monkeypatch
):
    source = write_minimal_warehouse(
        tmp_path / "source",
        fact_text_lines=[
            line(1, 8, "1"),
            {"line_id": 2, "batch_id": 1, "raw_line": "cut"},
        ],
        purchase_feed=[
            make_purchase(2, "2030-01-01", movie_id=101),
            make_purchase(1, customer_id=101),
        ]
        * 2,
    )
    target = str(tmp_path / "target")
    original_append = SnapshotTable.append

    def update_and_collect_facts(feed_source):
        facts_df = update_warehouse(spark, feed_source, target)
        projected_df = facts_df.select(
            "transaction_id", "purchase_id", "movie_id", "total_price"
        )
        return sorted(collect_rows(projected_df))

    def fail_after_fact_append(table, *args):
        original_append(table, *args)
        if table.path.endswith(FACT_TABLE):
            raise RuntimeError("simulated stop")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated stop"
    ):
        patch.setattr(SnapshotTable, "append", fail_after_fact_append)
        update_warehouse(spark, source, target)
    files_before = get_table_files(spark, target)
    assert update_and_collect_facts(source) == [
        (5, None, 100, 10),
        (8, None, 100, 1),
        (9, 2, 101, 7),
    ]
    assert get_table_files(spark, target) == files_before
    assert (
        read_stored_table(spark, target, "rejected_purchases").first().reason
        == "unknown_customer_id"
    )
    assert read_stored_table(spark, target, "malformed_lines").count() == 1

    next_source = write_warehouse(
        tmp_path / "later",
        customer_feed=[{"change_id": 1, "customer_id": 101}],
        fact_text_lines=[line(3, 9, "3")],
        purchase_feed=[make_purchase(2, "2030-01-01", movie_id=101)],
    )
    assert update_and_collect_facts(next_source)[2:] == [
        (9, 2, 100, 3),
        (10, 1, 100, 7),
    ]
    assert read_stored_table(spark, target, "rejected_purchases").isEmpty()
    assert spark.sql("select count(*) from transaction_ft").first() == (4,)


@pytest.mark.parametrize("warehouse", ["awkward", "empty"])
def test_compaction_preserves_rows_and_bounds_file_size_and_count(
    spark, request, tmp_path, warehouse
):
    source = request.getfixturevalue(warehouse)
    target = str(tmp_path)
    row_limit = 100
    partition_stats = collect_rows(
        compaction.compact_fact_table(spark, source, target, rows_per_file=row_limit)
    )
    yearly_totals_sql = """
        select year(full_date), count(*), sum(transaction_id), coalesce(sum(total_price), 0)
        from transaction_ft left join date_dt using (date_key) group by 1
    """
    assert_same_rows(
        [row[:4] for row in partition_stats], query_duckdb(source, yearly_totals_sql)
    )
    for year, row_count, _, _, file_count, max_file_rows in partition_stats:
        partition_dir = (
            tmp_path
            / f"{FACT_TABLE}.parquet"
            / f"txn_year={year or '__HIVE_DEFAULT_PARTITION__'}"
        )
        file_row_counts = [
            pq.read_metadata(file).num_rows for file in partition_dir.glob("*.parquet")
        ]
        assert (sum(file_row_counts), len(file_row_counts), max(file_row_counts)) == (
            row_count,
            file_count,
            max_file_rows,
        )
        assert max_file_rows <= row_limit and file_count <= 2 * math.ceil(
            row_count / row_limit
        )
    assert_same_rows(
        *(
            collect_rows(open_warehouse(spark, path).facts)
            for path in (tmp_path, source)
        )
    )


def test_compaction_of_merged_table_commits_only_if_totals_match(
    spark, tmp_path, monkeypatch
):
    warehouse_path = write_minimal_warehouse(
        tmp_path, fact_text_lines=[line(1, 6, "1")]
    )
    merge_fact_corrections(spark, warehouse_path, warehouse_path)
    files_before = get_table_files(spark, warehouse_path)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="changed the fact"
    ):
        patch.setattr(compaction, "_in_parts", lambda df, _: df.limit(1))
        compaction.compact_fact_table(spark, warehouse_path, warehouse_path)
    assert get_table_files(spark, warehouse_path) == files_before
    assert compaction.compact_fact_table(
        spark, warehouse_path, warehouse_path
    ).first() == (2018, 2, 11, 11, 1, 2)
    assert "purchase_id" in read_stored_table(spark, warehouse_path, FACT_TABLE).columns
    assert (
        merge_fact_corrections(spark, warehouse_path, warehouse_path)
        .filter("outcome = 'inserted'")
        .isEmpty()
    )
