"""Jobs that output full fact rows shuffle few of them and return the same rows as plain joins."""

from hashlib import sha256

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, nullif

from reelmart import open_warehouse
from reelmart.loads import extracts
from reelmart.loads.maintained import get_or_create_facts
from reelmart.loads.update import update_warehouse
from reelmart.operators.widening import denormalize
from reelmart.session import session_settings
from reelmart.sources.parquet import write_table
from reelmart.sources.snapshots import SnapshotTable
from reelmart.warehouse import Warehouse
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    make_calendar,
    make_df,
    collect_rows,
    make_sale,
    count_shuffled_rows,
    read_stored_table,
    write_warehouse,
)

SALES, MEMBERS = 30_000, 1_000


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory):
    """Write a warehouse with skewed customer and movie keys, duplicates and unmatched sales."""

    def get_skewed_key(n, rare_interval):
        return n % 23 + 1 if n % rare_interval else n % (MEMBERS + 50) or None

    def make_dimension_rows(name, text_column):
        # Use hash digests as synthetic text so that the values do not compress.
        digests = {
            n: sha256(str(n).encode()).hexdigest() for n in range(1, MEMBERS + 1)
        }
        return [
            {f"{name}_key": n, f"{name}_id": n, text_column: digests[n]}
            for n in digests
        ]

    facts = [
        make_sale(
            n, customer_key=get_skewed_key(n, 11), movie_key=get_skewed_key(n, 13)
        )
        for n in range(SALES)
    ]
    return write_warehouse(
        tmp_path_factory.mktemp("lopsided"),
        transaction_ft=facts + facts[::500],
        date_dt=make_calendar("2018-06-01", "2018-06-30"),
        customer_dt=make_dimension_rows("customer", "address"),
        movie_dt=make_dimension_rows("movie", "title"),
        cinema_dt=[{"cinema_key": 1, "cinema_id": 1}],
        showing_dt=[{"showing_key": 1, "showing_id": 1}],
    )


@pytest.fixture
def members_too_large(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        yield


def measure_shuffled_rows(df):
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.toArrow()
        return count_shuffled_rows(replanned_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_denormalize_matches_plain_joins_and_shuffles_few_rows(
    spark, members_too_large, lopsided, how
):
    warehouse = open_warehouse(spark, lopsided)
    customers_df = warehouse["customer_dt"].select("customer_key", "address")
    movies_df = warehouse["movie_dt"].select("movie_key", "title")
    dimensions = {"customer_key": customers_df, "movie_key": movies_df}
    expected_df = warehouse.facts.join(customers_df, "customer_key", how).join(
        movies_df, "movie_key", how
    )
    denormalized_df = denormalize(
        warehouse.facts, dimensions, dimensions if how == "left" else ()
    )
    assert_same_rows(
        collect_rows(denormalized_df.select(expected_df.columns)),
        collect_rows(expected_df),
    )
    assert measure_shuffled_rows(denormalized_df) < SALES / 2


def test_update_with_large_dimensions_matches_definition(
    spark, members_too_large, lopsided
):
    assert_matches_definition(
        update_warehouse, update_warehouse(spark, lopsided), lopsided
    )


def test_initial_fact_load_shuffles_only_duplicates(
    spark, as_if_large, lopsided, tmp_path, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        SnapshotTable, "replace", lambda table, df, shards: captured_dfs.append(df)
    )
    get_or_create_facts(spark, str(tmp_path), lopsided)
    assert sorted(collect_rows(captured_dfs[0].select("transaction_id"))) == [
        (n,) for n in range(SALES)
    ]
    assert measure_shuffled_rows(captured_dfs[0]) < SALES / 20


def test_initial_fact_load_keeps_last_line_per_transaction_id(
    spark, as_if_large, tmp_path
):
    transaction_ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    rows = [
        (key, line_id, line_id)
        for key in transaction_ids
        for line_id in (1, 3, None, 2)
    ] + [(-2, 1, 1), (1, 1, 1)]
    facts_df = make_df(
        spark, rows, "transaction_id long, line_id long, tickets_sold int"
    )
    table = get_or_create_facts(
        spark, str(tmp_path), Warehouse.of({"transaction_ft": facts_df})
    )
    deduplicated_rows = collect_rows(
        table.read().select("transaction_id", "tickets_sold")
    )
    assert_same_rows(
        deduplicated_rows, [(key, 3) for key in transaction_ids] + [(-2, 1), (1, 1)]
    )


def test_large_write_uses_concurrent_writers_without_changing_session_config(
    spark, as_if_large, tmp_path, monkeypatch
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = DataFrameWriter.parquet
    observed = []

    def parquet_spy(writer, *args, **kwargs):
        writer_conf = writer._spark.conf
        observed.extend(
            [int(writer_conf.get(config_key)) > 0, spark.conf.get(config_key)]
        )
        observed.append(writer_conf.get("spark.sql.autoBroadcastJoinThreshold"))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    df = spark.range(0, 200, 1, 1).withColumn("folder", nullif(col("id") % 40, lit(0)))
    written_df = write_table(df, str(tmp_path), "numbers", partition_by="folder")
    assert_same_rows(collect_rows(written_df), collect_rows(df))
    assert observed == [True, "0", "-1"]


def test_sales_mart_shuffles_only_sales_with_rare_dimension_keys(
    spark, members_too_large, lopsided, monkeypatch
):
    shuffled_row_counts = []

    def write_table_spy(df, *args, **kwargs):
        shuffled_row_counts.append(measure_shuffled_rows(df))
        return write_table(df, *args, **kwargs)

    monkeypatch.setattr(extracts, "write_table", write_table_spy)
    mart = extracts.wide_sales_mart(spark, lopsided)
    assert_matches_definition(extracts.wide_sales_mart, mart, lopsided)
    assert 0 < shuffled_row_counts[0] < SALES / 2


def test_large_write_works_in_streaming_micro_batch(spark, as_if_large, tmp_path):
    df = spark.range(20).withColumn("folder", col("id") % 3)
    df.write.parquet(str(tmp_path / "arrived"))

    def write_batch(batch_df, batch_id):
        write_table(batch_df, str(tmp_path), "numbers", partition_by="folder")

    stream_df = spark.readStream.schema(df.schema).parquet(str(tmp_path / "arrived"))
    stream_writer = stream_df.writeStream.foreachBatch(write_batch).trigger(
        availableNow=True
    )
    stream_writer.start(
        checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert_same_rows(
        collect_rows(read_stored_table(spark, tmp_path, "numbers")), collect_rows(df)
    )
