"""Streams give the batch answer whatever the arrival order, and across stops and restarts."""

import os
import random
import threading
import time
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelmart import open_warehouse
from reelmart.catalog import JOB_GROUPS
from reelmart.loads.compaction import compact_fact_table
from reelmart.loads.fact_text import QUARANTINE_TABLE, quarantine_fact_text
from reelmart.schema import DIMENSION_KEYS, FACT_TABLE, KEY, SOURCE_SCHEMAS, struct
from reelmart.sources.snapshots import SnapshotTable
from reelmart.streaming.ingest import (
    stream_fact_text_ingest,
    stream_unique_transactions,
)
from reelmart.streaming.spells import stream_customer_spells
from reelmart.streaming.totals import stream_arrival_monitor, stream_cinema_leaderboard
from tests.support import (
    assert_matches_definition,
    make_calendar,
    collect_rows,
    make_sale,
    write_rows,
)


def write_inbox_file(source: Path, name: str, rows, days_ago: int = 0) -> None:
    inbox = source / f"{name}.parquet"
    write_rows(inbox / "_arriving", name, rows)
    os.utime(inbox / "_arriving", (time.time() - days_ago * 86_400,) * 2)
    (inbox / "_arriving").rename(inbox / f"{len(list(inbox.iterdir()))}.parquet")


@pytest.fixture
def source(tmp_path):
    folder = tmp_path / "source"
    write_rows(folder / "date_dt.parquet", "date_dt", make_calendar())
    return folder


@pytest.mark.parametrize("job", JOB_GROUPS["Streams"], ids=lambda job: job.__name__)
def test_shuffled_arrivals_a_stop_after_a_commit_and_a_delivery_dated_back(
    spark, awkward, source, tmp_path, monkeypatch, job
):
    def rows(name):
        return pq.read_table(f"{awkward}/{name}.parquet").to_pylist()

    for name in DIMENSION_KEYS:
        write_rows(source / f"{name}.parquet", name, rows(name))
    table = "fact_text_lines" if job is stream_fact_text_ingest else FACT_TABLE
    arrivals = rows(table)
    random.Random(2).shuffle(arrivals)
    target = str(tmp_path / "target")
    commit = SnapshotTable._commit

    def stop_after_second_batch(self, folder, superseded, progress):
        commit(self, folder, superseded, progress)
        if progress["batch"] == 1:
            raise RuntimeError("simulated stop")

    write_inbox_file(source, table, arrivals[0::3])
    write_inbox_file(source, table, arrivals[1::3])
    with monkeypatch.context() as patch:
        patch.setattr(SnapshotTable, "_commit", stop_after_second_batch)
        for _ in range(2 if job is stream_fact_text_ingest else 1):
            with pytest.raises(StreamingQueryException, match="simulated stop"):
                job(spark, source, target, files_per_batch=1)
    write_inbox_file(source, table, arrivals[2::3], days_ago=10)
    assert_matches_definition(job, job(spark, source, target), awkward)
    if job is stream_fact_text_ingest:
        malformed = SnapshotTable(spark, f"{target}/{QUARANTINE_TABLE}").read()
        assert_matches_definition(quarantine_fact_text, malformed, awkward)


def test_a_late_sale_joins_two_spells_across_new_year(spark, source, tmp_path):
    def spells(*days):
        write_inbox_file(
            source,
            FACT_TABLE,
            [make_sale(number, day) for number, day in enumerate(days)],
        )
        found = stream_customer_spells(
            spark, source, str(tmp_path / "target")
        ).collect()
        return sorted(
            (str(row.first_date), str(row.last_date), row.txn_count) for row in found
        )

    assert len(spells("2015-06-01", "2017-12-15", "2018-02-13", "2018-03-16")) == 4
    assert spells("2018-01-14") == [
        ("2015-06-01", "2015-06-01", 1),
        ("2017-12-15", "2018-02-13", 3),
        ("2018-03-16", "2018-03-16", 1),
    ]


def test_a_restart_that_would_corrupt_the_table_is_refused(spark, source, tmp_path):
    write_inbox_file(source, FACT_TABLE, [make_sale(1)])
    written_earlier = SnapshotTable(
        spark, str(tmp_path / "customer_spells"), struct(id=KEY)
    )
    written_earlier.replace(spark.range(1), batch=5, max_gap_days=30)
    with pytest.raises(ValueError, match="30 days"):
        stream_customer_spells(spark, source, str(tmp_path), max_gap_days=10)
    with pytest.raises(StreamingQueryException, match="checkpoint is behind"):
        stream_customer_spells(spark, source, str(tmp_path))


def test_a_refund_takes_a_cinema_off_the_board_of_any_stream(spark, source, tmp_path):
    cinemas = [
        {"cinema_key": key, "cinema_name": name}
        for key, name in [(1, "Rex"), (2, "Lux")]
    ]
    write_rows(source / "cinema_dt.parquet", "cinema_dt", cinemas)

    def leader(*facts):
        write_inbox_file(tmp_path, FACT_TABLE, facts)
        stream = spark.readStream.schema(SOURCE_SCHEMAS[FACT_TABLE]).parquet(
            f"{tmp_path}/{FACT_TABLE}.parquet"
        )
        warehouse = open_warehouse(spark, source).replace(transaction_ft=stream)
        board = stream_cinema_leaderboard(
            spark, warehouse, str(tmp_path / "target"), n=1
        )
        return collect_rows(board.select("cinema_name", "tickets_sold"))

    assert leader(
        make_sale(1, tickets_sold=5), make_sale(2, cinema_key=2, tickets_sold=4)
    ) == [("Rex", 5)]
    assert leader(make_sale(3, tickets_sold=-2)) == [("Lux", 4)]


def test_a_single_file_is_replayed_in_several_batches_and_only_once(
    spark, tiny, tmp_path
):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    for _ in range(2):
        stream_arrival_monitor(spark, tiny, str(tmp_path))
        assert SnapshotTable(spark, str(tmp_path / "daily_arrivals")).version == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions


def test_a_single_file_may_grow_but_not_lose_rows(spark, source, tmp_path):
    def count(*facts):
        write_rows(source / f"{FACT_TABLE}.parquet", FACT_TABLE, facts)
        return (
            stream_arrival_monitor(spark, source, str(tmp_path / "target"))
            .first()
            .txn_count
        )

    assert count(make_sale(1)) == 1
    assert count(make_sale(2), make_sale(1), make_sale(1)) == 3
    with pytest.raises(ValueError, match="have left the source"):
        count(make_sale(1), make_sale(1), make_sale(2, price="11"))


def test_a_watched_folder_that_was_rewritten_is_not_counted_twice(
    spark, source, tmp_path
):
    write_inbox_file(source, FACT_TABLE, [make_sale(1)])
    stream_arrival_monitor(spark, source, str(tmp_path / "target"))
    compact_fact_table(spark, source, str(source))
    with pytest.raises(ValueError, match="has been replaced"):
        stream_arrival_monitor(spark, source, str(tmp_path / "target"))


@pytest.mark.parametrize(
    "job", [stream_fact_text_ingest, stream_unique_transactions, stream_customer_spells]
)
def test_a_batch_of_only_new_keys_rewrites_no_stored_file(spark, source, tmp_path, job):
    def files_after(key):
        line = f"1\t1\t1\t1\t1\t1\t{key}\tCard\tf\t\\N\t1\t8.0"
        write_inbox_file(
            source, "fact_text_lines", [{"line_id": key, "raw_line": line}]
        )
        write_inbox_file(source, FACT_TABLE, [make_sale(key, customer_key=key)])
        table = job(spark, source, str(tmp_path / "target"))
        assert table.count() == key
        return set(table.inputFiles())

    for name in ("customer_dt", "cinema_dt"):
        write_rows(source / f"{name}.parquet", name, [])
    assert files_after(1) < files_after(2)


def test_a_column_that_only_folder_names_hold_reaches_the_stream(spark, tiny, tmp_path):
    for name in ("date_dt", "customer_dt", "cinema_dt"):
        open_warehouse(spark, tiny)[name].write.parquet(f"{tmp_path}/{name}.parquet")
    facts = open_warehouse(spark, tiny).facts.selectExpr(
        "*", "transaction_id % 2 as till"
    )
    facts.write.parquet(
        f"{tmp_path}/{FACT_TABLE}.parquet", partitionBy=["till", "tickets_sold"]
    )
    result = stream_unique_transactions(spark, tmp_path)
    assert_matches_definition(stream_unique_transactions, result, tiny)


def test_a_running_stream_publishes_what_arrives_later(spark, source, tmp_path):
    def published_after(version):
        commits = tmp_path / "daily_arrivals" / "commits"
        deadline = time.monotonic() + 60
        while (
            len(list(commits.glob("*.json"))) < version and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        return collect_rows(SnapshotTable(spark, str(commits.parent)).read())

    write_inbox_file(source, FACT_TABLE, [make_sale(1)])
    arguments = {
        "args": (spark, source, str(tmp_path)),
        "kwargs": {"every": "100 milliseconds"},
    }
    running = threading.Thread(target=stream_arrival_monitor, daemon=True, **arguments)
    running.start()
    try:
        assert published_after(1) == [(date(2018, 6, 1), 1, 0, 0, 0, 0)]
        write_inbox_file(source, FACT_TABLE, [make_sale(2, date_key=None)])
        assert published_after(2) == [(date(2018, 6, 1), 2, 1, 0, 0, 0)]
    finally:
        for stream in spark.streams.active:
            stream.processAllAvailable()
            stream.stop()
        running.join(30)
