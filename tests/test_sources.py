"""Tests for lossless I/O and atomic writes across text, Parquet, database and snapshot tables."""

import re
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit, raise_error
from reelmart.loads.dimensions import build_date_dim
from reelmart.loads.full import load_warehouse
from reelmart.plans.reports import cinema_sales_rank, weekly_sales_moving_avg
from reelmart.schema import INT, KEY, TEXT, struct
from reelmart.sources import snapshots
from reelmart.sources.delimited import LineFormat
from reelmart.sources.files import Location
from reelmart.sources.parquet import read_table, write_table
from reelmart.sources.scratch import (
    IterationCheckpointer,
    materialize,
    scratch_root,
    short_lived_copies,
)
from reelmart.sources.snapshots import SnapshotTable, key_range_shard_expr
from tests.support import get_file_stats, make_df, collect_rows

ENTRY_SCHEMA = struct(id=KEY, value=TEXT)
LARGE_KEY = 2**30
TRICKY_TEXTS = st.lists(st.text("\\\\tnrN\t\n\r \"'é🎬", max_size=8), min_size=40)


def with_simulated_failure(df):
    return df.withColumn("value", raise_error(lit("simulated failure")).cast("string"))


def round_trip_delimited(df):
    """Return each row's encoded line, validity flag, first validation error and decoded values."""
    line_format = LineFormat(df.schema)
    line = col("line")
    parsed_cols = [
        line_format.accepts(line),
        line_format.first_fault(line),
        *line_format.decode(line).values(),
    ]
    return collect_rows(
        df.select(line_format.encode().alias("line")).select(line, *parsed_cols)
    )


@given(TRICKY_TEXTS)
@settings(max_examples=8, deadline=None, database=None)
def test_delimited_round_trip_preserves_arbitrary_text(spark, texts):
    df = make_df(
        spark, list(enumerate([*texts, None, "\\N", "\\" * 20_001 + "t"])), ENTRY_SCHEMA
    )
    decoded = round_trip_delimited(df)
    assert [row[1:] for row in decoded] == [
        (True, None, *row) for row in collect_rows(df)
    ]
    assert not any(re.search("[\n\r]", line) for line, *_ in decoded)


def test_each_type_has_canonical_encoding(spark):
    prices = [Decimal(price) for price in ("8.00", "80.50", "-0.05")]
    schema = (
        "a decimal(12,2), b decimal(12,2), c decimal(5,2), d boolean, e int, f boolean"
    )
    df = make_df(spark, [(*prices, False, -3, None)], schema)
    assert round_trip_delimited(df) == [
        ("8.0\t80.5\t-0.05\tf\t-3\t\\N", True, None, *df.first())
    ]


@pytest.mark.parametrize("kind, bits", [(INT, 32), (KEY, 64)])
def test_integer_validation_matches_type_range(spark, kind, bits):
    limit = 2 ** (bits - 1)
    boundary_values = [
        limit + step * 10**power for step in range(-9, 10) for power in range(21)
    ]
    texts = [
        f"{sign}{zeros}{abs(n)}"
        for n in boundary_values
        for sign in ("", "-")
        for zeros in ("", "000")
    ]
    lines_df = make_df(spark, zip(texts), "line string")
    line_format = LineFormat(struct(n=kind))
    valid_df = lines_df.filter(line_format.accepts(lines_df.line)).select(
        line_format.decode(lines_df.line)["n"]
    )
    assert collect_rows(valid_df) == [
        (int(text),) for text in texts if -limit <= int(text) < limit
    ]


def test_zero_padded_fields_do_not_cause_catastrophic_backtracking(spark):
    line_format = LineFormat(struct(**{f"n{index}": KEY for index in range(12)}))
    line = lit(("0" * 40 + "\t") * 11 + "x")
    validation_df = spark.range(1).select(
        line_format.accepts(line), line_format.first_fault(line)
    )
    assert validation_df.first() == (False, "n11")


def test_overwrite_backs_up_previous_table(spark, tmp_path):
    old_df = write_table(make_df(spark, [(1, "old")], ENTRY_SCHEMA), str(tmp_path), "t")
    with pytest.raises(Exception, match="simulated failure"):
        write_table(with_simulated_failure(old_df), str(tmp_path), "t")
    new_df = write_table(
        old_df.withColumn("value", concat("value", lit("er"))), str(tmp_path), "t"
    )
    assert collect_rows(new_df) == [(1, "older")]
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert collect_rows(spark.read.parquet(str(backup_dir))) == [(1, "old")]


@pytest.mark.parametrize("moves, expected", [(0, "old"), (1, "old"), (2, "new")])
def test_interrupted_overwrite_leaves_complete_table(
    spark, tmp_path, monkeypatch, moves, expected
):
    def write_value(value):
        return write_table(
            make_df(spark, [(1, value)], ENTRY_SCHEMA), str(tmp_path), "t"
        )

    write_value("old")
    remaining_moves = [Location.move_to] * moves
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(Location, "move_to", lambda *args: remaining_moves.pop()(*args))
        write_value("new")
    assert collect_rows(read_table(spark, str(tmp_path), "t")) == [(1, expected)]
    assert collect_rows(write_value("newest")) == [(1, "newest")]


def test_temporary_and_superseded_checkpoints_are_deleted(spark):
    def get_checkpoint_dir(df):
        return Location(spark, df.inputFiles()[0]).parent

    checkpointer = IterationCheckpointer()
    with short_lived_copies():
        first_dir = get_checkpoint_dir(checkpointer.materialize(spark.range(3)))
        second_dir = get_checkpoint_dir(checkpointer.materialize(spark.range(3)))
        assert not first_dir.exists() and second_dir.exists()
    assert not second_dir.exists()


def test_materialize_writes_under_scratch_root(spark):
    (file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert scratch_root(spark).path.removeprefix("file:") in file


def test_upsert_rewrites_only_affected_shards(spark, tmp_path):
    table = SnapshotTable(
        spark, str(tmp_path), ENTRY_SCHEMA, key_range_shard_expr("id")
    )
    table.replace(make_df(spark, [(1, "a"), (2, "b"), (LARGE_KEY, "c")], ENTRY_SCHEMA))
    files_before = set(table.read().inputFiles())
    table.upsert(
        make_df(spark, [(2, None), (3, "d"), (2 * LARGE_KEY, "e")], ENTRY_SCHEMA), "id"
    )
    result_df = SnapshotTable(spark, str(tmp_path)).read()
    assert dict(collect_rows(result_df)) == {
        1: "a",
        2: None,
        3: "d",
        LARGE_KEY: "c",
        2 * LARGE_KEY: "e",
    }
    unchanged_files = files_before.intersection(result_df.inputFiles())
    assert collect_rows(spark.read.parquet(*unchanged_files)) == [(LARGE_KEY, "c")]


def test_failure_before_commit_preserves_previous_snapshot(
    spark, tmp_path, monkeypatch
):
    table = SnapshotTable(spark, str(tmp_path), ENTRY_SCHEMA)
    table.replace(make_df(spark, [(1, "old")], ENTRY_SCHEMA), upto=1)
    with pytest.raises(Exception, match="simulated failure"):
        table.replace(with_simulated_failure(table.read()), upto=2)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "move_to", lambda *_: 1 / 0)
        table.replace(make_df(spark, [(1, "new")], ENTRY_SCHEMA), upto=2)
    reopened_table = SnapshotTable(spark, str(tmp_path))
    assert (collect_rows(reopened_table.read()), reopened_table.progress) == (
        [(1, "old")],
        {"upto": 1},
    )


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    writer, stale_writer = (
        SnapshotTable(spark, str(tmp_path), ENTRY_SCHEMA) for _ in range(2)
    )
    writer.replace(make_df(spark, [(1, "first")], ENTRY_SCHEMA))
    with pytest.raises(FileExistsError):
        stale_writer.replace(make_df(spark, [(1, "second")], ENTRY_SCHEMA))


def test_writer_cleans_up_only_its_own_files(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), ENTRY_SCHEMA).replace(
        make_df(spark, [(0, "earlier")], ENTRY_SCHEMA)
    )
    stats_before = get_file_stats(tmp_path)
    table = SnapshotTable(spark, str(tmp_path))
    for row_id in range(4):
        table.replace(make_df(spark, [(row_id, "later")], ENTRY_SCHEMA))
    assert stats_before.items() <= get_file_stats(tmp_path).items()
    assert len(list(tmp_path.glob("rows-*"))) == 3


def test_repeated_appends_trigger_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_FOLDERS_PER_SHARD", 2)
    table = SnapshotTable(spark, str(tmp_path), ENTRY_SCHEMA)
    for row_id in range(5):
        table.append(make_df(spark, [(row_id, "x")], ENTRY_SCHEMA), shards=[0])
    assert sorted(collect_rows(table.read())) == [(row_id, "x") for row_id in range(5)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2
