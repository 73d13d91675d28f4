"""Tests that the scalable operators match plain windows and joins and avoid partition skew."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc_nulls_first,
    expr,
    lag,
    lead,
    lit,
    rank,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from reelmart import open_warehouse
from reelmart.operators import ordering
from reelmart.operators.frequent import find_frequent_values
from reelmart.operators.joins import lookup_join, star_join
from reelmart.operators.ordering import (
    get_latest_per_key,
    with_row_numbers,
    with_series_columns,
)
from reelmart.operators.ranking import (
    rank_within,
    top_n_per_group,
    with_ranks_and_cumulative,
)
from reelmart.operators.runs import find_gaps_and_duplicates
from reelmart.operators.series import moving_average
from reelmart.session import session_settings
from tests.support import assert_same_rows, make_df, physical_plan, collect_rows


def assert_df_equal(actual, expected):
    assert_same_rows(
        collect_rows(actual), collect_rows(expected.select(*actual.columns))
    )


def max_partition_fraction(df):
    sizes = Counter(
        partition for (partition,) in collect_rows(df.select(spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def scores(spark):
    """Return a DataFrame with a hot key, a null key, small groups, many ties and extreme values."""
    choice = random.Random(3).choice
    values = [None, 0, 0, 0, -1, 1, -(10**15), 10**15, 10**15 + 1, *range(995, 1010)]
    rows = [
        (choice(["big"] * 8 + [None, f"g{n % 40}"]), n, choice(values))
        for n in range(600)
    ]
    return make_df(spark, rows, "team string, n long, value long").repartition(5)


@pytest.mark.parametrize("hot_key", [7, None])
def test_salting_hot_key_reduces_skew_without_changing_result(
    spark, as_if_large, hot_key
):
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") % 5000)
    facts_df = spark.range(0, 60_000, 1, 32).select(key.alias("key"))
    dim_df = spark.range(4000).selectExpr("id as key", "id * 2 as value")
    unsalted_df = facts_df.join(dim_df, "key", "left")
    salted_df = star_join(facts_df, {"key": dim_df}, optional=["key"])
    assert max_partition_fraction(unsalted_df) > 0.5
    assert max_partition_fraction(salted_df) < 0.25
    assert_df_equal(salted_df, unsalted_df)


def test_salting_preserves_column_pruning(spark, as_if_large, sample):
    genders_df = (
        open_warehouse(spark, sample).sales(customer=["gender"]).select("gender")
    )
    plan = physical_plan(genders_df)
    assert "_lane" in plan and "ReadSchema: struct<customer_key:bigint>" in plan


def test_star_join_respects_broadcast_threshold(spark):
    facts_df = spark.range(10**6)
    dim_df = spark.range(1000).withColumn("label", lit("x"))
    assert "BroadcastHashJoin" in physical_plan(star_join(facts_df, {"id": dim_df}))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert "Broadcast" not in physical_plan(star_join(facts_df, {"id": dim_df}))


def test_lookup_join_matches_hot_null_keys_and_mixed_integer_types(spark, as_if_large):
    df = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, null, 'a') as label", "id % 3 as n"
    )
    lookup_df = make_df(
        spark, [(None, 0, "x"), ("a", 1, "y")], "label string, n int, found string"
    )
    joined = lookup_join(df, lookup_df, ["label", "n"], "left", nulls_match=True)
    assert "_lane" in physical_plan(joined)
    assert dict(collect_rows(joined.groupBy("found").count())) == {
        "x": 3334,
        "y": 3334,
        None: 13332,
    }


def test_row_numbers_have_no_gaps_across_partitions(spark, as_if_large):
    ids = [-(2**63), *(n**5 for n in range(-300, 300)), 2**63 - 1]
    df = make_df(spark, [(n,) for n in ids], "id long").repartition(7)
    numbered_df = with_row_numbers(df, ["id"], "number", start=2**40)
    assert sorted(collect_rows(numbered_df)) == [
        (n, index) for index, n in enumerate(ids, 2**40)
    ]


@pytest.mark.parametrize(
    "block_rows, hot", [(2, "true"), (37, "true"), (37, "team <=> 'big'")]
)
def test_series_columns_match_plain_window(
    as_if_large, scores, monkeypatch, block_rows, hot
):
    monkeypatch.setattr(ordering, "has_hot_key", lambda *_: expr(hot))

    def build_columns(window_spec):
        return {
            "recent": F.sum("value").over(window_spec.rowsBetween(-5, 0)),
            "coming": lead("value", 3).over(window_spec),
        }

    window = Window.partitionBy("team").orderBy("n")
    expected = scores.withColumns(
        {**build_columns(window), "place": row_number().over(window)}
    )
    actual = with_series_columns(
        scores,
        ["team"],
        ["n"],
        build_columns,
        back=5,
        ahead=3,
        number="place",
        block_rows=block_rows,
    )
    assert_df_equal(actual, expected)


def test_long_series_is_split_across_partitions(spark, as_if_large):
    df = spark.range(40_000).withColumn("team", lit("only"))
    result = with_series_columns(
        df,
        ["team"],
        ["id"],
        lambda w: {"before": lag("id").over(w)},
        back=1,
        block_rows=500,
    )
    assert max_partition_fraction(result.filter("before = id - 1")) < 0.25


def test_unskewed_series_use_one_shuffle_without_materialization(spark, as_if_large):
    df = spark.range(40_000).selectExpr("id", "id % 5000 as team")
    plan = physical_plan(with_series_columns(df, ["team"], ["id"], number="place"))
    assert plan.count("Exchange") == 1 and "FileScan" not in plan


@pytest.mark.parametrize("by", [["team"], []])
def test_ranks_and_cumulative_sums_match_plain_windows(as_if_large, scores, by):
    window = Window.partitionBy(*by).orderBy(desc_nulls_first("value"))
    expected = scores.withColumns(
        {
            "rank": rank().over(window),
            "dense_rank": dense_rank().over(window),
            "cumulative": zeroifnull(F.sum("value").over(window)),
        }
    )
    assert_df_equal(with_ranks_and_cumulative(scores, by, "value"), expected)


def test_top_n_is_correct_above_window_group_limit_threshold(spark, scores):
    expected = rank_within(scores, ["team"], "value", "r", dense=True).filter("r <= 4")
    assert_df_equal(top_n_per_group(scores, ["team"], "value", 4, "r"), expected)
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "3"}
    ):
        assert_df_equal(top_n_per_group(scores, ["team"], "value", 4, "r"), expected)


def test_top_n_keeps_all_ties_without_partition_skew(spark, as_if_large):
    df = spark.range(0, 60_000, 1, 32).selectExpr(
        "id", "if(id % 2 = 0, 9, -id) as value"
    )
    top_df = top_n_per_group(df, [], "value", 2, "place", large_groups=True)
    assert dict(collect_rows(top_df.groupBy("place").count())) == {1: 30_000, 2: 1}
    assert max_partition_fraction(top_df) < 0.3


def test_latest_per_key_applies_partial_limit_before_shuffle(scores):
    assert "row_number(), 1, Partial" in physical_plan(
        get_latest_per_key(scores, ["team"], ["n"])
    )


def test_gap_and_duplicate_ranges_span_block_boundaries(spark, as_if_large):
    ids = spark.range(-70_000, 140_000)
    outliers_df = make_df(spark, [(2**62,), (2**62,), (2**62,), (140_001,)], "id long")
    df = (
        ids.filter("id != -65536")
        .union(ids.filter("id between -3 and 131072"))
        .union(outliers_df)
    )
    assert sorted(collect_rows(find_gaps_and_duplicates(df, "id"))) == [
        (-65_536, -65_536, "missing", 1, 0),
        (-3, 131_072, "repeated", 131_076, 131_076),
        (140_000, 140_000, "missing", 1, 0),
        (140_002, 2**62 - 1, "missing", 2**62 - 140_002, 0),
        (2**62, 2**62, "repeated", 1, 2),
    ]


@pytest.mark.parametrize("min_share", [0.005, 0.00002])
def test_finds_frequent_values_when_cardinality_exceeds_counters(spark, min_share):
    case_sql = "case when id % 3 = 0 then -1 when id % 200 = 1 then -2 when id % 7 = 0 then null"
    df = spark.range(0, 300_000, 1, 6).selectExpr(f"{case_sql} else id end as key")
    rows_by_value = {
        row.value: row for row in find_frequent_values(df, min_share).collect()
    }
    assert set(rows_by_value) == ({-1} if min_share == 0.005 else {-1, -2})
    assert rows_by_value[-1].total_rows == 300_000
    assert rows_by_value[-1].approx_rows == pytest.approx(
        100_000, abs=30_000 * min_share
    )


def test_moving_average_rejects_zero_length(scores):
    with pytest.raises(ValueError, match="length"):
        moving_average(scores, "value", "n", 0, "average")
