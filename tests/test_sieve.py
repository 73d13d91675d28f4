"""Test Bloom-filtered joins for parity with plain semi- and anti-joins and low shuffle volume."""

import pytest
from pyspark.sql.functions import col

from reelmart.operators import sieve
from reelmart.operators.sieve import apply_bloom_filter, sift_for, sift_out
from reelmart.session import session_settings
from tests.support import assert_same_rows, make_df, collect_rows, count_shuffled_rows


@pytest.mark.parametrize("word_number_bits", [1, 21], ids=["overfull", "roomy"])
def test_bloom_joins_match_plain_joins_on_edge_cases(
    spark, as_if_large, monkeypatch, word_number_bits
):
    monkeypatch.setattr(sieve, "_WORD_NUMBER_BITS", word_number_bits)
    rows = [("mine", n % 300, "ab"[n % 7 % 2]) for n in range(900)] + [
        ("mine", None, "a")
    ]
    df = make_df(spark, rows, "_word string, id int, kind string")
    key_rows = [(n, "a") for n in range(0, 600, 3)] * 2 + [
        (None, "a"),
        (2**40, "b"),
        (1, None),
    ]
    keys_df = make_df(spark, key_rows, "id long, kind string")
    for right_df in (keys_df, keys_df.filter("id < 0")):
        for bloom_join, join_type in ((sift_for, "left_semi"), (sift_out, "left_anti")):
            expected_df = df.join(right_df, right_df.columns, join_type).select(
                df.columns
            )
            assert_same_rows(
                collect_rows(bloom_join(df, right_df)), collect_rows(expected_df)
            )


@pytest.mark.parametrize("sift, size", [(sift_for, 1_000), (sift_out, 99_000)])
def test_shuffles_only_candidate_rows_when_keys_are_too_large_to_broadcast(
    spark, as_if_large, sift, size
):
    df = spark.range(0, 100_000, 1, 4)
    keys_df = spark.range(0, 100_000, 100, 4)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = sift(df, keys_df)
        assert len(result_df.toArrow()) == size
        assert 1_000 <= count_shuffled_rows(result_df) < 5_000


def test_false_positive_rate_is_low_at_eight_keys_per_word(spark, monkeypatch):
    monkeypatch.setattr(sieve, "_WORD_NUMBER_BITS", 10)
    unmatched_df = spark.range(100_000).select((-1 - col("id")).alias("id"))
    assert apply_bloom_filter(unmatched_df, spark.range(8 * 2**10)).count() < 4_000
