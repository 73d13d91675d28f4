"""Tests for tokenization and array expressions against pure-Python reference implementations."""

import random
import re
from itertools import accumulate, groupby

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from reelmart.llm import corpus
from reelmart.llm.arrays import replace_spans, cumulative_sums, split_before
from reelmart.llm.batches import iter_text_chunks
from reelmart.llm.words import TokenizedTexts
from tests.llm.support import documents, make_labels_df
from tests.support import make_df, physical_plan, collect_rows

WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")


@given(st.lists(st.text("aAb1 .\nÉé🎬_", max_size=60), min_size=1, max_size=5))
@settings(deadline=None, database=None)
def test_token_offsets_match_regex_and_hashes_map_one_to_one(texts):
    tokenized = TokenizedTexts([text.encode() for text in texts])
    matches_by_text = [list(WORD_PATTERN.finditer(text)) for text in texts]
    assert tokenized.counts.tolist() == list(map(len, matches_by_text))
    for text_index, matches in enumerate(matches_by_text):
        if matches:
            token_ranges = [
                (i, i + 1) for i in range(*tokenized.first[text_index : text_index + 2])
            ]
            assert tokenized.spans(text_index, token_ranges) == [
                list(match.span()) for match in matches
            ]
    tokens = [
        match[0].encode().lower() for matches in matches_by_text for match in matches
    ]
    assert (
        len(set(tokens))
        == len(set(tokenized.hashes))
        == len(set(zip(tokens, tokenized.hashes)))
    )


def test_chunking_keeps_every_text_intact():
    texts = ["a" * 500, None, "", "é" * 90] * 5
    chunks = list(iter_text_chunks(pa.array(texts), piece_bytes=300))
    assert len(chunks) > 5
    assert sum(chunks, []) == [(text or "").encode() for text in texts]
    assert not list(iter_text_chunks(pa.array([], pa.string())))


def test_cumulative_sums_and_split_before_across_array_lengths(spark):
    arrays = [random.Random(size).choices(range(3), k=size) for size in range(35)]
    runs = split_before(col("numbers"), lambda previous, current: previous != current)
    df = make_df(spark, zip(arrays), "numbers array<int>")
    assert collect_rows(df.select(cumulative_sums(col("numbers")), runs)) == [
        (list(accumulate(numbers)), [list(run) for _, run in groupby(numbers)])
        for numbers in arrays
    ]


def test_overlapping_spans_are_replaced_once(spark):
    rng = random.Random(1)
    cases = [(None, [])]
    expected = [(None,)]
    for size in (1, 5, 512, 513, 3000):
        text = "".join(rng.choices("ab\n🎬", k=size))
        starts = [0, size - 1, *rng.choices(range(size), k=9)]
        spans = [(start, min(start + rng.randint(1, 90), size)) for start in starts]
        masked_chars = (
            "\0" if any(a <= n < b for a, b in spans) else c for n, c in enumerate(text)
        )
        cases.append((text, spans))
        expected.append((re.sub("\0+", "#", "".join(masked_chars)),))
    df = make_df(spark, cases, "text string, spans array<struct<start: int, end: int>>")
    assert (
        collect_rows(df.select(replace_spans(col("text"), col("spans"), "#")))
        == expected
    )


def test_label_sampling_is_bounded_and_deterministic(spark):
    docs = documents(spark, ["a"] * 300)
    labels = make_labels_df(spark, [0, 1, None] * 200)
    samples = [
        corpus.get_labelled_texts(df, labels, 50) for df in (docs, docs.repartition(5))
    ]
    baseline, repartitioned = (sorted(collect_rows(sample)) for sample in samples)
    assert baseline == repartitioned and len(baseline) == 50


def test_labels_above_broadcast_limit_use_shuffle_join(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(corpus, "_MAX_BROADCAST_LABELS", 1)
    labelled_df = corpus.get_labelled_texts(
        documents(spark, "abc"), make_labels_df(spark, [0, None, 1])
    )
    assert "Broadcast" not in physical_plan(labelled_df)
    assert sorted(collect_rows(labelled_df)) == [(0, "a", False), (2, "c", True)]
