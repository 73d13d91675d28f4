"""Tests for benchmark overlap against its SQL definition, and for decontamination output."""

from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from reelmart.definitions import get_sql_definition
from reelmart.llm import decontamination, words
from reelmart.llm.corpus import read_corpus
from reelmart.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    with_contamination,
)
from reelmart.llm.queries import find_benchmark_overlap
from tests.llm.support import collect_by_id, documents, generate_text
from tests.support import assert_same_rows, make_df, physical_plan, collect_rows

# The benchmark items are synthetic test data.
TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (10, TWELVE_WORDS),
    (9, TWELVE_WORDS[4:]),
    (9, "Ça va?"),
    (3, None),
    (4, "?"),
    (None, "nameless"),
]
TEXTS = [
    f"🎬, {TWELVE_WORDS.upper().replace(' ', ',  ')}! Then more.",
    TWELVE_WORDS.rsplit(" ", 3)[0],
    "ten eleven twelve, Ça-va Ça va; ça va",
    generate_text(1, 60_000) + TWELVE_WORDS.rsplit(" ", 2)[0],
    "a nameless item",
    None,
    "",
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return make_df(spark, BENCHMARK_ITEMS * 2, "item_id long, text string")


@pytest.fixture(scope="module")
def odd(spark, benchmark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("overlap")
    short_texts = [text for text in TEXTS if len(text or "") < 1000]
    documents(spark, short_texts).write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("corpus", ["tiny", "odd"])
def test_overlap_matches_sql_definition_without_shuffle(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    result_df = find_benchmark_overlap(spark, corpus_dir)
    assert "Exchange" not in physical_plan(result_df)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, read_corpus(spark, corpus_dir, name).toArrow())
        expected = connection.sql(get_sql_definition(find_benchmark_overlap))
        assert result_df.columns == expected.columns
        assert_same_rows(collect_rows(result_df), expected_rows := expected.fetchall())
    assert any(contaminated for *_, contaminated in expected_rows)


def test_chunked_broadcast_matches_single_broadcast(spark, benchmark):
    docs_df = documents(spark, TEXTS)
    baseline_df = with_contamination(docs_df, benchmark)
    assert list(collect_by_id(baseline_df, "n_hit").values()) == [12, 0, 4, 10, 1, 0, 0]
    assert list(collect_by_id(baseline_df, "item_ids").values()) == [
        ["10", "9"],
        [],
        ["9"],
        ["10"],
        [],
        [],
        [],
    ]
    assert collect_by_id(baseline_df, "spans")[2] == [{"start": 19, "end": 30}]
    chunked_df = with_contamination(docs_df, benchmark, broadcast_bytes=60)
    assert collect_rows(chunked_df.orderBy("doc_id")) == collect_rows(
        baseline_df.orderBy("doc_id")
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(words, "scramble", np.zeros_like)
    index = decontamination._BenchmarkIndex(
        pa.table({"item_id": ["1"], "text": ["b c"]}), 10
    )
    texts = [b"a b c d", b"x y b", b"c"]
    _, word_spans, _, _ = decontamination._find_contamination(
        SimpleNamespace(value=index), texts
    )
    assert word_spans == [[(1, 3)], [], []]


def test_removes_contaminated_documents_or_spans(spark, benchmark):
    docs_df = documents(spark, [*TEXTS, "So: Ça nameless va."])
    assert set(collect_by_id(drop_contaminated(docs_df, benchmark), "text")) == {
        1,
        5,
        6,
    }
    assert drop_contaminated(docs_df, benchmark.limit(0)).count() == 8
    cleaned_df = cut_contaminated_spans(docs_df, benchmark)
    texts = collect_by_id(cleaned_df, "text")
    expected = {0: "🎬, ! Then more.", 1: TEXTS[1], 4: "a  item", 5: None, 7: "So: ."}
    assert {doc_id: texts[doc_id] for doc_id in expected} == expected
    assert collect_by_id(cleaned_df, "n_chars")[7] == 5
