"""Tests for the corpus pipeline on synthetic data. The benchmark item and password are fake."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from reelmart.sources.scratch import materialize
from tests.llm.support import collect_by_id, documents, generate_text
from tests.support import assert_same_rows, make_df, collect_rows

BENCHMARK_QUESTION = (
    "Which of these made up rivers flows past the made up town of Tona?"
)
CLEAN_DOCS = [
    (n, generate_text(n, 900, lang), lang, f"site {n % 3}")
    for n, lang in enumerate(["aa", "bb"] * 8)
]
DIRTY_DOCS = [
    (20, None),
    (21, ""),
    (22, "12 345 -- 6"),
    CLEAN_DOCS[0],
    (30, CLEAN_DOCS[1][1], "bb"),
    (31, CLEAN_DOCS[2][1].upper() + " tata"),
    (40, f"{generate_text(40, 20_000)} {BENCHMARK_QUESTION.lower()}"),
    (50, f"{generate_text(50)} password=made-up-value {generate_text(51)}"),
    (None, generate_text(60), None, None),
]


@pytest.fixture
def corpus(spark, tmp_path):
    benchmark = make_df(spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_affects_only_its_target_rows(spark, corpus):
    conflicting_columns = dict.fromkeys(
        ["score", "key", "n_hit", "secrets", "size", "_lane"], lit("mine")
    )
    docs = documents(spark, CLEAN_DOCS + DIRTY_DOCS).withColumns(conflicting_columns)
    expected = {row[0]: row for row in collect_rows(docs)}
    dropped_by_stage = [{20, 21, 22}, {30, 31}, {40}, set()]
    for stage_index, ((_, stage), dropped_ids) in enumerate(
        zip(corpus_pipeline.STAGES, dropped_by_stage)
    ):
        input_df, docs = docs, materialize(stage(spark, docs, corpus))
        expected = {
            doc_id: row for doc_id, row in expected.items() if doc_id not in dropped_ids
        }
        if stage is corpus_pipeline.mask_secrets:
            text = expected[50][1].replace("made-up-value", "[REDACTED]")
            expected[50] = (50, text, "aa", "web", len(text), *expected[50][5:])
        assert docs.dtypes == input_df.dtypes
        assert set(collect_rows(docs)) == set(expected.values())
        assert docs.count() == len(expected) + (stage_index == 0)

    blocks = corpus_pipeline.mix(spark, docs, corpus).toArrow().to_pylist()
    texts = collect_by_id(docs, "text")
    total_words = sum(len(text.split()) for text in texts.values())
    assert sum(len(block["text"].split()) for block in blocks) == pytest.approx(
        total_words, abs=3
    )
    for block in blocks:
        assert set(block["text"].split()) <= {
            w for doc_id in block["doc_ids"] for w in texts[doc_id].split()
        }


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.deduplicate, [1, 3]),
        (corpus_pipeline.decontaminate, [1, 2, 3, 3, None]),
        (corpus_pipeline.mask_secrets, [1, 2, 3, 3, None]),
    ],
)
def test_downstream_stages_handle_unfiltered_nulls_and_duplicates(
    spark, corpus, stage, kept
):
    docs = documents(
        spark, [(1, None), (2, ""), (3, "twice"), (3, "twice"), (None,) * 4]
    )
    rows_by_id = {row[0]: row for row in collect_rows(docs)}
    assert_same_rows(
        collect_rows(stage(spark, docs, corpus)),
        [rows_by_id[doc_id] for doc_id in kept],
    )


@pytest.mark.parametrize("rows", [[], CLEAN_DOCS[:2] * 2], ids=["empty", "repeated"])
def test_pipeline_end_to_end(spark, corpus, rows):
    documents(spark, rows).write.parquet(f"{corpus}/documents.parquet")
    blocks = corpus_pipeline.run(spark, corpus)
    assert (blocks.agg(F.sum("n_words")).first()[0] or 0) == 900 * len(set(rows))
