"""Tests for the byte-level language classifier: gradients, held-out accuracy and filtering."""

import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from reelmart.llm.corpus import in_fold, read_corpus
from reelmart.llm.language import (
    fit_language_classifier,
    compute_gradients,
    keep_languages,
    with_language,
)
from reelmart.llm.queries import identify_languages
from tests.llm.support import SYLLABLES, collect_by_id, documents, generate_text
from tests.support import collect_rows


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, generate_text(n, 60, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    return documents(
        spark, [*rows, (90, None, "dd"), (91, "42", "dd"), (92, generate_text(0), None)]
    )


@pytest.fixture(scope="module")
def network(training):
    return fit_language_classifier(training, steps_per_language=60)


def test_training_is_deterministic_and_preserves_filter_widths(training, network):
    retrained = fit_language_classifier(
        training.union(training).repartition(4), steps_per_language=60
    )
    assert retrained.languages == network.languages == ["aa", "bb", "cc"]
    assert np.array_equal(retrained.filters, network.filters)
    assert set(np.count_nonzero(network.filters, axis=0) // 8) == {2, 3, 4}


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    windows = rng.integers(256, size=(6, network.window))
    labels = np.arange(6) % 3
    param_names = list(compute_gradients(network, windows, labels))
    model_fp64 = replace(
        network, **{name: getattr(network, name).astype(float) for name in param_names}
    )
    for name, gradient in compute_gradients(model_fp64, windows, labels).items():
        weights = getattr(model_fp64, name)
        perturbation = 1e-7 * rng.normal(size=weights.shape) * (weights != 0)
        plus, minus = (
            replace(model_fp64, **{name: weights + sign * perturbation})
            for sign in (1, -1)
        )
        loss_delta = np.log(minus.chances(windows) / plus.chances(windows))[
            np.arange(6), labels
        ].mean()
        assert loss_delta / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, network):
    mostly_cc = generate_text(1, 500, "aa") + generate_text(2, 20_000, "cc")
    texts = [
        mostly_cc,
        generate_text(77, 30, "aa").upper(),
        generate_text(78, 6, "bb"),
        None,
        "",
        "12 – 🎬",
    ]
    predictions = with_language(documents(spark, texts), network)
    assert list(collect_by_id(predictions, "lang_pred").values()) == [
        "cc",
        "aa",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert [round(score) for score in collect_by_id(predictions, "score").values()] == [
        1,
        1,
        1,
        0,
        0,
        0,
    ]


def test_filter_drops_trilingual_texts_and_unselected_languages(spark, network):
    segments = (
        generate_text(5, 900, lang).encode()[:3000].decode(errors="ignore")
        for lang in SYLLABLES
    )
    docs = documents(
        spark,
        [generate_text(70), generate_text(71, lang="bb"), "".join(segments), None],
    )
    assert set(collect_by_id(keep_languages(docs, network), "text")) == {0, 1}
    assert set(collect_by_id(keep_languages(docs, network, ["bb"]), "text")) == {1}


def test_filter_keeps_evenly_split_bilingual_texts(spark, network):
    texts = [
        generate_text(n, 200, "aa")[: 560 + 5 * n] + generate_text(n, 200, "bb")[:500]
        for n in range(40)
    ]
    assert keep_languages(documents(spark, texts), network).count() == len(texts)


def test_unseen_languages_score_low_and_are_filtered_out(spark, network):
    unseen_texts = [
        "今天天气很好，我们去公园。",
        "Αυτό είναι ένα απλό κείμενο. ",
        "هذا نص عربي بسيط. ",
    ]
    docs = documents(
        spark,
        [generate_text(70), *(text * 9 for text in [*unseen_texts, "xqzj wvyp qqjx "])],
    )
    predictions = with_language(docs, network)
    assert set(collect_by_id(predictions, "lang_pred").values()) <= set(
        network.languages
    )
    assert [score > 0.2 for score in collect_by_id(predictions, "score").values()] == [
        True
    ] + [False] * 4
    assert set(collect_by_id(keep_languages(docs, network), "text")) == {0}


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = documents(spark, [(0, "words", None), (1, "123", "aa")])
    untrained = fit_language_classifier(docs)
    assert collect_by_id(with_language(docs, untrained), "lang_pred") == {
        0: "und",
        1: "und",
    }
    assert collect_by_id(keep_languages(docs, untrained), "text") == {0: "words"}


def test_predicts_held_out_fold_without_label_leakage(spark, sample, tmp_path):
    docs = read_corpus(spark, sample)
    masked_df = docs.withColumn(
        "lang", when(in_fold(4, 2), "leak").otherwise(col("lang"))
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_rows(identify_languages(spark, str(tmp_path)))
    labels = collect_by_id(docs, "lang")
    assert len(rows) == len(labels) and {row[2] for row in rows} == set(labels.values())
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in rows
    )
    assert all(0 <= score <= 1 for *_, score in rows)
    assert (
        np.mean(
            [
                labels[doc_id] == predicted
                for doc_id, held_out, predicted, _ in rows
                if held_out
            ]
        )
        >= 0.98
    )
