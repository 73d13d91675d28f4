"""Tests for the additive quality model and text feature extraction."""

import math

import numpy as np
import pytest

from reelmart.llm.additive import fit_additive
from reelmart.llm.quality import (
    FEATURES,
    fit_quality_model,
    extract_text_features,
    with_quality_score,
)
from tests.llm.support import collect_by_id, documents, make_labels_df, generate_text


def fit_and_evaluate(label_fn, **options):
    x_train, x_test = np.random.default_rng(0).uniform(-1, 1, (2, 3000, 4))
    model = fit_additive(x_train, label_fn(x_train), **options)
    return model, ((model.chances(x_test) >= 0.5) == label_fn(x_test)).mean()


def test_main_effects_learn_non_monotonic_function():
    model, accuracy = fit_and_evaluate(lambda x: np.abs(x[:, 2]) < 0.4, pairs=0)
    assert accuracy > 0.98
    assert max(model.tables, key=lambda term: np.ptp(model.tables[term])) == (2,)


def test_interaction_is_learned_only_with_pairwise_term():
    def has_opposite_signs(x):
        return x[:, 1] * x[:, 3] < 0

    assert fit_and_evaluate(has_opposite_signs, pairs=0)[1] < 0.6
    model, accuracy = fit_and_evaluate(has_opposite_signs, pairs=1)
    assert (1, 3) in model.tables and accuracy > 0.95


def test_features_match_hand_computed_values():
    empty_features, features, _ = extract_text_features(
        [b"", b"Go go ##\nGo go ##\nHello 7.", b"x"]
    )
    assert not empty_features.any()
    expected = {
        "upper_case": 3 / 26,
        "symbols": 4 / 26,
        "log_word_count": math.log(7),
        "short_words": 5 / 6,
        "distinct_words": 3 / 6,
        "commonest_word_share": 4 / 6,
        "distinct_word_pairs": 3 / 5,
        "repeated_lines": 1 / 3,
        "finished_lines": 1 / 3,
    }
    assert {name: features[FEATURES.index(name)] for name in expected} == pytest.approx(
        expected
    )


def test_detects_low_quality_text_even_after_a_clean_prefix(spark):
    # The low-quality examples are synthetic, deliberately corrupted text.
    transforms = [
        str,
        str,
        str.upper,
        lambda text: text.replace(" ", "## "),
        lambda text: text[:5] * 90,
    ]
    texts = [transforms[n % 5](generate_text(n, 20 + n)) for n in range(300)]
    labels = make_labels_df(spark, [int(n % 5 < 2) for n in range(250)])
    docs = documents(
        spark, [*texts, generate_text(1, 300) + transforms[3](generate_text(2, 30_000))]
    )
    scores = collect_by_id(
        with_quality_score(docs, fit_quality_model(docs, labels, max_documents=200)),
        "score",
    )
    assert [scores[n] >= 0.5 for n in range(250, 300)] == [
        n % 5 < 2 for n in range(250, 300)
    ]
    assert scores[300] < 0.5


@pytest.mark.parametrize(
    "marks, low, high", [([], 0.5, 0.5), ([0, 0], 0, 0.2), ([1, 1], 0.8, 1)]
)
def test_score_is_defined_when_classes_are_missing(spark, marks, low, high):
    docs = documents(spark, [generate_text(1), None, ""])
    scores = collect_by_id(
        with_quality_score(docs, fit_quality_model(docs, make_labels_df(spark, marks))),
        "score",
    )
    assert scores[1] == scores[2] and all(
        low <= score <= high for score in scores.values()
    )
