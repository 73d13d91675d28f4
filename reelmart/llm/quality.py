"""Score document quality with an additive model trained on document-level text statistics."""

import string
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.additive import AdditiveModel, fit_additive
from reelmart.llm.batches import with_text_columns
from reelmart.llm.corpus import get_labelled_texts
from reelmart.llm.words import TokenizedTexts

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops_and_commas": b".,",
    "other_punctuation": b"!?;:'\"()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}

# Ordered by model feature index. Byte classes and features with plural names are ratios in [0, 1].
FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_word_count",
    "log_word_length",
    "short_words",
    "distinct_words",
    "commonest_word_share",
    "distinct_word_pairs",
    "log_line_length",
    "repeated_lines",
    "finished_lines",
)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, *, max_documents: int = 50_000, **options: float
) -> AdditiveModel:
    """Fit a quality model on up to ``max_documents`` documents found in ``labels`` (doc_id, label).

    Features are computed on the executors, so no text is collected to the driver. ``options`` are
    passed to :func:`fit_additive`. A duplicate ``doc_id`` counts once. With no labels every text
    scores 0.5, and with a single class every text is scored as that class.
    """
    texts = get_labelled_texts(docs, labels, max_documents)
    sample = (
        with_text_columns(
            texts,
            lambda batch: [list(extract_text_features(batch))],
            "features array<double>",
        )
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive(features, sample["label"].to_numpy(), **options)


def with_quality_score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace ``score``, the probability that the full text is high quality.

    Null is scored as an empty string, and identical texts get the same score. All rows are
    preserved, including duplicates.
    """

    def score_batch(texts: list[bytes]) -> list[np.ndarray]:
        return [model.chances(extract_text_features(texts))]

    return with_text_columns(docs, score_batch, "score double")


def extract_text_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return one row of ``FEATURES`` per UTF-8 text. An empty text yields all zeros."""
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    byte_freqs = byte_counts / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)
    words = TokenizedTexts(texts)
    lengths = words.ends - words.starts
    bigrams = words.window_hashes(2)
    return np.column_stack(
        [
            *(
                byte_freqs[:, list(byte_class)].sum(axis=1)
                for byte_class in _BYTE_CLASSES.values()
            ),
            -(byte_freqs * np.log2(np.where(byte_counts, byte_freqs, 1))).sum(axis=1),
            [
                _extract_word_features(
                    words.hashes[start:end],
                    bigrams[start : end - 1],
                    lengths[start:end],
                )
                for start, end in pairwise(words.first.tolist())
            ],
            [_extract_line_features(text) for text in texts],
        ]
    )


def _extract_word_features(
    hashes: np.ndarray, bigrams: np.ndarray, lengths: np.ndarray
) -> list[float]:
    n_words = len(hashes)
    if not n_words:
        return [0.0] * 6
    word_counts = np.unique(hashes, return_counts=True)[1]
    return [
        np.log1p(n_words),
        np.log(lengths.sum() / n_words),
        np.count_nonzero(lengths <= 3) / n_words,
        len(word_counts) / n_words,
        word_counts.max() / n_words,
        (np.count_nonzero(np.diff(np.sort(bigrams))) + 1) / max(len(bigrams), 1),
    ]


def _extract_line_features(text: bytes) -> list[float]:
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    if not lines:
        return [0.0] * 3
    total_bytes = sum(map(len, lines))
    return [
        np.log(total_bytes / len(lines)),
        1 - sum(map(len, set(lines))) / total_bytes,
        sum(line[-1] in b'.!?"' for line in lines) / len(lines),
    ]
