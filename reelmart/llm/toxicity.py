"""Toxicity scoring with two interpolated Kneser-Ney bigram models, one toxic and one ordinary.

For class ``c``, with discount ``D``::

    P_c(word | previous) = (contexts_c(previous word) - D) / count_c(previous) + backoff * P_c(word)
    P_c(word)            = (contexts_c(word) - D) / contexts_c(all words)      + backoff * P(word)

``contexts`` are Kneser-Ney continuation counts: the number of distinct words that precede an
n-gram. Duplicate texts do not increase them. ``P`` is estimated from the continuation counts of
both classes combined, and each ``backoff`` weight normalizes its distribution to sum to one.

A class uses its own count only for *discriminative* n-grams, which are significantly more frequent
in toxic documents. Rare or evenly distributed n-grams leave their probability mass to the shared
backoff. Otherwise sampling noise in the class vocabularies would outweigh the few informative
words. It also means that ``P`` cancels out of the likelihood ratio for all other words, so scoring
only needs a lookup table of the discriminative n-grams.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    count_if,
    exp,
    explode,
    getbit,
    greatest,
    lit,
    log,
    shiftleft,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from reelmart.llm.additive import sigmoid
from reelmart.llm.batches import (
    broadcast,
    limit_arrow_batch_size,
    find_run_starts,
    iter_text_chunks,
    with_text_columns,
)
from reelmart.llm.corpus import get_labelled_texts
from reelmart.llm.words import HashSet, TokenizedTexts, scramble
from reelmart.operators.joins import star_join
from reelmart.operators.unions import union_all
from reelmart.schema import unique_column_name
from reelmart.sources.scratch import materialize

# The "expression" column packs an n-gram as two 31-bit word ids; either may be a sentinel below.
_ANY, _START = 0, 1
_CLASSES = ("toxic", "ordinary")
# About 60 MB in each Python worker.
_MAX_BROADCAST_ROWS = 2_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Additive weights for the toxic/ordinary log-likelihood ratio, with calibration parameters.

    Each word contributes ``neutral``, plus the ``weight`` of every n-gram (``expression``) in
    ``weights`` that ends at that word.
    """

    weights: DataFrame
    neutral: float
    spread: float = 1.0
    intercept: float = 0.0
    slope: float = 1.0


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    discount: float = 0.75,
    min_evidence: float = 10.83,
    min_lift: float = 10.0,
    calibration_documents: int = 20_000,
) -> ToxicityModel:
    """Fit the model on unigram and bigram counts of all documents in ``labels`` (doc_id, label).

    An n-gram is discriminative if, by both document frequency and continuation count, its rate in
    the toxic class is at least ``min_lift`` times its rate in the ordinary class, with a G statistic
    of at least ``min_evidence`` (the default is p = 0.001). Only the probability calibration is
    fitted on a sample, of at most ``calibration_documents``. Null texts are treated as empty, and
    duplicate rows count as separate documents. Without labels every text scores 0.5, and with only
    one class, every text scores as that class.
    """
    texts = get_labelled_texts(docs, labels).select("text", "label")
    doc_counts = dict(texts.groupBy("label").count().collect())
    is_overrepresented = partial(_is_overrepresented, min_evidence, min_lift)
    doc_freq_filter = is_overrepresented(
        "documents", doc_counts.get(True, 0), doc_counts.get(False, 0)
    )
    counts = materialize(_count_ngrams(texts, doc_freq_filter))
    words = counts.filter(_previous() == _ANY)
    pairs = counts.filter(_previous() != _ANY)
    model = _build_log_ratio_model(
        words, _count_pair_contexts(texts, pairs), discount, is_overrepresented
    )
    sample = (
        _with_log_ratio(get_labelled_texts(docs, labels, calibration_documents), model)
        .groupBy("doc_id", "label")
        .agg(F.max("log_ratio").alias("log_ratio"))
        .toArrow()
        .sort_by("doc_id")
    )
    return _calibrate(model, sample["log_ratio"].to_numpy(), sample["label"].to_numpy())


def with_toxicity_score(
    docs: DataFrame, model: ToxicityModel, broadcast_weights: int = _MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add ``log_ratio``, the mean per-word log-likelihood ratio of the full text, and ``score``.

    The score is the probability that the text is toxic. Null texts and texts without words get the
    neutral ratio, and identical texts get identical scores. All rows are kept, including duplicates;
    existing columns with these names are replaced. A model with more than ``broadcast_weights``
    rows is applied in several passes.
    """
    scaled_ratio = asinh((col("log_ratio") - model.neutral) / model.spread)
    score = 1 / (1 + exp(-model.intercept - model.slope * scaled_ratio))
    return _with_log_ratio(docs, model, broadcast_weights).withColumn("score", score)


def _previous() -> Column:
    return shiftright("expression", 32)


def _last_word_id() -> Column:
    return col("expression") % 2**32


def _encode_words(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram keys ``(previous word, _ANY)`` and ``(_ANY, word)`` for each word."""
    ids = np.maximum((words.hashes >> np.uint64(33)).view(np.int64), _START + 1)
    previous = np.roll(ids, 1)
    previous[words.first[:-1][words.counts > 0]] = _START
    return previous << 32, ids


def _map_by_label(
    texts: DataFrame, count_fn: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Apply ``count_fn`` to each batch's texts by label, returning ``schema`` plus the label."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                rows = pa.record_batch(
                    count_fn(batch["text"].filter(pc.equal(batch["label"], label)))
                )
                yield rows.append_column("label", pa.repeat(label, len(rows)))

    limit_arrow_batch_size(texts.sparkSession)
    return texts.mapInArrow(map_batches, f"{schema}, label boolean")


def _count_batch_ngrams(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the occurrence count and document frequency of each unigram and bigram."""
    doc_ngrams = []
    for chunk in iter_text_chunks(texts):
        words = TokenizedTexts(chunk)
        previous, ids = _encode_words(words)
        chunk_ngrams = np.column_stack([ids, previous | ids])
        doc_ngrams += [
            np.sort(chunk_ngrams[a:b], axis=None) for a, b in pairwise(words.first)
        ]
    ngrams, counts = np.unique(np.concatenate(doc_ngrams), return_counts=True)
    distinct_per_doc = np.concatenate(
        [keys[find_run_starts(keys)] for keys in doc_ngrams]
    )
    doc_freqs = np.unique(distinct_per_doc, return_counts=True)[1]
    return {"expression": ngrams, "times": counts, "documents": doc_freqs}


def _count_batch_contexts(pairs: Broadcast, texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the distinct words that precede each bigram in ``pairs``."""
    matches = []
    for chunk in iter_text_chunks(texts):
        previous, ids = _encode_words(TokenizedTexts(chunk))
        word_idx, _ = pairs.value.find(scramble((previous | ids).view(np.uint64)))
        matches.append([previous[word_idx] | ids[word_idx], previous[word_idx - 1]])
    return dict(zip(("expression", "context"), np.unique(np.hstack(matches), axis=1)))


def _per_class_columns(name: str, column_fn: Callable[[str], Column]) -> list[Column]:
    return [column_fn(c).alias(f"{c}_{name}") for c in _CLASSES]


def _is_class(class_name: str) -> Column:
    return col("label") == (class_name == "toxic")


def _count_ngrams(texts: DataFrame, doc_freq_filter: Column) -> DataFrame:
    """Count each word's occurrences and contexts, and keep bigrams passing ``doc_freq_filter``."""

    def sum_per_class(count: str) -> list[Column]:
        return _per_class_columns(
            count, lambda c: F.sum(when(_is_class(c), col(count)).otherwise(0))
        )

    schema = "expression long, times long, documents long"
    batch_counts = _map_by_label(texts, _count_batch_ngrams, schema)
    counts = batch_counts.groupBy("expression").agg(
        *sum_per_class("times"), *sum_per_class("documents")
    )
    # Every bigram counts towards its last word. Emitting the selected ones under their own key
    # as well avoids materializing all bigrams.
    both_keys = when(
        doc_freq_filter & (_previous() > _START), array(_last_word_id(), "expression")
    )
    is_pair = _previous() != _ANY
    return (
        counts.withColumn(
            "listed_as", explode(both_keys.otherwise(array(_last_word_id())))
        )
        .groupBy("listed_as")
        .agg(
            F.max(~is_pair & doc_freq_filter).alias("stands_out"),
            count_if(is_pair).alias("contexts"),
            *_per_class_columns(
                "contexts", lambda c: count_if(is_pair & (col(f"{c}_times") > 0))
            ),
            *_per_class_columns(
                "times", lambda c: F.sum(when(is_pair, col(f"{c}_times")))
            ),
        )
        .withColumnRenamed("listed_as", "expression")
    )


def _count_pair_contexts(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute continuation counts for the given bigrams only, to avoid counting all trigrams."""

    def find_contexts(chunk: pa.Table) -> DataFrame:
        keys = np.sort(scramble(chunk["expression"].to_numpy().view(np.uint64)))
        count_fn = partial(
            _count_batch_contexts, broadcast(texts.sparkSession, HashSet(keys))
        )
        return _map_by_label(texts, count_fn, "expression long, context long")

    contexts = union_all(
        map(
            find_contexts,
            _iter_weight_chunks(pairs.select("expression"), _MAX_BROADCAST_ROWS),
        )
    )
    counts = _per_class_columns("contexts", lambda c: count_if(_is_class(c)))
    return materialize(contexts.distinct().groupBy("expression").agg(*counts))


def _is_overrepresented(
    min_evidence: float, min_lift: float, count: str, all_toxic: int, all_ordinary: int
) -> Column:
    """Return whether the toxic class's count meets the lift and G-test thresholds."""
    toxic, ordinary = (col(f"{c}_{count}") for c in _CLASSES)
    toxic_share = (all_toxic + 0.5) / (all_toxic + all_ordinary + 1)

    def g_term(observed: Column, share: float) -> Column:
        return observed * log(greatest(observed, lit(1)) / ((toxic + ordinary) * share))

    g_statistic = 2 * (g_term(toxic, toxic_share) + g_term(ordinary, 1 - toxic_share))
    meets_min_lift = toxic / toxic_share >= min_lift * ordinary / (1 - toxic_share)
    return meets_min_lift & (g_statistic >= min_evidence)


def _build_log_ratio_model(
    words: DataFrame,
    pairs: DataFrame,
    discount: float,
    is_overrepresented: Callable[..., Column],
) -> ToxicityModel:
    """Decompose the log-likelihood ratio into unigram, previous-word and bigram weights."""

    def apply_discount(name: str) -> Column:
        return greatest(col(name) - discount, lit(0.0))

    def weight_columns(
        key: Column, prob_fn: Callable[[str], Column], baseline: float = 0
    ) -> list[Column]:
        log_ratio = log(prob_fn("toxic") / prob_fn("ordinary"))
        return [key.alias("expression"), (log_ratio - baseline).alias("weight")]

    totals = words.agg(
        F.count("*").alias("words"),
        F.sum("contexts").alias("contexts"),
        *_per_class_columns("contexts", lambda c: F.sum(f"{c}_contexts")),
    ).first()
    contexts = {c: totals[f"{c}_contexts"] or 1 for c in _CLASSES}
    context_filter = is_overrepresented("contexts", *contexts.values())
    is_discriminative = col("stands_out") & context_filter
    discounted_prob = {
        c: when(is_discriminative, apply_discount(f"{c}_contexts") / contexts[c])
        for c in _CLASSES
    }
    class_mass = words.agg(
        *(F.sum(discounted_prob[c]).alias(c) for c in _CLASSES)
    ).first()
    backoff = {c: 1 - (class_mass[c] or 0) for c in _CLASSES}
    neutral = math.log(backoff["toxic"] / backoff["ordinary"])
    # Redistribute the discounted mass uniformly over the vocabulary plus one unknown word.
    pseudocount = discount * totals["words"] / (totals["words"] + 1)
    shared_prob = (apply_discount("contexts") + pseudocount) / (totals["contexts"] or 1)
    word_prob = {
        c: zeroifnull(discounted_prob[c]) + backoff[c] * shared_prob for c in _CLASSES
    }

    previous_counts = _per_class_columns(
        "seen", lambda c: greatest(f"{c}_times", lit(1))
    )
    lookups = {
        "previous": words.select(_last_word_id().alias("previous"), *previous_counts),
        "word": words.select(
            _last_word_id().alias("word"), *_per_class_columns("word", word_prob.get)
        ),
    }
    pairs = pairs.filter(context_filter).withColumns(
        {"previous": _previous(), "word": _last_word_id()}
    )
    pair_prob = _per_class_columns(
        "own", lambda c: apply_discount(f"{c}_contexts") / col(f"{c}_seen")
    )
    pairs = materialize(star_join(pairs, lookups).select("*", *pair_prob))
    pair_backoffs = pairs.groupBy("previous").agg(
        *_per_class_columns("rest", lambda c: 1 - F.sum(f"{c}_own"))
    )

    def ratio_to_backoff(c: str) -> Column:
        return 1 + col(f"{c}_own") / (col(f"{c}_rest") * col(f"{c}_word"))

    weights = [
        words.filter(is_discriminative).select(
            weight_columns(_last_word_id(), word_prob.get, baseline=neutral)
        ),
        pair_backoffs.select(
            weight_columns(shiftleft("previous", 32), lambda c: col(f"{c}_rest"))
        ),
        pairs.join(pair_backoffs, "previous").select(
            weight_columns(col("expression"), ratio_to_backoff)
        ),
    ]
    return ToxicityModel(materialize(union_all(weights)), neutral)


def _with_log_ratio(
    docs: DataFrame, model: ToxicityModel, broadcast_weights: int = _MAX_BROADCAST_ROWS
) -> DataFrame:
    delta_col = unique_column_name(docs, "share")
    docs = docs.withColumn("log_ratio", lit(model.neutral))
    for chunk_idx, chunk in enumerate(
        _iter_weight_chunks(model.weights, broadcast_weights)
    ):
        if chunk_idx:
            docs = materialize(docs)
        keys = scramble(chunk["expression"].to_numpy().view(np.uint64))
        order = np.argsort(keys)
        weights = chunk["weight"].to_numpy()[order]
        table = broadcast(docs.sparkSession, (HashSet(keys[order]), weights))
        docs = with_text_columns(
            docs, partial(_mean_word_weight, table), f"{delta_col} double"
        )
        docs = docs.withColumn("log_ratio", col("log_ratio") + col(delta_col)).drop(
            delta_col
        )
    return docs


def _iter_weight_chunks(
    weights: DataFrame, max_rows: int, bit: int = 0
) -> Iterator[pa.Table]:
    """Split the weights recursively on hash bits and collect chunks of at most ``max_rows``."""
    if weights.count() <= max_rows:
        yield weights.toArrow()
    else:
        for value in (0, 1):
            half = weights.filter(getbit(xxhash64("expression"), lit(bit)) == value)
            yield from _iter_weight_chunks(half, max_rows, bit + 1)


def _mean_word_weight(table: Broadcast, texts: list[bytes]) -> list[np.ndarray]:
    known_ngrams, weights = table.value
    words = TokenizedTexts(texts)
    previous, ids = _encode_words(words)
    totals = np.zeros(len(texts))
    for ngrams in (ids, previous, previous | ids):
        word_idx, weight_idx = known_ngrams.find(scramble(ngrams.view(np.uint64)))
        totals += np.bincount(words.text_of[word_idx], weights[weight_idx], len(texts))
    return [totals / np.maximum(words.counts, 1)]


def _calibrate(
    model: ToxicityModel, ratios: np.ndarray, labels: np.ndarray
) -> ToxicityModel:
    """Fit an increasing logistic curve. A weak prior keeps it finite on few or separable labels."""
    spread = np.abs(ratios - model.neutral).sum() / max(len(ratios), 1) or 1.0
    features = np.column_stack(
        [np.ones(len(ratios)), np.arcsinh((ratios - model.neutral) / spread)]
    )
    prior_mean = np.array([0.0, 2.0])
    prior_precision = np.array([0.01, 0.1])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(features @ coefs)
        gradient = features.T @ (probs - labels) + prior_precision * (
            coefs - prior_mean
        )
        hessian = (features.T * probs * (1 - probs)) @ features + np.diag(
            prior_precision
        )
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(np.abs(step).max(), 1)
    intercept, slope = coefs.tolist()
    return replace(
        model, spread=float(spread), intercept=intercept, slope=max(slope, 0.01)
    )
