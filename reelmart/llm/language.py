"""Language identification with a small convolutional network over UTF-8 bytes.

Each text is split into fixed-length windows. Their bytes are embedded, convolved with filters of
several widths, max-pooled and passed to a softmax over the languages (following Kim, EMNLP 2014).
Byte-level input requires no tokenizer or list of scripts.

A softmax over only the known languages would confidently assign any text to one of them. A final
unknown-language class is therefore trained on synthetic windows with randomly substituted letters.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from reelmart.llm.batches import with_text_columns
from reelmart.llm.corpus import nest_original_row, uniform_hash
from reelmart.operators.joins import lookup_join
from reelmart.operators.ranking import top_n_per_group
from reelmart.sources.scratch import materialize

UNDETERMINED = "und"

_EMBEDDING_SIZE = 8
# Sized so that a batch's feature maps fit in the CPU cache.
_BATCH_WINDOWS = 32
# Number of synthetic unknown-language windows added to each training batch.
_UNKNOWN_WINDOWS_PER_BATCH = 4
_LETTER_BYTES = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
_LATIN = np.arange(ord("a"), ord("z") + 1)
# Code points from Greek to Hangul, covering the modern non-Latin scripts.
_NON_LATIN_RANGE = (0x0370, 0xD7A3)


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN weights. ``filters`` has one column per filter, zero-padded past its width."""

    languages: list[str]
    window: int
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """Extract byte patches for the widest filter, with shape (position, window, offset)."""
        max_width = len(self.filters) // _EMBEDDING_SIZE
        padded = np.full((self.window + max_width - 1, len(windows)), ord(" "), np.intp)
        padded[: self.window] = windows.T
        return np.stack(
            [padded[shift : shift + self.window] for shift in range(max_width)], axis=2
        )

    def responses(self, patches: np.ndarray) -> np.ndarray:
        """Compute all convolutions as one matrix product, with shape (position, window, filter)."""
        inputs = self.embedding.take(patches, axis=0, mode="clip").reshape(
            -1, len(self.filters)
        )
        return (inputs @ self.filters).reshape(*patches.shape[:2], -1)

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and class probabilities for max-pooled features."""
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def chances(self, windows: np.ndarray) -> np.ndarray:
        """Return each window's language probabilities, with the unknown class last."""
        batches = np.split(windows, range(_BATCH_WINDOWS, len(windows), _BATCH_WINDOWS))
        pooled = [self.responses(self.patches(batch)).max(axis=0) for batch in batches]
        return self.classify(np.concatenate(pooled))[1]


def fit_language_classifier(
    docs: DataFrame,
    *,
    per_language: int = 1_000,
    max_documents: int = 50_000,
    windows_per_document: int = 8,
    window: int = 128,
    widths: Sequence[int] = (2, 3, 4),
    filters_per_width: int = 16,
    steps_per_language: int = 250,
    seed: int = 0,
) -> ByteNetwork:
    """Train a classifier on ``text`` and ``lang``, skipping rows with no language or no letters.

    Samples by hash up to ``per_language`` distinct texts per language and ``max_documents`` in
    total, then takes up to ``windows_per_document`` evenly spaced windows from each.
    """
    texts = docs.select("text", col("lang").cast("string")).dropna(subset="lang")
    lang_counts = materialize(texts.groupBy("lang").count())
    # Downsample first so that one task receives a few times the sample size, not a whole language.
    subset = lookup_join(texts, lang_counts, ["lang"]).withColumn(
        "draw", uniform_hash("text")
    )
    subset = subset.filter(
        (col("draw") * col("count") < 3 * per_language) & _has_letter()
    )
    sampler = partial(_sample_windows, window, windows_per_document)
    deduped = with_text_columns(subset, sampler, "text binary").dropDuplicates(
        ["lang", "draw"]
    )
    sample = (
        top_n_per_group(deduped, ["lang"], "draw", per_language, "rank")
        .orderBy("rank", "lang")
        .limit(max_documents)
        .toArrow()
        .sort_by([("lang", "ascending"), ("rank", "ascending")])
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, counts = _split_into_windows(sample["text"].to_pylist(), window)
    rng = np.random.default_rng(seed)
    network = _init_network(
        languages.tolist(), window, np.repeat(widths, filters_per_width), rng
    )
    _train(
        network,
        windows,
        np.repeat(labels, counts),
        steps_per_language * len(languages),
        rng,
    )
    return network


def with_language(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the mean window probability weighted by letter count.

    Text in an unknown language is assigned the closest known language, usually with a low score.
    Ties are broken alphabetically. Null texts and texts without letters get ``und`` with score 0,
    as do all texts if the network has no trained languages. All rows are preserved, including
    duplicates; existing output columns are overwritten.
    """
    scored = with_text_columns(
        docs, partial(_predict_languages, network), "lang_pred string, score double"
    )
    return scored.withColumns(
        {
            "lang_pred": when(_has_letter(), col("lang_pred")).otherwise(UNDETERMINED),
            "score": when(_has_letter(), col("score")).otherwise(0.0),
        }
    )


def keep_languages(
    docs: DataFrame,
    network: ByteNetwork,
    languages: Sequence[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Filter to rows scoring at least ``min_score`` in one of ``languages`` (default: any).

    Rows are returned unchanged. The default threshold keeps text split evenly between two
    languages, but not three. Texts without letters are always dropped. If the network has no
    trained languages, all other rows are kept.
    """
    if not network.languages:
        return docs.filter(_has_letter())
    allowed = col("lang_pred").isin(
        list(network.languages if languages is None else languages)
    )
    scored = with_language(nest_original_row(docs), network)
    return scored.filter(allowed & (col("score") >= min_score)).select("original.*")


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _split_into_windows(
    texts: Sequence[bytes], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into space-padded windows; return the windows and the count per text."""
    counts = np.array([max(-(-len(text) // window), 1) for text in texts], int)
    padded = b"".join(text.ljust(count * window) for text, count in zip(texts, counts))
    return np.frombuffer(padded.lower(), np.uint8).reshape(-1, window), counts


def _sample_windows(window: int, at_most: int, texts: list[bytes]) -> list[list[bytes]]:
    windows, counts = _split_into_windows(texts, window)
    docs = (
        doc[_LETTER_BYTES[doc].any(axis=1)]
        for doc in np.split(windows, counts.cumsum()[:-1])
    )
    return [[doc[:: max(-(-len(doc) // at_most), 1)].tobytes() for doc in docs]]


def _predict_languages(
    network: ByteNetwork, texts: list[bytes]
) -> tuple[list[str], np.ndarray]:
    if not network.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    windows, counts = _split_into_windows(texts, network.window)
    letter_counts = np.count_nonzero(_LETTER_BYTES.take(windows), axis=1, keepdims=True)
    scores = np.add.reduceat(
        network.chances(windows) * letter_counts, counts.cumsum() - counts
    )
    known_scores = scores[:, :-1]
    predictions = [network.languages[label] for label in known_scores.argmax(axis=1)]
    return predictions, known_scores.max(axis=1) / np.maximum(scores.sum(axis=1), 1)


def _init_network(
    languages: list[str], window: int, widths: np.ndarray, rng: np.random.Generator
) -> ByteNetwork:
    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    width_mask = (
        np.arange(widths.max() * _EMBEDDING_SIZE)[:, None] < widths * _EMBEDDING_SIZE
    )
    return ByteNetwork(
        languages,
        window,
        embedding=init_weights(0.1, 256, _EMBEDDING_SIZE),
        filters=init_weights(0.2, *width_mask.shape) * width_mask,
        filter_bias=np.zeros(len(widths), np.float32),
        output=init_weights(0.1, len(widths), len(languages) + 1),
        output_bias=np.zeros(len(languages) + 1, np.float32),
    )


def _train(
    network: ByteNetwork,
    windows: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Minimize cross-entropy with Adam, sampling languages uniformly. ``labels`` must be sorted."""
    bounds = np.searchsorted(labels, np.arange(len(network.languages) + 1))
    moment1, moment2 = {}, {}
    for step in range(1, steps + 1):
        batch, targets = _sample_batch(windows, bounds, rng)
        lr = (
            0.02 * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(network, batch, targets).items():
            moment1[name] = 0.9 * moment1.get(name, 0) + 0.1 * gradient
            moment2[name] = 0.999 * moment2.get(name, 0) + 0.001 * gradient**2
            getattr(network, name)[...] -= (
                lr * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
            )


def _sample_batch(
    windows: np.ndarray, bounds: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample training windows and their labels. ``bounds`` delimits each language's windows."""
    unknown_label = len(bounds) - 1
    width = windows.shape[1]
    targets = rng.integers(
        unknown_label, size=_BATCH_WINDOWS + _UNKNOWN_WINDOWS_PER_BATCH
    )
    batch = windows[rng.integers(bounds[targets], bounds[targets + 1])]
    # Truncate about half of the windows to simulate short texts and the last window of long ones.
    lengths = rng.integers(4, 2 * width, size=(len(batch), 1))
    for row in range(_UNKNOWN_WINDOWS_PER_BATCH):
        if row % 2:
            batch[row] = _substitute_letters(
                batch[row], _sample_non_latin_alphabet(rng)
            )
        else:
            # Do not truncate: a few unusual words in a known script are too weak a signal.
            batch[row], lengths[row] = (
                _substitute_letters(batch[row], rng.permutation(_LATIN)),
                width,
            )
    targets[:_UNKNOWN_WINDOWS_PER_BATCH] = unknown_label
    return np.where(np.arange(width) < lengths, batch, ord(" ")), targets


def _sample_non_latin_alphabet(rng: np.random.Generator) -> np.ndarray:
    """Sample an alphabet of nearby code points, favouring low ranges with many small scripts."""
    start = int(np.exp(rng.uniform(*np.log(_NON_LATIN_RANGE))))
    return start + rng.integers(64, size=len(_LATIN))


def _substitute_letters(window: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """Replace each letter with one from ``alphabet``, preserving the window's byte length."""
    text = window.tobytes().decode(errors="ignore")
    letters = (ord(char) for char in set(text) if char.isalpha())
    substituted = text.translate(
        {code: int(alphabet[code % len(alphabet)]) for code in letters}
    )
    return np.frombuffer(substituted.encode().ljust(len(window)), np.uint8, len(window))


def compute_gradients(
    network: ByteNetwork, windows: np.ndarray, labels: np.ndarray
) -> dict:
    """Return the gradient of the mean cross-entropy loss for each weight array, keyed by name."""
    rows = np.arange(len(windows))
    patches = network.patches(windows)
    feature_maps = network.responses(patches)
    hidden, grad_logits = network.classify(feature_maps.max(axis=0))
    grad_logits[rows, labels] -= 1
    grad_logits /= len(windows)
    grad_pooled = (grad_logits @ network.output.T) * (hidden > 0)
    # Max pooling backpropagates only to the bytes at each filter's maximum activation.
    top_bytes = patches[feature_maps.argmax(axis=0), rows[:, None]]
    inputs = network.embedding[top_bytes].reshape(*grad_pooled.shape, -1)
    grad_input = (grad_pooled[:, :, None] * network.filters.T).reshape(
        -1, _EMBEDDING_SIZE
    )
    return {
        "embedding": np.column_stack(
            [np.bincount(top_bytes.ravel(), x, 256) for x in grad_input.T]
        ),
        "filters": np.einsum("wfi,wf->if", inputs, grad_pooled)
        * (network.filters != 0),
        "filter_bias": grad_pooled.sum(axis=0),
        "output": hidden.T @ grad_logits,
        "output_bias": grad_logits.sum(axis=0),
    }
