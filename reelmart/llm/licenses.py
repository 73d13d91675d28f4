"""Detection of license texts and notices in documents.

Each template is winnowed to a few word-trigram fingerprints (Schleimer et al., SIGMOD 2003), which
are stored in an inverted index. Every trigram in a document is looked up in the index. Hits on one
template at similar relative offsets form a candidate, and a banded local alignment around that
offset determines the match's coverage and position. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame

from reelmart.llm.batches import broadcast, with_text_columns
from reelmart.llm.license_templates import TEMPLATES
from reelmart.llm.words import HashSet, TokenizedTexts

_NGRAM_SIZE = 3
_MAX_TEMPLATE_BYTES = 2**25
# Notices up to this many words must match exactly: one changed word can mean a different license.
_EXACT_MATCH_WORDS = 15
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_MATCH_FIELDS = (
    "license: string, coverage: double, matched_words: int, start: int, end: int"
)


class Alignment(NamedTuple):
    """A local alignment's score, matched word count and word span ``[first, after)`` in a text."""

    score: int
    matched: int
    first: int
    after: int


def with_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    min_coverage: float = 0.6,
    winnow_window: int = 4,
    band: int = 16,
) -> DataFrame:
    """Add ``licenses``, an array of all matches of the (license, text) templates in the full text.

    Each match has ``license``, ``matched_words``, ``coverage`` (fraction of the template matched),
    and ``start`` and exclusive ``end`` in code points. Matching ignores case, punctuation and line
    breaks, and tolerates edits that shift the text by up to ``band`` words. Any
    ``winnow_window + 2`` consecutive template words are guaranteed to hit the index. Templates of
    up to 15 words must match in full.

    Matches are sorted by start. Overlaps are resolved by highest alignment score, then highest
    coverage, then template order. Null and empty texts have no matches. All rows are preserved,
    including duplicates; an existing ``licenses`` column is overwritten.
    """
    if sum(len(text.encode()) for _, text in templates) > _MAX_TEMPLATE_BYTES:
        raise ValueError(
            "templates are broadcast; scan for at most 32 MiB of them at a time"
        )
    index = _TemplateIndex(templates, min_coverage, winnow_window, band)
    scan = partial(_match_licenses, broadcast(docs.sparkSession, index))
    return with_text_columns(docs, scan, f"licenses array<struct<{_MATCH_FIELDS}>>")


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct indices of each window's minimum hash, taking the rightmost on ties."""
    windows = sliding_window_view(hashes, min(window, len(hashes)))
    from_right = windows[:, ::-1].argmin(axis=1)
    return np.unique(np.arange(len(windows)) + windows.shape[1] - 1 - from_right)


def align(template: np.ndarray, text: np.ndarray, shift: int, band: int) -> Alignment:
    """Run banded Smith-Waterman, aligning template word ``i`` near text word ``i + shift``."""
    width = 2 * band + 1
    positions = np.arange(len(template))[:, None] + np.arange(width) + shift - band
    is_match = (text.take(positions, mode="clip") == template[:, None]) & (
        positions >= 0
    )
    is_match &= positions < len(text)
    match_scores = np.where(is_match, _MATCH, _MISMATCH)
    gap_penalties = _GAP * np.arange(width)
    # In band coordinates a diagonal step keeps its column, and skipping a template word moves left.
    scores = np.zeros((len(template) + 1, width + 1), int)
    for row, row_scores in enumerate(match_scores):
        best = np.maximum(
            np.maximum(scores[row, :-1] + row_scores, scores[row, 1:] + _GAP), 0
        )
        scores[row + 1, :-1] = (
            np.maximum.accumulate(best - gap_penalties) + gap_penalties
        )
    row, column = divmod(int(scores.argmax()), width + 1)
    score = int(scores[row, column])
    end = row + column + shift - band
    matched = 0
    while cell_score := scores[row, column]:
        if cell_score == scores[row - 1, column] + match_scores[row - 1, column]:
            row, matched = row - 1, matched + int(is_match[row - 1, column])
        elif cell_score == scores[row - 1, column + 1] + _GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return Alignment(score, matched, row + column + shift - band, end)


class _TemplateIndex:
    """Inverted index from winnowed trigram hashes to (template, word offset) postings."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_coverage: float,
        window: int,
        band: int,
    ):
        words = TokenizedTexts([text.encode() for _, text in templates])
        if not templates or words.counts.min() < _NGRAM_SIZE:
            raise ValueError(
                f"there must be templates, each of at least {_NGRAM_SIZE} words"
            )
        self.band = band
        self.licenses = [name for name, _ in templates]
        self.words = np.split(words.hashes, words.first[1:-1])
        min_words = np.minimum(words.counts, _EXACT_MATCH_WORDS)
        self.words_needed = np.maximum(min_words, min_coverage * words.counts)
        ngrams = words.window_hashes(_NGRAM_SIZE)
        bounds = zip(words.first, words.first[1:] - _NGRAM_SIZE + 1)
        positions = np.concatenate(
            [lo + winnow(ngrams[lo:hi], window) for lo, hi in bounds]
        )
        positions = positions[np.argsort(ngrams[positions])]
        template_ids = words.text_of[positions]
        self.hashes = HashSet(ngrams[positions])
        self.postings = np.column_stack(
            [template_ids, positions - words.first[template_ids]]
        )
        # Expected fraction of trigrams left intact by random edits; require hits on half of them.
        intact_ratio = (self.words_needed / words.counts) ** _NGRAM_SIZE
        self.hits_needed = np.maximum(
            np.floor(np.bincount(template_ids) * intact_ratio / 2), 1
        )

    def matches(
        self, text: np.ndarray, hits: list[tuple[int, int]]
    ) -> list[tuple[int, Alignment]]:
        """Return non-overlapping (template, alignment) pairs from word hashes and index hits."""
        hit_offsets = defaultdict(lambda: defaultdict(set))
        for position, slot in hits:
            for template, offset in self.postings[self.hashes.places(slot)].tolist():
                hit_offsets[template][position - offset].add(offset)
        candidates = [
            (template, alignment)
            for template, by_shift in hit_offsets.items()
            for alignment in self._align_candidates(template, text, by_shift)
            if alignment.matched >= self.words_needed[template]
        ]
        candidates.sort(
            key=lambda c: (-c[1].score, -c[1].matched / len(self.words[c[0]]), c)
        )
        covered, selected = np.zeros(len(text), bool), []
        for template, alignment in candidates:
            if not covered[alignment.first : alignment.after].any():
                covered[alignment.first : alignment.after] = True
                selected.append((template, alignment))
        return sorted(selected, key=lambda match: match[1].first)

    def _align_candidates(
        self, template: int, text: np.ndarray, by_shift: dict[int, set[int]]
    ) -> Iterator[Alignment]:
        """Yield one alignment per band with enough fingerprint hits, by descending hit count."""
        # Narrow the band for short templates so that consecutive occurrences never share one.
        band = min(self.band, (len(self.words[template]) - 1) // 2)

        def get_band_shifts(shift: int) -> range:
            return range(shift - band, shift + band + 1)

        def score_shift(shift: int) -> tuple[int, int, int]:
            band_hits = set().union(
                *(by_shift.get(other, ()) for other in get_band_shifts(shift))
            )
            return len(band_hits), len(by_shift[shift]), shift

        covered = set()
        for hit_count, _, shift in sorted(map(score_shift, by_shift), reverse=True):
            if hit_count >= self.hits_needed[template] and shift not in covered:
                covered.update(get_band_shifts(shift))
                yield align(self.words[template], text, shift, band)


def _match_licenses(shared: Broadcast, texts: list[bytes]) -> list[list]:
    index, words = shared.value, TokenizedTexts(texts)
    positions, slots = index.hashes.find(words.window_hashes(_NGRAM_SIZE))
    in_bounds = words.fits(positions, _NGRAM_SIZE)
    hits_by_text = defaultdict(list)
    for position, slot in zip(positions[in_bounds].tolist(), slots[in_bounds].tolist()):
        text_id = int(words.text_of[position])
        hits_by_text[text_id].append((position - int(words.first[text_id]), slot))
    results = [[] for _ in texts]
    for text_id, hits in hits_by_text.items():
        start, end = words.first[text_id : text_id + 2]
        if matches := index.matches(words.hashes[start:end], hits):
            spans = words.spans(
                text_id, [(start + a.first, start + a.after) for _, a in matches]
            )
            results[text_id] = [
                (
                    index.licenses[template],
                    a.matched / len(index.words[template]),
                    a.matched,
                    *span,
                )
                for (template, a), span in zip(matches, spans)
            ]
    return [results]
