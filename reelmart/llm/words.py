"""Vectorized tokenization of text batches into arrays of word offsets and 64-bit hashes.

A word is a run of ASCII letters, digits and non-ASCII characters. Only ASCII is lowercased.
"""

from collections.abc import Sequence

import numpy as np

from reelmart.llm.batches import concat_aranges

_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
# Two odd multipliers from SplitMix64.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively. Text ``t`` starts at ``first[t]``."""

    def __init__(self, texts: Sequence[bytes]):
        self.normalised = b" ".join([b"", *texts, b" " * 8]).translate(
            _NORMALIZATION_TABLE
        )
        is_word_byte = np.frombuffer(self.normalised, np.uint8) != 32
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.first = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.first)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = _hash_ranges(
            self.normalised, self.starts, self.ends - self.starts
        )

    def window_hashes(self, length: int) -> np.ndarray:
        """Hash every sliding window of ``length`` words, including those that span texts."""
        count = max(len(self.hashes) - length + 1, 0)
        hashes = self.hashes[:count]
        for shift in range(1, length):
            hashes = extend_hash(hashes, self.hashes[shift : shift + count])
        return hashes

    def fits(self, word_idx: np.ndarray, length: int) -> np.ndarray:
        """Return whether each window of ``length`` words at ``word_idx`` stays within one text."""
        return word_idx + length <= self.first[self.text_of[word_idx] + 1]

    def spelled(self, word_idx: int, length: int) -> bytes:
        """Return a window's normalized words, joined by single spaces."""
        return b" ".join(
            self.normalised[
                self.starts[word_idx] : self.ends[word_idx + length - 1]
            ].split()
        )

    def spans(self, text: int, word_ranges: Sequence[Sequence[int]]) -> list[list[int]]:
        """Convert ``[start, end)`` word ranges of one text to code point offsets in that text."""
        start, end = self._text_starts[text : text + 2]
        text_bytes = np.frombuffer(self.normalised, np.uint8)[start:end]
        continuations = np.flatnonzero(text_bytes & 0xC0 == 0x80)
        start_idx, end_idx = np.transpose(word_ranges)
        offsets = (
            np.column_stack([self.starts[start_idx], self.ends[end_idx - 1]]) - start
        )
        return (offsets - np.searchsorted(continuations, offsets)).tolist()


class HashSet:
    """Sorted 64-bit hashes with a prefilter on the high bits that rejects most non-members."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        bits = min(len(sorted_hashes).bit_length() + 5, 25)
        self._shift = np.uint64(64 - bits)
        self._taken = np.zeros(2**bits, bool)
        self._taken[sorted_hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching ``hashes`` and the first position of each in the set."""
        candidates = np.flatnonzero(self._taken[(hashes >> self._shift).view(np.int64)])
        positions = np.minimum(
            np.searchsorted(self.hashes, hashes[candidates]), len(self.hashes) - 1
        )
        is_member = self.hashes[positions] == hashes[candidates]
        return candidates[is_member], positions[is_member]

    def places(self, first_pos: int) -> range:
        """Return all positions of the hash that first occurs at ``first_pos``."""
        return range(
            first_pos, np.searchsorted(self.hashes, self.hashes[first_pos], "right")
        )


def extend_hash(earlier: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Extend the polynomial hash of a word sequence by one word."""
    return earlier * _STEP + word


def _hash_ranges(padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte ranges in eight-byte blocks. Most words fit in a single block."""
    blocks = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = scramble(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    num_tail_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, num_tail_blocks)
    offsets = 8 * (concat_aranges(num_tail_blocks) + 1)
    tail_blocks = (
        blocks[starts[word_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
    )
    np.add.at(
        hashes, word_idx, scramble(tail_blocks + offsets.astype(np.uint64) * _STEP)
    )
    return hashes


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer that distributes unsigned 64-bit values uniformly."""
    values = values * _STEP
    values ^= values >> np.uint64(32)
    values *= _SCRAMBLE
    return values ^ (values >> np.uint64(29))
