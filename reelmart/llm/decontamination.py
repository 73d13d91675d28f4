"""Detect and remove benchmark contamination in training text.

The hashes of all benchmark word n-grams are broadcast as an index. Every document n-gram is looked
up in it, and each match is verified word by word to rule out hash collisions. Documents are never
shuffled. Tokenisation is defined in :mod:`reelmart.llm.words`.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    concat_ws,
    octet_length,
    shiftright,
    sort_array,
    struct,
)

from reelmart.llm.arrays import merge_spans, replace_spans, total_span_length
from reelmart.llm.batches import broadcast, iter_text_chunks, with_text_columns
from reelmart.llm.corpus import nest_original_row, replace_text
from reelmart.llm.words import HashSet, TokenizedTexts
from reelmart.operators.ordering import with_running_totals
from reelmart.operators.unions import union_all
from reelmart.schema import unique_column_name
from reelmart.sources.scratch import materialize

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    broadcast_bytes: int = 2**24,
) -> DataFrame:
    """Add columns describing each full text's overlap with ``benchmark`` (item_id, text).

    Matching uses n-grams of ``window`` words, or the entire item if it is shorter. Adds
    ``n_words``; ``n_hit``, the number of words covered by a match; the merged match ``spans`` in
    code points, end exclusive; and the distinct matching ``item_ids``, sorted as strings.

    Null texts in either input have no words. Items with a null ID still match but are not listed,
    and duplicate items count once. All rows are kept, including duplicates, and existing columns
    with these names are overwritten. A benchmark larger than ``broadcast_bytes`` is processed in
    chunks, with one pass over the documents per chunk.
    """
    runs_col, new_runs_col, new_spans_col, new_ids_col = (
        unique_column_name(docs, name)
        for name in ("runs", "more_runs", "more_spans", "more_ids")
    )
    result_schema = f"n_words long, {new_runs_col} {_SPANS_SCHEMA}, {new_spans_col} {_SPANS_SCHEMA}, {new_ids_col} array<string>"
    empty_spans = array().cast(_SPANS_SCHEMA)
    docs = docs.withColumns(
        {
            runs_col: empty_spans,
            "spans": empty_spans,
            "item_ids": array().cast("array<string>"),
        }
    )
    for chunk_number, items in enumerate(
        _iter_benchmark_chunks(benchmark, broadcast_bytes)
    ):
        if chunk_number:
            docs = materialize(docs)
        index = broadcast(docs.sparkSession, _BenchmarkIndex(items, window))
        updates = {
            runs_col: merge_spans(concat(runs_col, new_runs_col)),
            "spans": merge_spans(concat("spans", new_spans_col)),
            "item_ids": sort_array(array_union("item_ids", new_ids_col)),
        }
        docs = with_text_columns(
            docs, partial(_find_contamination, index), result_schema
        ).withColumns(updates)
        docs = docs.drop(new_runs_col, new_spans_col, new_ids_col)
    return docs.withColumn("n_hit", total_span_length(col(runs_col))).drop(runs_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop rows matched by :func:`with_contamination`. Others, even null texts, are unchanged."""
    scanned = with_contamination(nest_original_row(docs), benchmark, **options)
    return scanned.filter("n_hit = 0").select("original.*")


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove spans found by :func:`with_contamination` and update ``n_chars``, keeping all rows.

    Removing a span can join the surrounding text into a new match, so modified texts are rescanned.
    """
    spans_col = unique_column_name(docs, "spans")
    clean_dfs = []
    while True:
        scanned = with_contamination(nest_original_row(docs), benchmark, **options)
        scanned = materialize(scanned.select("original", "spans", "n_hit"))
        clean_dfs.append(scanned.filter("n_hit = 0").select("original.*"))
        contaminated = scanned.filter("n_hit > 0").select(
            "original.*", col("spans").alias(spans_col)
        )
        if contaminated.isEmpty():
            return union_all(clean_dfs)
        docs = replace_text(
            contaminated, replace_spans(col("text"), col(spans_col), "")
        ).drop(spans_col)


class _BenchmarkIndex:
    """Index from n-gram hashes to benchmark items and byte offsets in their concatenated text."""

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].to_pylist()
        self.lengths, self.text = set(), bytearray()
        hashes = [np.empty(0, np.uint64)]
        postings = [np.empty((0, 3), np.uint32)]
        item_offset = 0
        for chunk in iter_text_chunks(items["text"]):
            words = TokenizedTexts(chunk)
            lengths = np.minimum(words.counts, window)[words.text_of]
            for length in np.unique(lengths).tolist():
                indices = np.flatnonzero(lengths == length)
                indices = indices[words.fits(indices, length)]
                locations = [
                    words.text_of[indices],
                    words.starts[indices],
                    words.ends[indices + length - 1],
                ]
                offsets = [item_offset, len(self.text), len(self.text)]
                postings.append(
                    (np.column_stack(locations) + offsets).astype(np.uint32)
                )
                hashes.append(words.window_hashes(length)[indices])
                self.lengths.add(length)
            self.text += words.normalised
            item_offset += len(chunk)
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes)
        self.hashes = HashSet(hashes[order])
        self.places = np.concatenate(postings)[order]

    def items_with(self, ngram: bytes, hash_index: int) -> set[str | None]:
        """Return the IDs of items containing ``ngram``, comparing words to rule out collisions."""
        words = ngram.split()
        candidates = self.places[self.hashes.places(hash_index)].tolist()
        return {
            self.item_ids[item]
            for item, start, end in candidates
            if self.text[start:end].split() == words
        }


def _iter_benchmark_chunks(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield items as Arrow tables. Each may exceed ``max_bytes`` by less than its first item."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    item_bytes = octet_length(concat_ws(" ", "item_id", "text")).cast("long") + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= max_bytes:
        yield items.toArrow()
        return
    sort_key = struct(F.hash("item_id", "text").alias("draw"), "item_id", "text")
    bucket = shiftright(sort_key["draw"], 24)
    items = materialize(
        with_running_totals(items.distinct(), [], sort_key, bucket, {"end": item_bytes})
    )
    for start in range(0, total_bytes, max_bytes):
        if (
            chunk := items.filter(
                col("end").between(start + 1, start + max_bytes)
            ).toArrow()
        ).num_rows:
            yield chunk


def _find_contamination(index: Broadcast, texts: list[bytes]) -> tuple:
    """Return each text's word count, matched word ranges, code point spans and matched item IDs."""
    benchmark_index = index.value
    words = TokenizedTexts(texts)
    lookup_item_ids = cache(benchmark_index.items_with)
    item_ids = [set() for _ in texts]
    is_hit = np.zeros(len(words.hashes), bool)
    for length in benchmark_index.lengths:
        starts, hash_indices = benchmark_index.hashes.find(words.window_hashes(length))
        in_bounds = words.fits(starts, length)
        for start, hash_index in zip(
            starts[in_bounds].tolist(), hash_indices[in_bounds].tolist()
        ):
            if matched_ids := lookup_item_ids(words.spelled(start, length), hash_index):
                is_hit[start : start + length] = True
                item_ids[words.text_of[start]] |= matched_ids
    runs = [[] for _ in texts]
    spans = [[] for _ in texts]
    for text_index in np.unique(words.text_of[is_hit]).tolist():
        word_start, word_end = words.first[text_index : text_index + 2]
        bounds = np.flatnonzero(
            np.diff(is_hit[word_start:word_end], prepend=False, append=False)
        )
        runs[text_index] = list(map(tuple, bounds.reshape(-1, 2).tolist()))
        spans[text_index] = list(
            map(tuple, words.spans(text_index, bounds.reshape(-1, 2) + word_start))
        )
    return words.counts, runs, spans, [list(ids - {None}) for ids in item_ids]
