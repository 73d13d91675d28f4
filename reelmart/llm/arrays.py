"""Column expressions over per-document arrays that run in near-linear time on long documents."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_CHUNK_CHARS = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it at every reference, and for every element inside a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def cumulative_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums in O(log n) steps, doubling the offset at each step."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0)))

    def scan(values: Column) -> Column:
        last_step = floor(log2(greatest(size(values) - 1, lit(1)))).cast("int")
        return aggregate(sequence(lit(0), last_step), values, add_shifted)

    return let(numbers, scan)


def split_before(
    items: Column, is_boundary: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into subarrays before each item where ``is_boundary(previous, item)``."""

    def split_array(values: Column) -> Column:
        indices = transform(
            values,
            lambda item, i: when((i == 0) | is_boundary(get(values, i - 1), item), i),
        )
        return let(
            F.filter(indices, lambda i: i.isNotNull()),
            lambda starts: split_at(values, starts),
        )

    def split_at(values: Column, starts: Column) -> Column:
        def get_slice(start: Column, i: Column) -> Column:
            return F.slice(
                values, start + 1, coalesce(get(starts, i + 1), size(values)) - start
            )

        return transform(starts, get_slice)

    return let(items, split_array)


def span(start: Column, end: Column) -> Column:
    """Build a struct with ``start`` and ``end`` fields."""
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    # With starts and ends sorted independently, gaps occur exactly where starts[i] > ends[i - 1].
    def merge_sorted(starts: Column, ends: Column) -> Column:
        new_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        new_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(new_starts, new_ends, span)

    sorted_bounds = let(
        spans, lambda arr: span(sort_array(arr["start"]), sort_array(arr["end"]))
    )
    return let(
        sorted_bounds, lambda bounds: merge_sorted(bounds["start"], bounds["end"])
    )


def total_span_length(spans: Column) -> Column:
    """Sum ``end - start`` over all spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each contiguous range of text covered by ``spans`` with ``replacement``.

    Each span has a ``start`` and an exclusive ``end``, in code points. Spans may overlap and be
    unsorted. If there are no spans, the text is returned unchanged, even if null.
    """

    def find_gaps(merged: Column) -> Column:
        starts = concat(array(lit(0)), merged["end"])
        return zip_with(starts, array_append(merged["start"], length(text)), span)

    # Indexing by code point scans the string from the start, so take substrings of short chunks.
    def extract_gap(chunks: Column, gap: Column) -> Column:
        first, last = (
            (gap[field] / _CHUNK_CHARS).cast("int") for field in ("start", "end")
        )
        chunk_text = array_join(F.slice(chunks, first + 1, last - first + 1), "")
        return substring(
            chunk_text, gap["start"] % _CHUNK_CHARS + 1, gap["end"] - gap["start"]
        )

    chunked = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
    gaps = let(merge_spans(spans), find_gaps)
    gap_texts = let(
        chunked, lambda chunks: transform(gaps, lambda gap: extract_gap(chunks, gap))
    )
    return when(size(spans) > 0, concat_ws(replacement, gap_texts)).otherwise(text)
