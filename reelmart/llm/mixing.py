"""Mix sources to target weights as shards of fixed-length token blocks, using only Spark SQL.

1. Concatenate each source's documents in a seeded order and split them into blocks.
2. Derive each source's block count from its target, and add one entry per block to a shared
   sampling pool (the ``tickets`` column holds the number of entries).
3. Sample each shard's slots from the pool without replacement. Per-source counts are therefore
   multinomial, conditioned on the totals meeting the targets. Independent sampling would miss the
   targets of small sources.
4. Map each source's slots, in shard order, to a pseudorandom permutation of its blocks, reshuffled
   every epoch. No block repeats until all the others have been used.
5. Join slots to blocks on the block index.

Tokens are words delimited by ASCII whitespace. All sampling is hash-based, so a mix is
deterministic across runs and partitionings, and no task processes more than a slice of a source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reelmart.llm.arrays import let
from reelmart.llm.corpus import row_key
from reelmart.operators.joins import join_on_labels, lookup_join
from reelmart.operators.ordering import with_row_numbers, with_running_totals
from reelmart.operators.sizing import limit_partitions
from reelmart.session import shuffle_partitions
from reelmart.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SHUFFLE_ROUNDS = 24
# Number of pool entries, shards or sources that one task enumerates at a time.
_RUN = 2**14


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan, stored as three metadata tables without document text.

    ``sources`` has each ``source`` with its ``source_no``, ``weight``, ``source_size`` and
    ``target``. ``documents`` has each input ``row`` with its ``doc_id``, ``source_no``, ``size``
    and ``start`` offset in the source. ``slots`` maps each ``slot`` of a ``shard`` to a ``block``.
    """

    sources: DataFrame
    documents: DataFrame
    slots: DataFrame
    block_words: int

    def blocks(self, docs: DataFrame | None = None) -> DataFrame:
        """Return the block assigned to each ``shard`` and ``slot``.

        Each row has ``source``, ``epoch``, ``block``, ``n_words`` and ``spans``. A span covers
        ``n_words`` words from ``first_word`` of the document identified by ``row`` and ``doc_id``.
        If the ``docs`` used for planning are passed, ``text`` holds the block's words joined by
        spaces. Only the last block of each epoch of a source can be partial.
        """
        packed = _pack_blocks(self.documents, self.block_words, docs)
        blocks = self.slots.join(packed, ["source_no", "block"])
        word_limit = col("n_words")

        def truncate_segment(segment: Column) -> Column:
            n_words = least(segment["n_words"], word_limit - segment["at"])
            return segment.withField("n_words", n_words).dropFields("at", "text")

        spans = transform(
            F.filter("pieces", lambda segment: segment["at"] < word_limit),
            truncate_segment,
        )
        columns = [
            "shard",
            "slot",
            "source",
            "epoch",
            "block",
            "n_words",
            spans.alias("spans"),
        ]
        if docs is not None:
            block_text = array_join("pieces.text", " ")
            text = call_function("substring_index", block_text, lit(" "), word_limit)
            columns.append(text.alias("text"))
        return blocks.select(columns)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling through ``pattern``, with sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_row_numbers(sources, [asc_nulls_last("source")], "rank", start=0)
    weight = lit([float(value) for value in pattern])[
        (col("rank") % len(pattern)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 512,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count of ``docs`` (doc_id, source, text).

    ``weights`` has a ``weight`` per ``source``. Null is treated as a regular source, and a source
    without a positive weight contributes nothing. Each target is capped at ``max_epochs`` times
    the source's size, and the excess is redistributed to the other sources by weight. Each source
    contributes its target rounded to the nearest word. Null and blank texts have size 0, and
    duplicate rows count as separate documents. A long text spans multiple blocks. Other columns
    are ignored, and an input with no words produces no blocks.
    """
    size = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = docs.select(
        row_key().alias("key"), "doc_id", "source", size.alias("size")
    )
    doc_sizes = materialize(doc_sizes.withColumn("row", monotonically_increasing_id()))
    sources = _with_targets(
        _build_weighted_sources(doc_sizes, weights), share, max_epochs
    )
    sources = materialize(_with_sampling_ranges(sources, block_words))
    counts = _sample_shard_counts(sources, shard_blocks, seed)
    slots = _assign_blocks_to_slots(counts, sources, block_words, seed)
    documents = materialize(
        limit_partitions(_assign_document_offsets(doc_sizes, sources, seed))
    )
    return MixPlan(sources, documents, slots, block_words)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``0 .. size - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any size and
    needs no lookup table.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = pmod(shiftrightunsigned(xxhash64(key, round_no), 1) - position, size)
        should_swap = xxhash64(key, round_no, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _build_weighted_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.max(col("weight").cast("double")).alias("weight")
    )
    sources = join_on_labels(source_sizes, weights, ["source"], "left")
    sources = sources.withColumn("weight", greatest("weight", lit(0.0)))
    return with_row_numbers(sources, [asc_nulls_last("source")], "source_no", start=0)


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by raising the words per unit of weight until no more sources hit their cap."""
    max_words = col("source_size") * max_epochs
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, weight)),
        ).first()
        required_ratio = (
            (total_words * share - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if required_ratio <= words_per_weight:
            return sources.withColumn(
                "target", least(max_words.cast("double"), weight * words_per_weight)
            )
        words_per_weight = required_ratio


def _with_sampling_ranges(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word quota, block counts and end offset in the sampling pool."""
    size = greatest("source_size", lit(1))
    quota = F.round("target").cast("long")
    blocks_per_epoch = _div(size + block_words - 1, block_words)
    n_blocks = _div(quota, size) * blocks_per_epoch + _div(
        quota % size + block_words - 1, block_words
    )
    sources = sources.withColumns(
        {"quota": quota, "per_epoch": blocks_per_epoch, "tickets": n_blocks}
    )
    source_no = col("source_no")
    return with_running_totals(
        sources, [], source_no, _div(source_no, _RUN), {"urn_end": n_blocks}
    )


def _sample_shard_counts(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample the number of slots allocated to each source in each shard."""
    pool_size = sources.agg(F.sum("tickets")).first()[0] or 1
    last_index = col("urn_end") - 1
    chunk_starts = sequence(last_index - col("tickets") + 1, last_index, lit(_RUN))
    chunks = sources.filter("tickets > 0").withColumn("first", explode(chunk_starts))
    pool_entries = chunks.repartition(
        shuffle_partitions(sources.sparkSession), "first"
    ).select(
        "source_no",
        explode(sequence("first", least(col("first") + _RUN - 1, last_index))).alias(
            "ticket"
        ),
    )
    shuffled_index = permute_index(col("ticket"), lit(pool_size), lit(seed))
    return pool_entries.groupBy(
        "source_no", _div(shuffled_index, shard_blocks).alias("shard")
    ).count()


def _assign_blocks_to_slots(
    counts: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    shard = col("shard")
    sample_no = col("draw")
    size = col("source_size")
    counts = with_running_totals(
        materialize(counts),
        ["source_no"],
        shard,
        _div(shard, _RUN),
        {"drawn": col("count")},
    )
    samples = lookup_join(counts, sources, ["source_no"]).withColumn(
        "draw", explode(sequence(col("drawn") - col("count"), col("drawn") - 1))
    )
    epoch = _div(sample_no, col("per_epoch"))
    index = sample_no % col("per_epoch")
    # Keep a source's trailing partial block last, so all earlier blocks in the epoch are full length.
    n_full_blocks = _div(size, block_words)
    shuffled_index = permute_index(
        index, n_full_blocks, xxhash64(lit(seed), "source_no", epoch)
    )
    remaining_words = least(size, col("quota") - epoch * size) - index * block_words
    slot_order = [xxhash64(lit(seed), "source_no", sample_no), "source_no", sample_no]
    slot = row_number().over(Window.partitionBy(shard).orderBy(*slot_order)) - 1
    return samples.withColumn("slot", slot).select(
        "shard",
        "slot",
        "source",
        "source_no",
        epoch.alias("epoch"),
        when(index < n_full_blocks, shuffled_index).otherwise(index).alias("block"),
        least(remaining_words, lit(block_words)).cast("int").alias("n_words"),
    )


def _assign_document_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Compute each document's ``start`` word offset within its source."""
    rows = lookup_join(
        doc_sizes, sources.select("source", "source_no"), ["source"], nulls_match=True
    )
    sort_hash = xxhash64(lit(seed), "key")
    bucket = shiftright(
        sort_hash, 62 - shuffle_partitions(doc_sizes.sparkSession).bit_length()
    )
    sort_key = struct(sort_hash, "key", "row")
    rows = with_running_totals(
        rows, ["source_no"], sort_key, bucket, {"end": col("size")}
    )
    start = (col("end") - col("size")).alias("start")
    return rows.select("row", "key", "doc_id", "source_no", "size", start)


def _pack_blocks(
    documents: DataFrame, block_words: int, docs: DataFrame | None
) -> DataFrame:
    """Collect the ordered document segments (``pieces``) for each ``source_no`` and ``block``."""
    documents = documents.filter("size > 0")
    start = col("start")
    end = col("start") + col("size")

    def build_segment(block: Column, words: Column | None = None) -> Column:
        segment_start = greatest(start, block * block_words)
        first_word = (segment_start - start).cast("int")
        n_words = (least(end, (block + 1) * block_words) - segment_start).cast("int")
        block_offset = (segment_start % block_words).cast("int").alias("at")
        fields = [
            block_offset,
            "row",
            "doc_id",
            first_word.alias("first_word"),
            n_words.alias("n_words"),
        ]
        if words is not None:
            fields.append(
                array_join(F.slice(words, first_word + 1, n_words), " ").alias("text")
            )
        return struct(block.alias("block"), struct(*fields).alias("piece"))

    blocks = sequence(_div(start, block_words), _div(end - 1, block_words))
    if docs is None:
        segments = transform(blocks, lambda block: build_segment(block))
    else:
        texts = docs.select(row_key().alias("key"), "text").dropDuplicates(["key"])
        documents = documents.join(texts, "key")
        all_words = regexp_extract_all("text", lit(_WORD_PATTERN), 0)
        segments = let(
            all_words,
            lambda words: transform(blocks, lambda block: build_segment(block, words)),
        )
    return (
        documents.select("source_no", inline(segments))
        .groupBy("source_no", "block")
        .agg(sort_array(collect_list("piece")).alias("pieces"))
    )
