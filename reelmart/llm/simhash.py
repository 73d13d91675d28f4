"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and a positional byte index.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their 8 bytes. An inverted
index from (position, byte) to fingerprints counts the bytes each pair shares. Candidate pairs that
reach this minimum are verified by their exact Hamming distance.

A single global index would have only 2,048 posting lists, so it is sharded with no loss of recall.
At least half of the matching bytes fall in one half of the fingerprint, so each combination of that
many positions within a half serves as a shard key: for distance 3, eight combinations of three
bytes. Shards that are still oversized, such as those skewed by many near-duplicates, are split
repeatedly until they fit the size limit.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    getbit,
    isnull,
    lit,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from reelmart.llm.arrays import let
from reelmart.llm.batches import concat_aranges, chunk_by_weight, with_text_columns
from reelmart.llm.corpus import row_key
from reelmart.operators.components import connected_components
from reelmart.operators.joins import semi_join, lookup_join
from reelmart.operators.sizing import limit_partitions
from reelmart.operators.unions import union_all
from reelmart.sources.scratch import materialize

# Uniformly distributed fingerprints reach this at about 60 billion texts, with ~16 per posting list.
MAX_SHARD_SIZE = 4096

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_PAIR_BATCH_SIZE = 2**19


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_shard: int = MAX_SHARD_SIZE
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Groups are connected components of fingerprints within Hamming distance ``max_distance``, and
    ``component_id`` is the lowest id in the group. Identical fingerprints are searched only once.
    Null and blank texts have fingerprint zero. Duplicate rows are preserved. Rows with a null id
    are grouped as usual, and ``component_id`` is null only if every id in the group is null.
    ``max_shard`` limits the size of each index shard and does not affect the result. Other columns
    are dropped.
    """
    rows, members = _cluster_fingerprints(docs, shingle_words, max_distance, max_shard)
    component_ids = _get_group_representatives(members).select(
        "root", col("first.doc_id").alias("component_id")
    )
    component_lookup = lookup_join(members.drop("first"), component_ids, ["root"]).drop(
        "root"
    )
    grouped = lookup_join(rows.drop("key"), component_lookup, ["fingerprint"])
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_shard: int = MAX_SHARD_SIZE
) -> DataFrame:
    """Keep exactly one unmodified row per group from :func:`find_near_duplicate_groups`.

    The row with the lowest ``doc_id`` is kept, with ties broken by a hash of the text. Identical
    rows are deduplicated, null and blank texts form one group, and all columns are preserved.
    """
    _, members = _cluster_fingerprints(docs, shingle_words, max_distance, max_shard)
    retained_keys = materialize(
        limit_partitions(_get_group_representatives(members).select("first.key"))
    )
    rows = docs.select(row_key().alias("key"), struct("*").alias("original"))
    return semi_join(rows, retained_keys).dropDuplicates(["key"]).select("original.*")


def with_simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a SimHash ``fingerprint``: the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. Every occurrence of a
    shingle is counted. A text with fewer than ``shingle_words`` words is a single shingle, and a
    null or blank text has fingerprint zero.
    """

    def fingerprint_batch(texts: list[bytes]) -> list[np.ndarray]:
        return [
            np.frombuffer(
                b"".join(_simhash(text, shingle_words) for text in texts), "<i8"
            )
        ]

    return with_text_columns(docs, fingerprint_batch, "fingerprint long")


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 3, max_shard: int = MAX_SHARD_SIZE
) -> DataFrame:
    """Build edges between distinct ``fingerprint`` values within ``max_distance`` bits.

    The edges yield the same connected components as the full set of such pairs. Each shard returns
    a spanning forest of its verified pairs, so it never emits more edges than it has entries.
    """
    if not 0 <= max_distance <= 6 or max_shard < 2**max_distance:
        raise ValueError(
            "max_distance must be 0 to 6, and max_shard at least 2 to that power"
        )
    return (
        _assign_shards(fingerprints, max_distance, max_shard)
        .repartition("shard")
        .sortWithinPartitions("shard", "fingerprint")
        .mapInArrow(partial(_build_shard_edges, max_distance), "one long, other long")
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, max_shard: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted rows, and each fingerprint's ``first`` row and component ``root``."""
    keyed = docs.select("doc_id", row_key().alias("key"), "text")
    rows = materialize(with_simhash(keyed, shingle_words).drop("text"))
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")
    fingerprints = rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    fingerprints = materialize(limit_partitions(fingerprints))
    roots = connected_components(
        build_fingerprint_edges(fingerprints, max_distance, max_shard)
    )
    members = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn("root", coalesce("root", "fingerprint"))
    return rows, materialize(limit_partitions(members))


def _get_group_representatives(members: DataFrame) -> DataFrame:
    return members.groupBy("root").agg(F.min("first").alias("first"))


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _shard_masks(max_distance: int) -> list[int]:
    """Return signed bitmasks of the shard key bytes. Near-duplicates match under at least one."""
    n_key_bytes = (8 - max_distance + 1) // 2
    return [
        int.from_bytes(
            bytes(255 * (pos in key_positions) for pos in range(8)),
            "little",
            signed=True,
        )
        for half in (range(4), range(4, 8))
        for key_positions in combinations(half, n_key_bytes)
    ]


def _assign_shards(
    fingerprints: DataFrame, max_distance: int, max_shard: int
) -> DataFrame:
    """Return (``shard``, ``key_mask``, ``fingerprint``) rows, at most ``max_shard`` per shard."""

    def build_shard_columns(parent_shard: Column, mask_col: str) -> list[Column]:
        child_shard = xxhash64(
            parent_shard, mask_col, col("fingerprint").bitwiseAND(col(mask_col))
        )
        return [child_shard.alias("shard"), col("key_mask"), col("fingerprint")]

    masks = array(*(lit(mask).cast("long") for mask in _shard_masks(max_distance)))
    entries = fingerprints.select("fingerprint", explode(masks).alias("key_mask"))
    entries = entries.select(build_shard_columns(lit(0), "key_mask"))
    finalized = []
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    while True:
        oversized_shards = materialize(
            entries.groupBy("shard")
            .agg(count("*").alias("size"), varying_bits.alias("varying"))
            .filter((col("size") > max_shard) & (bit_count("varying") > max_distance))
            .select(
                "shard", _split_mask(col("varying"), max_distance + 1).alias("parts")
            )
        )
        if oversized_shards.isEmpty():
            return union_all([*finalized, entries])
        # With a shard's varying bits split into d + 1 parts, a pair within distance d matches
        # exactly on at least one part.
        joined = lookup_join(entries, oversized_shards, ["shard"], "left")
        finalized.append(joined.filter("parts is null").drop("parts"))
        exploded = joined.withColumn("part", explode("parts"))
        entries = materialize(
            exploded.select(build_shard_columns(col("shard"), "part"))
        )


def _split_mask(mask: Column, n_parts: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``n_parts`` submasks."""
    zero = lit(0).cast("long")
    one = lit(1).cast("long")
    positions = F.filter(sequence(lit(0), lit(63)), lambda pos: getbit(mask, pos) == 1)
    single_bit_masks = transform(
        positions, lambda pos: call_function("shiftleft", one, pos)
    )

    def build_submask(bits: Column, part: Column) -> Column:
        assigned_bits = F.filter(bits, lambda _, index: index % n_parts == part)
        return aggregate(assigned_bits, zero, lambda acc, bit: acc.bitwiseOR(bit))

    part_indices = sequence(lit(0), lit(n_parts - 1))
    return let(
        single_bit_masks,
        lambda bits: transform(part_indices, lambda part: build_submask(bits, part)),
    )


def _build_shard_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shards, key_masks, fingerprints in _iter_complete_shards(batches):
        roots = np.arange(len(fingerprints))
        for left, right, n_shared_bytes in _count_shared_bytes(
            shards, key_masks, fingerprints
        ):
            is_candidate = n_shared_bytes >= 8 - max_distance
            left = left[is_candidate]
            right = right[is_candidate]
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = _merge_components(roots, left[is_match], right[is_match])
        is_non_root = fingerprints[roots] != fingerprints
        yield pa.record_batch(
            {
                "one": fingerprints[is_non_root],
                "other": fingerprints[roots][is_non_root],
            }
        )


def _iter_complete_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted entries without splitting a shard, yielding arrays with one row per column."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        entries = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        last_shard_start = np.searchsorted(entries[0], entries[0, -1])
        yield entries[:, :last_shard_start]
        buffered = entries[:, last_shard_start:]
    yield buffered


def _count_shared_bytes(
    shards: np.ndarray, key_masks: np.ndarray, fingerprints: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield entry pairs that share a posting list within a shard, with their shared byte counts."""
    is_key = np.ascontiguousarray(key_masks).view(np.uint8).reshape(-1, 8) > 0
    entry_ids, positions = np.nonzero(~is_key)
    byte_values = (
        np.ascontiguousarray(fingerprints)
        .view(np.uint8)
        .reshape(-1, 8)[entry_ids, positions]
    )
    posting_keys = (
        np.searchsorted(shards, shards)[entry_ids] * 8 + positions
    ) * 256 + byte_values
    posting_keys, entry_ids = np.divmod(
        np.sort(posting_keys * len(fingerprints) + entry_ids), len(fingerprints)
    )
    n_following = (
        np.searchsorted(posting_keys, posting_keys, "right")
        - np.arange(len(posting_keys))
        - 1
    )
    for start, end in chunk_by_weight(
        np.bincount(entry_ids, n_following), _PAIR_BATCH_SIZE
    ):
        n_pairs = np.where((entry_ids >= start) & (entry_ids < end), n_following, 0)
        offsets = np.repeat(np.arange(len(posting_keys)), n_pairs)
        pair_keys = (
            entry_ids[offsets] * len(fingerprints)
            + entry_ids[offsets + 1 + concat_aranges(n_pairs)]
        )
        unique_pairs, counts = np.unique(pair_keys, return_counts=True)
        left, right = np.divmod(unique_pairs, len(fingerprints))
        yield left, right, counts + is_key.sum(axis=1)[left]


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the pairs with union-find and return the lowest entry index in each entry's component."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
