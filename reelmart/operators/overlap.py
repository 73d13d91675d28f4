"""Item co-occurrence across groups, such as movies by customer or actors by cast.

A self-join within a group is quadratic in its size, so a single large group makes it infeasible.
Only regular-sized groups are therefore joined at item level. Items that belong to exactly the same
large groups form an equivalence class (``kind``) and are interchangeable within those groups.
Classes are joined instead, in blocks of bounded size, and the results are reduced before any
shuffle or write.

Results are exact, with no capping or sampling. In the worst case (many randomly overlapping large
groups), every item is its own class and the runtime is quadratic in the group sizes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelmart.operators.joins import lookup_join
from reelmart.operators.ordering import with_row_numbers
from reelmart.session import shuffle_partitions
from reelmart.sources.scratch import materialize

LARGE_GROUP_THRESHOLD = 500

_MASK_BITS = 63
_TILE_MEMBERS = 500


@dataclass(frozen=True)
class LargeGroups:
    """Membership of the large groups, which are numbered by descending size.

    ``members`` maps each ``item`` in a large group to its equivalence class, ``kind``, identified
    by its lowest item. ``strips`` lists the classes of each ``group``, as ``item``, with their
    ``signature``: a bit ``mask`` of the first 63 groups and a sorted ``further`` array of the rest.
    """

    members: DataFrame
    strips: DataFrame

    def meetings(self, values: DataFrame | None = None) -> DataFrame:
        """Return co-occurring class pairs (``kind``, ``other``) and their ``shared`` group count.

        Self-pairs are included. If ``values`` (kind, value) is given, each row also carries the
        ``value`` of ``other``. A pair is emitted only for its first common group, so no shuffle is
        needed to deduplicate.
        """
        others = self.strips
        if values is not None:
            others = others.join(values.withColumnRenamed("kind", "item"), "item")
        mask, overflow = _common_groups()
        first_group = when(
            mask != 0, bit_count(mask.bitwiseXOR(mask - 1)) - 1
        ).otherwise(overflow[0])
        return (
            _join_blockwise(self.strips, others)
            .filter(col("group") == first_group)
            .withColumns({"kind": col("item"), "shared": _count_shared_large_groups()})
        )

    def totals_met(self, values: DataFrame) -> DataFrame:
        """Sum ``value`` per ``item`` over all items sharing a large group with it, itself included.

        ``values`` must have one (``kind``, ``value``) row per member.
        """
        total = F.sum("value").alias("value")
        class_totals = (
            self.meetings(values.groupBy("kind").agg(total)).groupBy("kind").agg(total)
        )
        return lookup_join(self.members, class_totals, ["kind"]).select("item", "value")


@dataclass(frozen=True)
class Overlaps:
    """Item co-occurrences, split into those from regular groups and those from large groups."""

    # Pairs with ``item < other`` that co-occur in a regular group, with their counts of shared
    # regular (``ordinary``) and large (``giant``) groups.
    pairs: DataFrame
    giants: LargeGroups | None


def find_overlaps(
    members: DataFrame, giant_from: int = LARGE_GROUP_THRESHOLD
) -> Overlaps:
    """Compute overlaps from a materialized table of distinct integer (``group``, ``item``) rows."""
    large_group_sizes = materialize(
        members.groupBy("group").count().filter(col("count") >= giant_from)
    )
    empty_signature = _signature(lit(0).cast("long"), array().cast("array<long>"))
    if large_group_sizes.isEmpty():
        return Overlaps(
            _count_cooccurrences(members.withColumn("signature", empty_signature)), None
        )

    group_indexes = with_row_numbers(
        large_group_sizes, [desc("count"), "group"], "number"
    ).drop("count")
    members = materialize(lookup_join(members, group_indexes, ["group"], "left"))
    index = col("number")
    large_members = members.filter(index.isNotNull())
    bit = call_function("shiftleft", lit(1).cast("long"), index.cast("int"))
    mask = bit_or(when(index < _MASK_BITS, bit).otherwise(0))
    overflow = sort_array(collect_list(when(index >= _MASK_BITS, index)))
    signatures = materialize(
        large_members.groupBy("item").agg(_signature(mask, overflow))
    )
    classes = materialize(
        signatures.groupBy("signature").agg(F.min("item").alias("kind"))
    )
    representatives = lookup_join(
        large_members, classes.withColumnRenamed("kind", "item"), ["item"]
    )
    large_groups = LargeGroups(
        materialize(
            lookup_join(signatures, classes, ["signature"]).select("item", "kind")
        ),
        materialize(
            _split_into_blocks(
                representatives.select(index.alias("group"), "item", "signature"), 1
            )
        ),
    )
    regular_members = lookup_join(
        members.filter(index.isNull()).drop("number"), signatures, ["item"], "left"
    )
    regular_members = regular_members.withColumn(
        "signature", coalesce("signature", empty_signature)
    )
    return Overlaps(_count_cooccurrences(materialize(regular_members)), large_groups)


def get_top_neighbours(overlaps: Overlaps, k: int, min_shared: int) -> DataFrame:
    """Return each item's top ``k`` neighbours as ``item``, ``other``, ``shared`` and ``rank``.

    Neighbours must share at least ``min_shared`` groups. They are ranked by ``shared`` descending,
    with ties broken by ``other`` ascending.
    """
    shared_count = (col("ordinary") + col("giant")).alias("shared")
    has_min_shared = col("shared") >= min_shared
    top_pairs = _get_top_pairs(
        symmetrize_pairs(
            overlaps.pairs.select("item", "other", shared_count).filter(has_min_shared)
        ),
        "item",
        k,
    )
    if overlaps.giants is None:
        return top_pairs

    # Among pairs that share only large groups, only the lowest items of the top classes can reach
    # the top k. Keep k + 1 at each step, because the candidates may include the item itself.
    members = overlaps.giants.members
    class_pairs = (
        overlaps.giants.meetings()
        .select("kind", "other", "shared")
        .filter(has_min_shared)
    )
    top_classes = _get_top_pairs(class_pairs, "kind", k + 1).select(
        "kind", col("other").alias("of_kind"), "shared"
    )
    tied_members = members.toDF("other", "of_kind").withColumn("shared", lit(0))
    lowest_items = _get_top_pairs(tied_members, "of_kind", k + 1)
    class_candidates = lookup_join(
        materialize(top_classes), lowest_items.select("of_kind", "other"), ["of_kind"]
    )
    top_per_class = materialize(
        _get_top_pairs(class_candidates, "kind", k + 1).select(
            "kind", "other", "shared"
        )
    )
    candidates = (
        top_pairs.drop("rank")
        .unionByName(
            lookup_join(members, top_per_class, ["kind"])
            .filter("item != other")
            .drop("kind")
        )
        .groupBy("item", "other")
        .agg(F.max("shared").alias("shared"))
    )
    return _get_top_pairs(candidates, "item", k)


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions: as is, and with ``item`` and ``other`` swapped."""
    swapped = struct(col("other").alias("item"), col("item").alias("other"))
    value_cols = [name for name in pairs.columns if name not in ("item", "other")]
    return pairs.select(inline(array(struct("item", "other"), swapped)), *value_cols)


def _get_top_pairs(pairs: DataFrame, partition_col: str, k: int) -> DataFrame:
    rank_window = Window.partitionBy(partition_col).orderBy(desc("shared"), "other")
    return pairs.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _signature(mask: Column, overflow: Column) -> Column:
    return struct(mask.alias("mask"), overflow.alias("further")).alias("signature")


def _common_groups() -> tuple[Column, Column]:
    """Return the bit mask and overflow array of the large groups shared by both items of a pair."""
    left = col("signature")
    right = col("other_signature")
    intersection = array_intersect(left["further"], right["further"])
    overflow = when(size(left["further"]) > 0, intersection).otherwise(left["further"])
    return left["mask"].bitwiseAND(right["mask"]), overflow


def _count_shared_large_groups() -> Column:
    mask, overflow = _common_groups()
    return (bit_count(mask) + size(overflow)).cast("long")


def _count_cooccurrences(members: DataFrame) -> DataFrame:
    """Count the regular and large groups shared by each pair of co-occurring items."""
    blocks = _split_into_blocks(members, 2)
    return (
        _join_blockwise(blocks, blocks)
        .filter("item < other")
        .groupBy("item", "other")
        .agg(
            count("*").alias("ordinary"),
            F.max(_count_shared_large_groups()).alias("giant"),
        )
    )


def _split_into_blocks(members: DataFrame, min_group_size: int) -> DataFrame:
    """Hash each group's members into blocks, dropping groups smaller than ``min_group_size``.

    Adds the group's block count as ``strips`` and the member's block index as ``own``.
    """
    block_counts = (
        members.groupBy("group")
        .count()
        .filter(col("count") >= min_group_size)
        .select("group", ceil(col("count") / _TILE_MEMBERS).alias("strips"))
    )
    block_index = pmod(xxhash64("item"), "strips")
    return lookup_join(members, block_counts, ["group"]).withColumn("own", block_index)


def _join_blockwise(members: DataFrame, others: DataFrame) -> DataFrame:
    """Pair each ``item`` with every ``other`` in its group, one pair of blocks at a time."""
    opposite_block = explode(sequence(lit(0), col("strips") - 1))
    left = members.withColumn("column", opposite_block).withColumnRenamed("own", "row")
    right_renames = {"own": "column", "item": "other", "signature": "other_signature"}
    right = (
        others.withColumn("row", opposite_block)
        .withColumnsRenamed(right_renames)
        .drop("strips")
    )
    join_keys = ["group", "row", "column"]
    # Fix the partition count, because Spark would size tasks by the join's input, not its output.
    num_partitions = shuffle_partitions(members.sparkSession)
    return left.repartition(num_partitions, *join_keys).join(
        right.hint("shuffle_hash"), join_keys
    )
