"""Merkle tree fingerprints of documents, built with native Spark SQL expressions.

Leaves are newline-delimited paragraphs. Sections use content-defined chunking: a section ends after
a blank line or a paragraph whose hash meets the boundary condition, so inserting a paragraph
changes only its own section. Equal root hashes imply equal texts. When the roots differ, only the
unmatched sections are traversed to find the edited paragraphs.

A tree is one struct, ``(root, sections: [(hash, paragraphs: [(hash, start, end)])])``, with hex
SHA-256 digests and code point offsets. It can be persisted and compared later without the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    greatest,
    length,
    lit,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from reelmart.llm.arrays import (
    let,
    cumulative_sums,
    span,
    split_before,
    total_span_length,
)
from reelmart.schema import unique_column_name


def with_merkle_tree(docs: DataFrame, section_paragraphs: int = 4) -> DataFrame:
    """Add the Merkle ``tree`` of each full text and its root as ``fingerprint``, without a shuffle.

    Null is treated as empty text, which has one empty paragraph. Equal texts produce equal trees.
    All rows are preserved, including duplicates; existing output columns are overwritten.
    """
    trees = docs.withColumn("tree", merkle_tree(col("text"), section_paragraphs))
    return trees.withColumn("fingerprint", col("tree.root"))


def with_tree_diff(df: DataFrame, old: str, new: str) -> DataFrame:
    """Compare the trees in two columns, adding the fields of :func:`compare_trees` as columns."""
    diff_col = unique_column_name(df, "outcome")
    compared = df.withColumn(diff_col, compare_trees(col(old), col(new)))
    fields = compared.schema[diff_col].dataType.names
    return compared.withColumns({name: col(diff_col)[name] for name in fields}).drop(
        diff_col
    )


def merkle_tree(text: Column, section_paragraphs: int = 4) -> Column:
    """Build the Merkle tree of a text, averaging ``section_paragraphs`` paragraphs per section."""

    def build_leaf(paragraph: Column, next_start: Column) -> Column:
        start = next_start - 1 - length(paragraph)
        end = next_start - 1
        return struct(
            _hash_node("paragraph", paragraph), start.alias("start"), end.alias("end")
        )

    def build_leaves(paragraphs: Column) -> Column:
        lengths = transform(paragraphs, lambda paragraph: length(paragraph) + 1)
        return zip_with(paragraphs, cumulative_sums(lengths), build_leaf)

    def is_section_start(previous: Column, _: Column) -> Column:
        is_blank = previous["start"] == previous["end"]
        return is_blank | (F.hash(previous["hash"]) % section_paragraphs == 0)

    def build_section(paragraphs: Column) -> Column:
        return struct(
            _hash_node("section", paragraphs["hash"]), paragraphs.alias("paragraphs")
        )

    def build_tree(sections: Column) -> Column:
        root = _hash_node("document", sections["hash"])
        return struct(root.alias("root"), sections.alias("sections"))

    leaves = let(split(coalesce(text, lit("")), "\n"), build_leaves)
    return let(
        transform(split_before(leaves, is_section_start), build_section), build_tree
    )


def compare_trees(old: Column, new: Column) -> Column:
    """Diff two trees into a struct of ``equal``, ``likeness``, ``removed`` and ``added``.

    ``removed`` holds the spans of paragraphs found only in the old text, and ``added`` those found
    only in the new text. ``likeness`` is the fraction of both texts' characters, excluding
    newlines, that belong to matched paragraphs. Moved paragraphs still match, and duplicates are
    matched one-to-one. The result is null if either tree is null.
    """

    def get_paragraphs(sections: Column) -> Column:
        return flatten(sections["paragraphs"])

    def diff_paragraphs(sections: Column) -> Column:
        paragraphs = array(
            get_paragraphs(sections["old"]), get_paragraphs(sections["new"])
        )
        return let(paragraphs, _find_unmatched_nodes)

    def get_spans(leaves: Column) -> Column:
        return sort_array(
            transform(leaves, lambda leaf: span(leaf["start"], leaf["end"]))
        )

    def build_diff(trees: Column, edited: Column) -> Column:
        equal = trees[0]["root"] == trees[1]["root"]
        size = total_span_length(get_paragraphs(flatten(trees["sections"])))
        shared = size - total_span_length(concat(edited["old"], edited["new"]))
        return struct(
            equal.alias("equal"),
            when(equal, 1.0)
            .otherwise(shared / greatest(size, lit(1)))
            .alias("likeness"),
            get_spans(edited["old"]).alias("removed"),
            get_spans(edited["new"]).alias("added"),
        )

    def compare(trees: Column) -> Column:
        changed = trees[0]["root"] != trees[1]["root"]
        sections = transform(
            trees["sections"], lambda nodes: F.filter(nodes, lambda _: changed)
        )
        edited = let(let(sections, _find_unmatched_nodes), diff_paragraphs)
        return when(
            changed.isNotNull(), let(edited, lambda leaves: build_diff(trees, leaves))
        )

    return let(array(old, new), compare)


def _hash_node(level: str, content: Column) -> Column:
    """Hash a node with a level prefix, so text made of hashes cannot collide with their parent."""
    return sha2(concat_ws(" ", lit(level), content), 256).alias("hash")


def _find_unmatched_nodes(sides: Column) -> Column:
    """Match two node arrays one-to-one by hash; return the unmatched ``old`` and ``new`` nodes."""

    def tag_nodes(nodes: Column, side: Column) -> Column:
        def tag_node(node: Column, index: Column) -> Column:
            return struct(
                node["hash"].alias("hash"), side.alias("side"), index.alias("at")
            )

        return transform(nodes, tag_node)

    def filter_unmatched(group: Column) -> Column:
        # Old nodes sort first within a hash group, so nodes are paired from opposite ends.
        return F.filter(
            group, lambda tag, i: tag["side"] == group[F.size(group) - 1 - i]["side"]
        )

    def split_by_side(tags: Column) -> Column:
        def get_nodes(side: int) -> Column:
            side_tags = F.filter(tags, lambda tag: tag["side"] == side)
            return transform(side_tags, lambda tag: sides[side][tag["at"]])

        return struct(get_nodes(0).alias("old"), get_nodes(1).alias("new"))

    sorted_tags = sort_array(flatten(transform(sides, tag_nodes)))
    hash_groups = split_before(
        sorted_tags, lambda previous, tag: previous["hash"] != tag["hash"]
    )
    return let(flatten(transform(hash_groups, filter_unmatched)), split_by_side)
