"""Tests for document Merkle trees against hashes and paragraph counts computed in Python."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from reelmart.llm.fingerprints import merkle_tree, with_tree_diff, with_merkle_tree
from tests.llm.support import collect_by_id, documents, generate_text
from tests.support import make_df, collect_rows


def sha256_digest(*parts):
    return hashlib.sha256(" ".join(parts).encode()).hexdigest()


def spans(*bounds):
    return [{"start": start, "end": end} for start, end in bounds]


def collect_edits(spark, pairs):
    texts_df = make_df(spark, pairs, "old string, new string")
    trees_df = texts_df.select(
        *(merkle_tree(col(name)).alias(name) for name in texts_df.columns)
    )
    return collect_rows(with_tree_diff(trees_df, "old", "new").drop("old", "new"))


def test_nodes_hash_children_and_leaves_reconstruct_text(spark):
    texts = [
        "",
        "\n",
        "a",
        "a\n",
        "🎬é\n\nb\r\nc",
        generate_text(1, 900),
        sha256_digest("paragraph", "a"),
    ]
    trees = collect_by_id(with_merkle_tree(documents(spark, [*texts, None])), "tree")
    for text, tree in zip(texts, trees.values()):
        paragraphs = []
        for section in tree["sections"]:
            section_paragraphs = [
                text[leaf["start"] : leaf["end"]] for leaf in section["paragraphs"]
            ]
            assert section["hash"] == sha256_digest(
                "section", *(sha256_digest("paragraph", p) for p in section_paragraphs)
            )
            paragraphs += section_paragraphs
        assert "\n".join(paragraphs) == text
        assert tree["root"] == sha256_digest(
            "document", *(node["hash"] for node in tree["sections"])
        )
    assert trees[len(texts)] == trees[0]
    assert len({tree["root"] for tree in trees.values()}) == len(texts)


def test_inserting_paragraph_preserves_other_section_hashes(spark):
    text = generate_text(2, 3000)
    trees = collect_by_id(
        with_merkle_tree(documents(spark, [text, f"Preface\n{text}"])), "tree"
    )
    old_hashes, new_hashes = (
        {section["hash"] for section in tree["sections"]} for tree in trees.values()
    )
    assert len(old_hashes) > 10 and len(old_hashes - new_hashes) <= 1


def test_tree_diff_matches_hand_computed_edits(spark):
    pairs = [
        ("aa\n🎬b\ncc", "aa\nxyz\ncc\nd"),
        (None, ""),
        ("a\nb", "b\na"),
        ("\n", ""),
    ]
    assert collect_edits(spark, pairs) == [
        (False, 8 / 14, spans((3, 5)), spans((3, 6), (10, 11))),
        (True, 1.0, [], []),
        (False, 1.0, [], []),
        (False, 0.0, spans((1, 1)), []),
    ]


def test_tree_diff_matches_brute_force_paragraph_diff(spark):
    rng = random.Random(4)
    pool = ["", *(f"line {'é' * n}" for n in range(12))]
    old_docs = [rng.choices(pool, k=rng.randint(1, 40)) for _ in range(60)]
    new_docs = [
        old[: rng.randrange(40)] + rng.choices(pool, k=3) + old[20:] for old in old_docs
    ]
    pairs = [("\n".join(old), "\n".join(new)) for old, new in zip(old_docs, new_docs)]
    for texts, (_, similarity, *edits) in zip(pairs, collect_edits(spark, pairs)):
        old, new = (Counter(text.split("\n")) for text in texts)
        edit_counts = [
            Counter(t[s["start"] : s["end"]] for s in edit_spans)
            for t, edit_spans in zip(texts, edits)
        ]
        assert edit_counts == [old - new, new - old]
        shared_chars, total_chars = (
            len("".join(counts.elements())) for counts in (old & new, old + new)
        )
        assert similarity == pytest.approx(2 * shared_chars / total_chars)


def test_tree_diff_handles_large_paragraph_count(spark):
    text = "same\n" * 40_000 + "".join(f"{n}\n" for n in range(40_000))
    ((_, _, removed, added),) = collect_edits(spark, [(text + "x", text + "yz")])
    assert removed + added == spans(
        (len(text), len(text) + 1), (len(text), len(text) + 2)
    )


def test_tree_diff_returns_null_for_null_tree(spark):
    trees_df = with_merkle_tree(documents(spark, ["a"]))
    trees_df = trees_df.withColumn("none", when(col("doc_id") < 0, col("tree")))
    assert collect_rows(
        with_tree_diff(trees_df, "tree", "none").select("equal", "likeness")
    ) == [(None, None)]
