"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from reelmart.llm import simhash
from reelmart.llm.corpus import read_corpus
from reelmart.llm.queries import group_near_duplicates
from reelmart.session import session_settings
from tests.llm.support import collect_by_id, documents, generate_text
from tests.support import assert_same_rows, make_df, collect_rows


def reference_simhash(text, shingle_size=3):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def find_close_pairs(fingerprints, max_distance):
    ids = list(fingerprints)
    values = np.array([fp % 2**64 for fp in fingerprints.values()], np.uint64)
    index_pairs = np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )
    return [(ids[i], ids[j]) for i, j in index_pairs]


def flip_bits(value, bits):
    return (value ^ sum(1 << bit for bit in bits)) % 2**64


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference_on_edge_cases(spark, size):
    texts = [None, "", " \t", "One", "one  TWO", "É\xa0é a\x0bb\x1cc d", "a b " * 9]
    texts.append(generate_text(1, 40_000))
    fingerprints = collect_by_id(
        simhash.with_simhash(documents(spark, texts), size), "fingerprint"
    )
    assert [value % 2**64 for value in fingerprints.values()] == [
        reference_simhash(t, size) for t in texts
    ]


def test_sample_groups_match_brute_force(spark, tiny):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in collect_by_id(read_corpus(spark, tiny), "text").items()
    }
    component_ids = reference_connected_components(
        fingerprints, find_close_pairs(fingerprints, 3)
    )
    assert len(set(component_ids.values())) < len(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert_same_rows(collect_rows(group_near_duplicates(spark, tiny)), expected)


@pytest.mark.parametrize(
    "distance, max_shard", [(3, 256), (3, 24), (1, 16), (5, 256), (0, 256)]
)
def test_edges_preserve_connectivity_in_chains_clusters_and_split_shards(
    spark, distance, max_shard
):
    rng = random.Random(distance)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(600):
        chain.append(
            flip_bits(chain[-1], rng.sample(range(64), rng.choice([0, 1]) + distance))
        )
    cluster = [flip_bits(centre, rng.sample(range(40, 64), 7)) for _ in range(300)]
    values = (
        np.array(list({0, 2**64 - 1, *chain, *cluster}), np.uint64)
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = make_df(spark, zip(values), "fingerprint long")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        edges = collect_rows(
            simhash.build_fingerprint_edges(fingerprints_df, distance, max_shard)
        )
    expected = find_close_pairs(dict(zip(values, values)), distance)
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, expected)


def test_dense_cluster_has_bounded_shard_size_and_edge_count(spark):
    fingerprints_df = spark.range(2**12).toDF("fingerprint")
    shard_sizes = (
        simhash._assign_shards(fingerprints_df, 3, 256).groupBy("shard").count()
    )
    assert shard_sizes.agg({"count": "max"}).first()[0] <= 256
    edges = collect_rows(simhash.build_fingerprint_edges(fingerprints_df).distinct())
    assert set(reference_connected_components(range(2**12), edges).values()) == {0}
    assert len(edges) < len(find_close_pairs({n: n for n in range(2**12)}, 3)) / 10


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text = generate_text(3, 2000)
    rows = [
        (5, long_text),
        (2, long_text + " more"),
        (None, long_text.upper()),
        (7, "solo"),
        (7, "solo"),
    ]
    docs = documents(
        spark, [*rows, (7, "same id"), (None, "no id"), (9, None), (8, " ")]
    )
    groups = simhash.find_near_duplicate_groups(docs).select("doc_id", "component_id")
    expected = [(5, 2), (2, 2), (None, 2), *[(7, 7)] * 3, (None, None), (9, 8), (8, 8)]
    assert_same_rows(collect_rows(groups), expected)
    deduplicated_df = simhash.drop_near_duplicates(docs).select("doc_id", "text")
    assert_same_rows(
        collect_rows(deduplicated_df),
        [rows[1], rows[3], (7, "same id"), (None, "no id"), (8, " ")],
    )
