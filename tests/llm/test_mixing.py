"""Tests for data mixing: word targets, source distribution across shards and block contents."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, sequence, transform

from reelmart.llm.mixing import assign_cyclic_weights, permute_index, plan_mix
from reelmart.llm.queries import mix_sources
from reelmart.session import session_settings
from tests.llm.support import documents
from tests.support import make_df, collect_rows


def make_numbered_document(doc_id, n_words, source):
    return doc_id, "\n".join(f"{doc_id}.{n}" for n in range(n_words)), "aa", source


def weights(spark, **source_weights):
    return make_df(spark, source_weights.items(), "source string, weight double")


def test_permutations_are_complete_and_differ_by_key(spark):
    cases_df = make_df(
        spark, [(n, key) for n in (1, 2, 7, 1000) for key in (0, 1)], "n long, key long"
    )
    indices = sequence(lit(0), col("n") - 1)
    permuted = transform(
        indices, lambda index: permute_index(index, col("n"), col("key"))
    )
    permutations = [perm for (perm,) in collect_rows(cases_df.select(permuted))]
    assert all(sorted(perm) == list(range(len(perm))) for perm in permutations)
    assert (
        np.abs(np.corrcoef([range(1000), *permutations[-2:]]) - np.eye(3)).max() < 0.1
    )


def test_source_targets_match_hand_computed_values(spark, tmp_path):
    # In code point order, the weights are B 5, a 2, b 1, é 5, null 2. B, é and null hit the epoch cap.
    sizes = {"b": 6000, "a": 3000, None: 900, "é": 100, "B": 0}
    rows = [
        make_numbered_document(n, size // 4, source)
        for n, (source, size) in enumerate([*sizes.items()] * 4)
    ]
    documents(spark, [*rows, (99, None, "aa", "B")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = collect_rows(mix_sources(spark, str(tmp_path)))
    targets = {"B": 0, "é": 300, None: 2700, "a": 7000 * 2 / 3, "b": 7000 / 3}
    sampled_words = Counter()
    for _, size, source_size, target, n_words, source in result:
        assert (size * 4, source_size) == (
            sizes[source],
        ) * 2 and 0 <= n_words <= 3 * size
        assert target == pytest.approx(targets[source])
        sampled_words[source] += n_words
    assert len(result) == 21
    assert sampled_words == {
        source: round(target) for source, target in targets.items()
    }


def test_block_text_matches_spans_and_repeats_only_after_a_full_epoch(spark):
    rows = [make_numbered_document(n, n % 23, "ab"[n % 4 > 0]) for n in range(80)]
    edge_cases = [
        make_numbered_document(90, 700, "b"),
        rows[5],
        make_numbered_document(None, 3, "a"),
        make_numbered_document(91, 9, "unweighed"),
    ]
    docs = documents(spark, rows + edge_cases)
    words_by_id = {row[0]: row[1].split() for row in rows + edge_cases}
    mix = plan_mix(docs, weights(spark, a=1, b=3), block_words=16, shard_blocks=10)
    blocks = mix.blocks(docs).orderBy("shard", "slot").toArrow().to_pylist()
    assert [(b["shard"], b["slot"]) for b in blocks] == [
        divmod(n, 10) for n in range(len(blocks))
    ]
    total_words = sum(len(row[1].split()) for row in rows + edge_cases)
    assert sum(block["n_words"] for block in blocks) == pytest.approx(
        total_words, abs=1
    )
    usage_counts = defaultdict(Counter)
    epochs = defaultdict(list)
    for block in blocks:
        positions = [
            (s, s["first_word"] + n)
            for s in block["spans"]
            for n in range(s["n_words"])
        ]
        assert block["text"].split(" ") == [
            words_by_id[s["doc_id"]][n] for s, n in positions
        ]
        assert len(positions) == block["n_words"]
        usage_counts[block["source"]].update((s["row"], n) for s, n in positions)
        epochs[block["source"]].append((block["shard"], block["epoch"]))
    assert {
        source: set(counts.values()) for source, counts in usage_counts.items()
    } == {"a": {1, 2}, "b": {1}}
    assert sum(block["n_words"] < 16 for block in blocks) <= 3
    assert sorted(epochs["a"]) == sorted(epochs["a"], key=lambda pair: pair[::-1])


def test_shard_counts_have_multinomial_variance_and_are_deterministic(spark):
    docs = documents(
        spark, [make_numbered_document(n, 400, "ab"[n % 2]) for n in range(100)]
    )

    def collect_planned_blocks(df, seed=0):
        weights_df = assign_cyclic_weights(df, [1, 3])
        mix = plan_mix(df, weights_df, block_words=4, shard_blocks=50, seed=seed)
        return sorted(
            collect_rows(mix.blocks().select("shard", "slot", "source", "spans.doc_id"))
        )

    blocks = collect_planned_blocks(docs)
    counts = np.bincount([shard for shard, _, source, _ in blocks if source == "a"])
    assert counts.mean() == 50 / 4
    assert counts.var() == pytest.approx(50 * 3 / 16, rel=0.3)
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        assert collect_planned_blocks(docs.repartition(7)) == blocks
    assert collect_planned_blocks(docs, seed=1) != blocks
