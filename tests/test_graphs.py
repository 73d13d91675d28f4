"""Tests for connected components, overlaps and PageRank against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import pytest
from pyspark.sql.functions import explode, lit

from reelmart.operators import overlap
from reelmart.operators.components import connected_components
from reelmart.plans.movies import cast_network_rank, movies_bought_together
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    make_df,
    physical_plan,
    query_duckdb,
    collect_rows,
    write_warehouse,
)


def brute_force_centrality(folder, iterations):
    co_stars = defaultdict(set)
    for (cast,) in query_duckdb(folder, "select movie_cast from movie_dt"):
        names = {token.strip(" ") for token in (cast or "").split(",")} - {""}
        for name in names:
            co_stars[name] |= names - {name}
    n = len(co_stars)
    ranks = {name: 1 / n for name in co_stars}
    for _ in range(iterations):
        dangling_mass = sum(ranks[name] for name in co_stars if not co_stars[name])
        contribs = {
            name: sum(ranks[v] / len(co_stars[v]) for v in co_stars[name])
            for name in ranks
        }
        ranks = {
            name: 0.15 / n + 0.85 * (contribs[name] + dangling_mass / n)
            for name in ranks
        }
    return [(name, len(co_stars[name]), ranks[name]) for name in ranks]


def test_connected_components_handles_long_chains_cycles_and_stars(spark):
    nodes = random.Random(5).sample(range(-1000, 1000), 400)
    chain = nodes[:300]
    cycle = nodes[300:320]
    star = nodes[320:]
    edges = [
        *pairwise(chain),
        *pairwise(cycle + cycle[:1]),
        *((star[0], node) for node in star),
    ]
    result = connected_components(
        make_df(spark, edges * 2 + [(5000, 5000)], "a long, b long")
    )
    expected = [
        (n, min(group))
        for group in (chain, cycle, star)
        for n in group
        if n > min(group)
    ]
    assert_same_rows(collect_rows(result), expected)


def test_centrality_matches_brute_force(spark, sample):
    assert_same_rows(
        collect_rows(cast_network_rank(spark, sample)),
        brute_force_centrality(sample, 20),
    )


@pytest.mark.parametrize("warehouse", ["awkward", "empty"])
def test_centrality_handles_edge_cases_and_empty_input(
    spark, as_if_large, request, warehouse
):
    folder = request.getfixturevalue(warehouse)
    result = cast_network_rank(spark, folder, iterations=3)
    assert_same_rows(collect_rows(result), brute_force_centrality(folder, 3))


def make_overlapping_groups(num_large_groups):
    """Sample `num_large_groups` groups of 12 items and 20 small groups from 60 items."""
    rng = random.Random(num_large_groups)
    return [
        rng.sample(range(60), size)
        for size in [12] * num_large_groups + [1, 2, 3, 3] * 5
    ]


@pytest.mark.parametrize("giants", [4, 20, 70])
def test_top_neighbours_match_brute_force_with_overlapping_large_groups(spark, giants):
    groups = make_overlapping_groups(giants)
    pair_counts = Counter(pair for group in groups for pair in permutations(group, 2))
    expected = []
    for item in range(60):
        neighbours = sorted(
            (-n, b) for (a, b), n in pair_counts.items() if a == item and n > 1
        )
        expected += [
            (item, other, -n, rank) for rank, (n, other) in enumerate(neighbours[:3], 1)
        ]
    rows = [(group_id, item) for group_id, group in enumerate(groups) for item in group]
    overlaps = overlap.find_overlaps(
        make_df(spark, rows, "group long, item long"), giant_from=10
    )
    assert_same_rows(
        collect_rows(overlap.get_top_neighbours(overlaps, k=3, min_shared=2)), expected
    )
    pairs_df = overlaps.giants.meetings().select("kind", "other")
    assert "Aggregate" not in physical_plan(pairs_df)
    assert max(Counter(collect_rows(pairs_df)).values()) == 1


@pytest.mark.parametrize("giants", [4, 20, 70])
def test_centrality_matches_brute_force_with_overlapping_large_casts(
    spark, tmp_path, giants
):
    casts = make_overlapping_groups(giants)
    movies = [
        {"movie_key": key, "movie_cast": ", ".join(f"Actor {n}" for n in cast)}
        for key, cast in enumerate([*casts, casts[0], [99]])
    ]
    folder = write_warehouse(tmp_path, movie_dt=movies)
    result = cast_network_rank(spark, folder, iterations=3, giant_from=10)
    assert_same_rows(collect_rows(result), brute_force_centrality(folder, 3))


def test_movies_bought_together_with_small_tiles_and_more_large_groups_than_mask_bits(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(overlap, "_TILE_MEMBERS", 4)
    result = movies_bought_together(spark, sample, giant_from=10)
    assert_matches_definition(movies_bought_together, result, sample)


def test_groups_containing_all_items_are_not_expanded_into_pairs(spark):
    items = spark.range(100_000).toDF("item")
    large_groups = items.select(explode(lit([1, 2])).alias("group"), "item")
    members = large_groups.union(
        make_df(spark, [(3, 500), (3, 90_000)], "group long, item long")
    )
    neighbours = overlap.get_top_neighbours(
        overlap.find_overlaps(members), k=2, min_shared=2
    )
    actual = sorted(collect_rows(neighbours.select("item", "rank", "other", "shared")))
    assert len(actual) == 200_000
    assert actual[:4] == [(0, 1, 1, 2), (0, 2, 2, 2), (1, 1, 0, 2), (1, 2, 2, 2)]
    assert actual[1000:1002] == [(500, 1, 90_000, 3), (500, 2, 0, 2)]
