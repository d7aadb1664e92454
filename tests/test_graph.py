"""Tests comparing graph algorithms and nearest-neighbour search with brute-force results."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfline.operators import graph, similarity
from shelfline.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.landed import create_df


def build_membership(teams: list[list[int]]):
    return materialize(
        graph.merge_duplicate_teams(
            create_df("team bigint, nodes array<bigint>", enumerate(teams))
        )
    )


def test_reachable_nodes_have_minimum_depth_in_cyclic_graph():
    # The chain is long enough to trigger stride doubling, and includes a shortcut and a back edge.
    chain = [(node, node + 1) for node in range(100, 120)] + [(112, 115), (119, 111)]
    edges = [(1, 2), (1, 2), (2, 3), (3, 1), (1, 3), (3, 3), (3, 4), (9, 1), *chain]
    reachable_df = graph.find_reachable_nodes(
        create_df("node int, target int", edges),
        create_df("origin int", [(1,), (4,), (100,)]),
    )
    expected_chain = [
        (100, 100 + step, step if step < 15 else step - 2) for step in range(1, 21)
    ]
    assert_same_rows(reachable_df, [(1, 2, 1), (1, 3, 1), (1, 4, 2), *expected_chain])


def test_connected_components_handle_long_chains_hubs_and_isolated_nodes():
    chain = random.Random(3).sample(range(100), 100)
    teams = [
        *map(list, itertools.pairwise(chain)),
        *([500, leaf] for leaf in range(200, 260)),
        [900],
    ]
    expected = (
        [(node, 0) for node in chain]
        + [(node, 200) for node in [*range(200, 260), 500]]
        + [(900, 900)]
    )
    assert_same_rows(graph.connected_components(build_membership(teams)), expected)


def test_pagerank_and_partner_counts_match_exact_solution():
    rng, size = random.Random(4), 60
    teams = [rng.sample(range(40), rng.choice([2, 2, 3, 5])) for _ in range(50)]
    teams += [
        *teams[:10],
        list(range(40)),
        list(range(25, 50)),
        *([40, leaf] for leaf in range(41, size)),
    ]
    weights = np.zeros((size, size))
    for team in teams:
        for pair in itertools.permutations(team, 2):
            weights[pair] += 1
    solution = np.linalg.solve(
        np.eye(size) - 0.85 * weights / weights.sum(axis=0), np.full(size, 0.15 / size)
    )

    membership = build_membership(teams)
    assert dict(graph.team_pagerank(membership).collect()) == pytest.approx(
        dict(enumerate(solution)), rel=1e-7
    )
    assert dict(graph.count_partners(membership).collect()) == dict(
        enumerate((weights > 0).sum(axis=0))
    )


def test_counts_partners_in_large_overlapping_teams_without_enumerating_pairs(spark):
    size = 60_000
    teams_df = spark.range(2).select(
        F.col("id").alias("team"),
        F.expr(f"sequence(id * 1000, id * 1000 + {size})").alias("nodes"),
    )
    counts_df = (
        graph.count_partners(materialize(graph.merge_duplicate_teams(teams_df)))
        .groupBy("partner_count")
        .count()
    )
    assert_same_rows(counts_df, [(size, 2000), (size + 1000, size + 1 - 1000)])


@pytest.mark.parametrize(
    ("vocabulary", "largest", "filing_cost"),
    [(8, 5, 20), (16, 12, 20), (16, 12, 0), (90, 60, 0.5)],
)
def test_nearest_neighbour_similarities_match_brute_force(
    vocabulary, largest, filing_cost, monkeypatch
):
    # A low indexing cost forces long signatures even on this small input, and a low per-cell
    # pair limit splits their buckets.
    monkeypatch.setattr(similarity, "_FILING_COST", filing_cost)
    monkeypatch.setattr(similarity, "_PAIRS_PER_CELL", 200)
    rng = random.Random(vocabulary)
    tags = [
        set(rng.sample(range(vocabulary), rng.randint(0, largest))) for _ in range(120)
    ] + [{0, 1}] * 60

    def jaccard(left: int, right: int) -> float:
        return len(tags[left] & tags[right]) / max(len(tags[left] | tags[right]), 1)

    expected = {}
    for item in range(len(tags)):
        ranked = sorted(
            (jaccard(item, other) for other in range(len(tags)) if other != item),
            reverse=True,
        )
        expected |= {
            (item, position): score
            for position, score in enumerate(ranked[:5], 1)
            if score >= 0.5
        }

    items_df = create_df(
        "id bigint, tags array<bigint>",
        [(item, list(tag_set)) for item, tag_set in enumerate(tags)],
    )
    neighbours = similarity.nearest_neighbours(items_df, 5, 0.5).collect()
    assert sorted((row.id, row.position) for row in neighbours) == sorted(expected)
    assert len(
        {(row.id, row.other_id) for row in neighbours if row.id != row.other_id}
    ) == len(neighbours)
    for row in neighbours:
        assert (
            row.similarity
            == jaccard(row.id, row.other_id)
            == expected[row.id, row.position]
        )


def test_candidate_pairs_grow_subquadratically_for_large_dissimilar_sets():
    def count_candidates(num_sets: int) -> int:
        rng = random.Random(num_sets)
        sets = [
            (set_id, rng.sample(range(400), 33), 33, 0.5) for set_id in range(num_sets)
        ]
        candidates_df = similarity.candidate_pairs(
            create_df(
                "set_id bigint, tags array<bigint>, size int, floor double", sets
            ),
            0.5,
        )
        return candidates_df.select("set_id", "other_set").distinct().count()

    small_count = count_candidates(250)
    large_count = count_candidates(1000)
    assert large_count < 8 * small_count and large_count < 1000**2 / 100
