"""Tests for connected components and hop distances against a reference breadth-first search."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from cleanmart.operators import components, distances
from cleanmart.operators.components import NotConverged, connected_components
from cleanmart.operators.distances import hops_to_min_id
from cleanmart.operators.id_mapping import (
    match_on_values,
    merge_links,
    build_id_mapping,
)
from tests.support import assert_same_rows, frame

LINKS_SCHEMA = "id1 bigint, id2 bigint"


def make_graph_edges() -> list[tuple]:
    rng = random.Random(4)
    sorted_chain = pairwise(range(1_000, 1_150))
    shuffled_chain = pairwise(rng.sample(range(2_000, 2_200), 130))
    cycle = pairwise([*range(300, 320), 300])
    star = ((leaf, 450) for leaf in range(400, 500))
    clique_with_tail = [
        *combinations(range(600, 605), 2),
        *pairwise([604, 590, 591, 580]),
    ]
    corner_cases = [(7, 7), (8, None), (None, None), (-(2**63), 2**63 - 1)]
    duplicates = [(20, 21), (21, 20), (20, 21)]
    return [
        *sorted_chain,
        *shuffled_chain,
        *cycle,
        *star,
        *clique_with_tail,
        *corner_cases,
        *duplicates,
    ]


def search(edges: list[tuple]) -> list[tuple]:
    """Return `(id, minimum reachable id, hops)` for each ID linked to another, using BFS."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        if None not in (src, dst) and src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    visited = {}
    for root in sorted(neighbours):
        frontier, hops = {root} - visited.keys(), 0
        while frontier:
            visited.update({node: (node, root, hops) for node in frontier})
            frontier = {
                other for node in frontier for other in neighbours[node]
            } - visited.keys()
            hops += 1
    return list(visited.values())


def test_connected_components_of_chains_cycles_and_stars(spark, any_scale):
    edges = make_graph_edges()
    expected = [row[:2] for row in search(edges)]
    assert_same_rows(connected_components(frame(spark, LINKS_SCHEMA, edges)), expected)


def test_connected_components_raises_if_not_converged(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(components, "MAX_PASSES", 1)
    with pytest.raises(NotConverged):
        connected_components(frame(spark, LINKS_SCHEMA, pairwise(range(200))))


def test_hops_within_single_task_components(spark):
    edges = make_graph_edges()
    assert_same_rows(hops_to_min_id(frame(spark, LINKS_SCHEMA, edges)), search(edges))


def test_hops_within_oversized_components(spark, monkeypatch):
    monkeypatch.setattr(distances, "LINKS_PER_TASK", 8)
    star_with_min_id_hub = [(50, leaf) for leaf in range(51, 70)]
    edges = make_graph_edges() + star_with_min_id_hub
    assert_same_rows(hops_to_min_id(frame(spark, LINKS_SCHEMA, edges)), search(edges))


def passes(caplog) -> int:
    return sum(record.name == distances.__name__ for record in caplog.records)


def test_hops_within_deep_component_that_cannot_be_contracted(
    spark, monkeypatch, caplog
):
    caplog.set_level("INFO", distances.__name__)
    monkeypatch.setattr(distances, "LINKS_PER_TASK", 12_000)
    monkeypatch.setattr(distances, "MAX_SEPARATE_PASSES", 2)
    edges = [(i, (i + step) % 3_000) for i in range(3_000) for step in range(1, 7)]
    assert_same_rows(hops_to_min_id(frame(spark, LINKS_SCHEMA, edges)), search(edges))
    assert passes(caplog) <= 12


def test_thousand_hop_graph_is_contracted_in_few_passes(spark, monkeypatch, caplog):
    caplog.set_level("INFO", distances.__name__)
    monkeypatch.setattr(distances, "LINKS_PER_TASK", 2_500)
    edges = [(i, i + step) for i in range(2_000) for step in (1, 2)]
    assert_same_rows(hops_to_min_id(frame(spark, LINKS_SCHEMA, edges)), search(edges))
    assert passes(caplog) <= 12


def test_unlinked_ids_map_to_themselves(spark):
    edges_df = frame(spark, LINKS_SCHEMA, [(1, 2), (2, 3), (3, 5), (7, 8), (9, None)])
    users_df = frame(spark, "user bigint", [(1,), (4,), (4,), (None,)])
    expected = {1: 1, 2: 1, 3: 1, 5: 1, 4: 4, 7: 7, 8: 7, 9: 9}
    assert_same_rows(build_id_mapping(edges_df, users_df), expected.items())


def test_id_mapping_supports_string_ids(spark):
    edges_df = frame(spark, "id1 string, id2 string", pairwise("hgfedcba"))
    assert_same_rows(
        build_id_mapping(edges_df), [(letter, "a") for letter in "abcdefgh"]
    )


def test_incremental_merge_matches_full_rebuild(spark):
    edges = make_graph_edges()
    random.Random(5).shuffle(edges)
    initial_df = frame(spark, LINKS_SCHEMA, edges[:250])
    new_df = frame(spark, LINKS_SCHEMA, edges[250:])
    merged = (
        merge_links(build_id_mapping(initial_df), new_df)
        .select("id", "new_id")
        .collect()
    )
    assert_same_rows(merged, build_id_mapping(frame(spark, LINKS_SCHEMA, edges)))

    rerun_df = merge_links(frame(spark, "id bigint, new_id bigint", merged), new_df)
    assert all(row.previous_id == row.new_id for row in rerun_df.collect())


def test_match_on_values_is_transitive_and_ignores_nulls(spark):
    id_values = [(3, "a"), (2, "a"), (2, "b"), (1, "b"), (4, None), (5, None), (6, "c")]
    matched_df = match_on_values(frame(spark, "id bigint, value string", id_values))
    assert_same_rows(matched_df, [(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6)])
