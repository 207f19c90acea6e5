import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from deskroute.llm.components import connected_components
from deskroute.llm.tiles import find_spanning_edges
from tests.llm.corpus import reference_connected_components, table


def collect_components(edges_df) -> dict[int, int]:
    return dict(connected_components(edges_df).collect())


def test_chains_stars_and_duplicate_edges_match_union_find(spark):
    shuffled = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *pairwise(range(40)),
        *pairwise(shuffled),
        *((500, leaf) for leaf in range(400, 600)),
    ]
    edges += [(2**62 + 1, -(2**62)), (-(2**62), 2**62 + 1)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert (
        collect_components(table(spark, [*edges, (9999, 9999)], "id long, other long"))
        == expected
    )


def test_empty_edge_list_returns_no_components(spark):
    assert collect_components(table(spark, [], "id long, other long")) == {}


@pytest.mark.parametrize("block_weight", [7, 1000])
def test_tiled_components_match_all_pairs_comparison(spark, block_weight):
    rng = random.Random(1)
    values = {node: rng.randrange(400) for node in range(120)}
    members = [(node % 2, node, 1) for node in values] + [
        (2, node, 1) for node in range(10)
    ]

    def make_distance_predicate(payloads):
        numbers = np.asarray(payloads)
        return lambda left, right: abs(numbers[left] - numbers[right]) <= 4

    edges_df = find_spanning_edges(
        table(spark, members, "group long, id long, weight long"),
        table(spark, values.items(), "id long, payload long"),
        make_distance_predicate,
        block_weight,
    )
    pairs = [
        (left, right)
        for (left_group, left, _), (right_group, right, _) in combinations(members, 2)
        if left_group == right_group and abs(values[left] - values[right]) <= 4
    ]
    assert reference_connected_components(
        values, edges_df.collect()
    ) == reference_connected_components(values, pairs)


def test_large_clique_has_linear_edge_count_and_bounded_tile_size(spark):
    def make_match_all_predicate(payloads):
        assert len(payloads) < 400
        return lambda left, right: np.ones(len(left), bool)

    ids_df = spark.range(3000)
    members_df = ids_df.selectExpr("0L AS group", "id", "1 AS weight")
    edges = find_spanning_edges(
        members_df,
        ids_df.selectExpr("id", "id AS payload"),
        make_match_all_predicate,
        100,
    ).collect()
    assert len(edges) < 3100
    assert set(reference_connected_components(range(3000), edges).values()) == {0}
