import math

import numpy as np
import pytest

from deskroute.llm import vector_graph
from deskroute.llm.embedding_dedup import GraphIndex, near_duplicate_vectors
from deskroute.llm.salting import MAX_ROWS_PER_KEY
from deskroute.llm.vector_shards import HOME, VISITOR, ClusterShards
from tests.llm.corpus import (
    reference_connected_components,
    table,
    with_clashing_columns,
)
from tests.support import session_settings

SCHEMA = "vec_id long, embedding array<float>, label int"


def make_vectors_at_cosine(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, generate a random unit vector with the given cosine similarity."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = vector_graph.unit_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1)[:, None] * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def make_vectors_with_near_duplicates(size: int, clique: int) -> np.ndarray:
    """Generate random vectors, neighbors on both sides of the threshold and one dense cluster."""
    rng = np.random.default_rng(0)
    base = vector_graph.unit_vectors(rng.normal(size=(size, 64)))
    neighbors = make_vectors_at_cosine(
        base[: size // 3], rng.uniform(0.92, 0.96, size // 3), rng
    )
    # 10% of the cluster lies near its boundary and matches only some of the other members.
    cosines = np.where(np.arange(clique) % 10, 0.995, rng.uniform(0.9, 0.99, clique))
    cluster = make_vectors_at_cosine(np.tile(base[-1], (clique, 1)), cosines, rng)
    return np.concatenate([base, neighbors, cluster, base[:20]]).astype(np.float32)


def exact_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    normalized = vector_graph.unit_vectors(vectors)
    return (normalized @ normalized.T >= 0.93) & ~np.eye(len(normalized), dtype=bool)


def embeddings(spark, vectors: np.ndarray):
    return table(spark, ((i, row, 0) for i, row in enumerate(vectors.tolist())), SCHEMA)


def test_sharded_search_has_high_recall_and_no_false_positives(spark):
    vectors = make_vectors_with_near_duplicates(900, clique=600)
    adjacency = exact_adjacency_matrix(vectors)
    result = near_duplicate_vectors(
        embeddings(spark, vectors), GraphIndex(shard_size=256)
    )
    result = result.toPandas().sort_values("vec_id")
    exact_counts = adjacency.sum(axis=1)
    counts = result["n_links"].to_numpy()
    assert (counts <= exact_counts).all() and counts.sum() % 2 == 0
    assert counts.sum() >= 0.99 * exact_counts.sum()
    assert counts[exact_counts < 5].sum() >= 0.93 * exact_counts[exact_counts < 5].sum()
    expected_components = np.array(
        list(
            reference_connected_components(
                range(len(vectors)), np.argwhere(adjacency)
            ).values()
        )
    )
    assert (expected_components[result["component_id"]] == expected_components).all()
    assert (result["component_id"] == expected_components).mean() > 0.98
    assert (result["kept"] == (result["component_id"] == result["vec_id"])).all()


def test_salting_hot_keys_does_not_change_edges(spark):
    input_df = embeddings(spark, make_vectors_with_near_duplicates(150, clique=300))
    index = GraphIndex(shard_size=256)
    unsalted = near_duplicate_vectors(input_df, index).collect()
    with session_settings(spark, {MAX_ROWS_PER_KEY.setting: 1}):
        salted = near_duplicate_vectors(input_df, index).collect()
    assert sorted(row[:4] for row in salted) == sorted(row[:4] for row in unsalted)


def test_audit_widens_search_when_recall_is_too_low(spark):
    vectors = make_vectors_with_near_duplicates(600, clique=0)
    narrow_index = GraphIndex(
        shard_size=128, margin=0.8, degree=8, beam=6, least_recall=0.97
    )
    result = near_duplicate_vectors(embeddings(spark, vectors), narrow_index).toPandas()
    assert result["audited_recall"].min() >= 0.97
    assert result["n_links"].sum() >= 0.97 * exact_adjacency_matrix(vectors).sum()


def test_invalid_vectors_match_nothing_and_duplicates_match_each_other(spark):
    unit = [1.0, 0.0]
    rows = [
        (1, unit, 0),
        (1, unit, 0),
        (2, unit, 0),
        (3, [1e30, -0.0], 0),
        (4, [0.94, 0.34], 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows += [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (30, unit, None),
        (31, unit, None),
        (32, unit, 1),
        (33, [1.0, 0.0, 0.0], 0),
    ]
    input_df = with_clashing_columns(table(spark, [*rows, (None, unit, 0)], SCHEMA))
    actual = sorted(row[:4] for row in near_duplicate_vectors(input_df).collect())
    singletons = [(row[0], 0, row[0], True) for row in rows[5:]]
    assert (
        actual == [(vec_id, 3, 1, vec_id == 1) for vec_id in (1, 2, 3, 4)] + singletons
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(table(spark, [], SCHEMA)).collect() == []


def test_collinear_points_get_bounded_shards_without_replication(spark):
    points_df = spark.range(1, 500).selectExpr(
        "id", "array(id, id * 2D) AS vector", "0L AS scope"
    )
    assignments = (
        ClusterShards(size=100, threshold=0.93, margin=2).seats(points_df).toPandas()
    )
    assert len(assignments) == 499
    assert (
        assignments[assignments["role"] != VISITOR].groupby("cell").size().max() <= 100
    )
    assert sorted(assignments[assignments["role"] == HOME]["id"]) == list(range(1, 500))


def test_pruning_drops_candidate_reachable_via_closer_neighbor():
    angles = np.radians([0, 10, 20, -30])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbors = vector_graph.robust_prune(
        points, np.array([0]), np.array([[2, 1, 3, 1, 0, 4]]), 3
    )
    assert neighbors.tolist() == [[1, 3, 4]]


@pytest.mark.parametrize("size", [1, 2, 800])
def test_range_search_from_medoids_is_not_limited_by_beam_width(size):
    points = vector_graph.unit_vectors(
        make_vectors_with_near_duplicates(600, clique=300)
    )
    points = points[np.random.default_rng(1).permutation(len(points))]
    nodes, queries = points[:size], points[800:]
    graph = vector_graph.build_graph(nodes, degree=20, beam=24)
    actual = vector_graph.range_search(
        nodes, graph, queries, np.full(len(queries), size), 0.93, 24
    )
    exact = queries @ nodes.T >= 0.93
    assert not (actual & ~exact).any()
    is_sparse = exact.sum(axis=1) < 5
    assert (
        actual.sum() >= 0.99 * exact.sum()
        and actual[is_sparse].sum() >= 0.9 * exact[is_sparse].sum()
    )
