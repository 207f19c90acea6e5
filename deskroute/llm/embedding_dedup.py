"""Near-duplicate detection for embeddings, using range search on a flat graph with robust pruning.

A graph is built for each of many overlapping cluster shards, and each vector's adjacency lists are
merged. Every vector then searches the merged graph within its assigned shards, starting from their
medoids. Each pair is owned by one shard, which verifies it in double precision and counts it for
both endpoints; tasks emit only counts and a spanning forest. Finally, recall is measured against a
brute-force search, and the search is widened if recall is too low.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    flatten,
    forall,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from deskroute.errors import DeskrouteError
from deskroute.llm import vector_graph
from deskroute.llm.arrays import (
    min_id_per_label,
    to_list_array,
    unpack_list_array,
    merge_labels,
    splitmix64,
    lengths_to_offsets,
    owners,
)
from deskroute.llm.components import connected_components
from deskroute.llm.frames import block_indices
from deskroute.llm.salting import salted_join
from deskroute.llm.vector_shards import (
    HOME,
    VISITOR,
    ClusterShards,
    extract_unit_vectors,
)
from deskroute.runtime.workspace import materialize

_MAX_SEARCH_EXPANSIONS = 4


class LowRecall(DeskrouteError):
    """Recall against brute force is below the minimum even with the widest search."""


@dataclass(frozen=True)
class GraphIndex:
    """Configuration for building and searching the vector index.

    ``margin`` is passed to :class:`ClusterShards`. The recall audit samples ``audit_queries``
    vectors by hash and compares them against all rows.
    """

    threshold: float = 0.93
    shard_size: int = 2048
    margin: float = 2.0
    degree: int = 20
    beam: int = 24
    audit_queries: int = 2048
    least_recall: float = 0.95

    def shard_graph(self, nodes: pa.Table) -> pa.Table:
        """Build the graph for one shard and return each node's ``neighbours``."""
        nodes = _sort_by_id_hash(nodes)
        graph = vector_graph.build_graph(
            extract_unit_vectors(nodes), self.degree, self.beam
        )[:-1]
        ids = np.asarray(nodes["id"])
        is_edge = graph < len(graph)
        neighbours = to_list_array(
            lengths_to_offsets(is_edge.sum(axis=1)), ids[graph[is_edge]]
        )
        return pa.table({"id": ids, "neighbours": neighbours})

    def tile_links(self, tile: pa.Table) -> pa.Table:
        """Search a shard with a block of queries.

        Returns ``id``, ``n_links`` and ``other``, the minimum connected id within the tile.
        """
        tile = _sort_by_id_hash(tile).sort_by("role")
        ids, role, copies = (
            np.asarray(tile[name]) for name in ("id", "role", "copies")
        )
        vectors = extract_unit_vectors(tile)
        query_idx = np.flatnonzero(tile["asks"])
        n_home = (role == HOME).sum()
        n_nodes = (role != VISITOR).sum()
        matches = np.zeros((len(ids), n_home), bool)
        if n_home:
            graph = vector_graph.build_adjacency(
                *_lookup(tile["neighbours"][:n_nodes], ids[:n_nodes]), n_nodes
            )
            query_nodes = np.minimum(query_idx, n_nodes)
            matches[query_idx] = vector_graph.range_search(
                vectors[:n_nodes],
                graph,
                vectors[query_idx],
                query_nodes,
                self.threshold,
                self.beam,
            )[:, :n_home]
        # Count each pair of HOME vectors once. If two vectors each appear in the other's home
        # shard, the lower-numbered shard owns the pair.
        matches[:n_home] = np.tril(matches[:n_home] | matches[:n_home].T, -1)
        home_shards, home_shard_idx = np.unique(
            np.asarray(tile["home"]), return_inverse=True
        )
        in_shard = np.zeros((n_home, len(home_shards)), bool)
        in_shard[_lookup(tile["cells"][:n_home], home_shards)] = True
        matches &= ~(in_shard & (home_shards < tile["cell"][0].as_py())).T[
            home_shard_idx
        ]

        edge_counts = np.einsum("ij,j->i", matches, copies[:n_home])
        labels = np.arange(len(ids))
        edge_counts[:n_home] += np.einsum("ij,i->j", matches, copies)
        for start in range(0, len(ids), 256):
            left, right = np.nonzero(matches[start : start + 256])
            merge_labels(labels, start + left, right)
        result = pa.table(
            {"id": ids, "n_links": edge_counts, "other": min_id_per_label(labels, ids)}
        )
        return result.filter(edge_counts > 0)


def near_duplicate_vectors(
    embeddings: DataFrame, index: GraphIndex = GraphIndex()
) -> DataFrame:
    """Cluster near-duplicate vectors and mark one vector to keep per cluster.

    Returns ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` per vector.

    Two vectors with the same non-null ``label`` and dimension share an edge if the search finds the
    pair and their cosine similarity is at or above the threshold. ``n_links`` counts direct
    neighbours, ``component_id`` is the minimum reachable id, and the vector with that id is marked
    ``kept``. Exact duplicates are indexed once and always connected. Recall is the mean fraction of
    true edges found per audited vector, or 1 if no audited vector has any.

    An ``embedding`` that is null, empty, all zeros, or has a null or non-finite element gets no
    edges. Rows are deduplicated by ``vec_id``, keeping the maximum by label and then embedding.
    Rows with a null ``vec_id`` are dropped. Other columns are ignored.
    """
    vectors = materialize(_prepare_unique_vectors(embeddings), "vectors")
    points = vectors.filter("key IS NOT NULL").groupBy("key", "scope", "vector")
    points = points.agg(F.min("id").alias("id"), count("*").alias("copies"))
    points = materialize(points, "points")
    for _ in range(1 + _MAX_SEARCH_EXPANSIONS):
        edges = _find_similarity_edges(points.drop("key"), index)
        counts = materialize(
            edges.groupBy("id").agg(F.sum("n_links").alias("found")), "counts"
        )
        recall = _estimate_recall(points, counts, index)
        if recall >= index.least_recall:
            break
        index = replace(index, margin=2 * index.margin, beam=2 * index.beam)
    else:
        raise LowRecall(
            f"recall stays at {recall:.3f}; raise the degree or the shard size"
        )

    components = connected_components(edges.select("id", "other"))
    clusters = points.join(counts, "id", "left").join(components, "id", "left")
    clusters = clusters.select(
        "key",
        (coalesce("found", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "id").alias("component_id"),
    )
    indexed = salted_join(vectors, clusters, "key").select(
        "id", "n_links", "component_id"
    )
    unindexed = vectors.filter("key IS NULL").select("id", lit(0), "id")
    result = indexed.union(unindexed).withColumnRenamed("id", "vec_id")
    is_representative = col("vec_id") == col("component_id")
    return result.withColumns(
        {"kept": is_representative, "audited_recall": lit(recall)}
    )


def _prepare_unique_vectors(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by id and add a comparison ``scope`` and a hash ``key`` (null if invalid)."""
    df = embeddings.filter("vec_id IS NOT NULL").groupBy(
        col("vec_id").cast("long").alias("id")
    )
    df = df.agg(F.max(struct("label", col("embedding").alias("vector"))).alias("row"))
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = col("label").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    key = array(*(xxhash64(lit(salt), "label", "vector") for salt in range(2)))
    return df.select("id", "row.*").select(
        "id",
        "vector",
        xxhash64("label", size("vector")).alias("scope"),
        when(is_valid, key).alias("key"),
    )


def _find_similarity_edges(points: DataFrame, index: GraphIndex) -> DataFrame:
    assignments = ClusterShards(index.shard_size, index.threshold, index.margin).seats(
        points
    )
    is_home = col("role") == HOME
    is_node = col("role") != VISITOR
    in_core = is_home & col("core").isNotNull()
    n_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    shards = (
        assignments.filter(is_node)
        .select("cell", "id", "vector")
        .repartition(n_partitions, "cell")
    )
    adjacency = shards.groupBy("cell").applyInArrow(
        lambda nodes: index.shard_graph(nodes), "id long, neighbours array<long>"
    )
    node_info = (
        adjacency.unionByName(
            assignments.select("id", "cell", "role"), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(
            array_sort(array_distinct(flatten(collect_list("neighbours")))),
            F.max(when(is_home, col("cell"))),
            collect_list("cell"),
        )
        .toDF("id", "neighbours", "home", "cells")
    )

    # HOME vectors run as queries in block 0, except core members, which skip the search. Other
    # queries are hash-partitioned across blocks. Graph nodes are replicated to every block.
    sizes = assignments.groupBy("cell").agg(
        ceil(count("*") / (2 * index.shard_size)).alias("blocks")
    )
    query_block = (
        when(in_core, -1).when(is_home, 0).otherwise(pmod(xxhash64("id"), "blocks"))
    )
    blocks = when(is_node, block_indices("blocks")).otherwise(array(query_block))
    tiles = salted_join(assignments, materialize(sizes, "shard-sizes"), "cell").join(
        node_info, "id"
    )
    tiles = tiles.select(
        *("cell", "id", "role", "copies", "vector", "home"),
        when(is_node, col("neighbours")).alias("neighbours"),
        when(is_home, col("cells")).alias("cells"),
        query_block.alias("own_block"),
        explode(blocks).alias("block"),
    ).withColumn("asks", col("block") == col("own_block"))
    by_tile = tiles.repartition(n_partitions, "cell", "block").groupBy("cell", "block")
    edges = by_tile.applyInArrow(
        lambda tile: index.tile_links(tile), "id long, n_links long, other long"
    )
    return materialize(
        edges.unionByName(_build_core_edges(assignments.filter(in_core))),
        "vector-links",
    )


def _build_core_edges(members: DataFrame) -> DataFrame:
    """Connect each core member to its core's minimum id and count its neighbours.

    The triangle inequality guarantees that all members of a core are neighbours of one another.
    """
    cores = members.groupBy("core").agg(
        F.sum("copies").alias("size"), F.min("id").alias("other")
    )
    edge_count = (col("size") - col("copies")).alias("n_links")
    return salted_join(members, materialize(cores, "cores"), "core").select(
        "id", edge_count, "other"
    )


def _estimate_recall(points: DataFrame, counts: DataFrame, index: GraphIndex) -> float:
    """Estimate recall against a brute-force search on a sample of vectors.

    The graph search has no false positives, so comparing edge counts is sufficient.
    """
    hash_ordered = points.select("id", "scope", "vector").orderBy(xxhash64("id"))
    queries = hash_ordered.limit(index.audit_queries).toArrow()
    query_ids = np.asarray(queries["id"])
    scopes = np.asarray(queries["scope"])

    def count_exact_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(queries), np.int64)
        for batch in batches:
            for scope in np.intersect1d(scopes, batch["scope"]):
                rows = batch.filter(np.asarray(batch["scope"]) == scope)
                in_scope = scopes == scope
                query_vectors = extract_unit_vectors(queries.filter(in_scope))
                for start in range(0, len(rows), index.shard_size):
                    chunk = rows[start : start + index.shard_size]
                    matches = (
                        query_vectors @ extract_unit_vectors(chunk).T >= index.threshold
                    )
                    matches &= query_ids[in_scope, None] != np.asarray(chunk["id"])
                    totals[in_scope] += np.einsum(
                        "ij,j->i", matches, np.asarray(chunk["copies"])
                    )
        yield pa.record_batch({"id": query_ids, "links": totals}).filter(totals > 0)

    exact = points.drop("key").mapInArrow(count_exact_edges, "id long, links long")
    exact = exact.groupBy("id").agg(F.sum("links").alias("links"))
    exact = materialize(exact, "audited-links")
    recall_sum = counts.join(broadcast(exact), "id").agg(
        F.sum(col("found") / col("links"))
    )
    n_audited = exact.count()
    return min((recall_sum.first()[0] or 0.0) / n_audited, 1.0) if n_audited else 1.0


def _sort_by_id_hash(table: pa.Table) -> pa.Table:
    return table.take(np.argsort(splitmix64(np.asarray(table["id"]))))


def _lookup(
    list_array: pa.ChunkedArray, value_set: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and ``value_set`` index of each list element found in ``value_set``."""
    values, offsets = unpack_list_array(list_array)
    indices = np.asarray(pc.index_in(values, pa.array(value_set)).fill_null(-1))
    return owners(offsets)[indices >= 0], indices[indices >= 0]
