"""Connected components of a graph stored as a DataFrame of edges."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from deskroute.llm.salting import SaltedKey, salted_join
from deskroute.runtime.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` (minimum reachable id) for nodes of edges ``(id, other)``.

    Each iteration labels every node with its lowest-ranked neighbour, including itself, and
    contracts nodes with the same label. Ranking by id resolves stars and cliques immediately;
    interleaved iterations rank by hash, which shrinks chains by a constant factor. The iteration
    count is therefore logarithmic in the graph size. No task holds a whole component, and each
    iteration is materialized to the shared directory. Nodes with only self-loops are omitted.
    """
    edges = _normalize_edges(edges)
    label_stack = []
    for iteration in count():
        label_stack.append(
            materialize(_min_neighbour_labels(edges, iteration), "component-names")
        )
        edges = _normalize_edges(_relabel_edges(edges, label_stack[-1]))
        if edges.isEmpty():
            break
    if len(label_stack) == 1:
        return label_stack[0].withColumnRenamed("name", "component_id")
    labels = label_stack.pop()
    while label_stack:
        labels = _propagate_labels(label_stack.pop(), labels)
    labels = materialize(labels, "component-names")
    min_ids = materialize(
        labels.groupBy("name").agg(F.min("id").alias("component_id")), "components"
    )
    return salted_join(labels, min_ids, "name").select("id", "component_id")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    endpoints = greatest("id", "other").alias("id"), least("id", "other").alias("other")
    return materialize(
        edges.filter("id <> other").select(*endpoints).distinct(), "links"
    )


def _min_neighbour_labels(edges: DataFrame, iteration: int) -> DataFrame:
    def rank_endpoint(endpoint: str):
        rank = (
            xxhash64(lit(iteration), endpoint) if iteration % 3 == 2 else col(endpoint)
        )
        return struct(rank.alias("rank"), col(endpoint).alias("name"))

    min_endpoint = least(rank_endpoint("id"), rank_endpoint("other")).alias("first")
    candidates = edges.select(explode(array("id", "other")).alias("id"), min_endpoint)
    return candidates.groupBy("id").agg(
        min_by("first.name", "first.rank").alias("name")
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels.

    The joins are salted to handle skew, since a single node may appear in most edges.
    """
    joined, join_keys = edges, ("id", "other")
    for key in join_keys:
        joined = SaltedKey.measure(edges, key, join_keys).join(
            joined, labels.toDF(key, f"{key}_name")
        )
    return joined.select("id_name", "other_name").toDF(*join_keys)


def _propagate_labels(labels: DataFrame, next_labels: DataFrame) -> DataFrame:
    """Map an iteration's labels to those of a later one, leaving unmatched labels unchanged."""
    joined = salted_join(labels, next_labels.toDF("name", "new_name"), "name", "left")
    return joined.select("id", coalesce("new_name", "name").alias("name"))
