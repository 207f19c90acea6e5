"""Fitted decision tree and random forest models, and tree traversal for prediction.

A bucket's TF-IDF weight is its term count times a constant, so every split on a weight is
equivalent to a threshold on that bucket's term count. The trees compare term counts directly.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
    unwrap_udt,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, MapType

from deskroute.functions.arrays import constant_array, let, sum_of
from deskroute.models import kernels
from deskroute.models.base import Model
from deskroute.operators.features import Hashing
from deskroute.runtime.sizing import create_local_df
from deskroute.schemas import DOUBLE, INT, LONG, make_schema

_NODE_SCHEMA = make_schema(
    position=INT,
    depth=INT,
    tickets=MapType(INT, LONG),
    left=INT,
    bucket=INT,
    at_least=INT,
    idf=DOUBLE,
    every_idf=ArrayType(DOUBLE),
)


@dataclass
class Node:
    """A tree node. ``tickets`` holds its number of training tickets per label.

    In a split node, ``left`` is the index of the left child. Tickets with ``at_least`` or more
    terms in ``bucket`` go to the right child, at ``left + 1``.
    """

    depth: int
    tickets: dict[int, int]
    left: int | None = None
    bucket: int | None = None
    at_least: int | None = None
    idf: float | None = None

    @property
    def size(self) -> int:
        return sum(self.tickets.values())

    @property
    def majority(self) -> int:
        """The most frequent label, with ties broken by lowest label."""
        return min(self.tickets, key=lambda label: (-self.tickets[label], label))

    @property
    def shares(self) -> list[float]:
        """Class probabilities indexed by label, up to the highest label present in the node."""
        size = self.size
        return [
            self.tickets.get(label, 0) / size for label in range(max(self.tickets) + 1)
        ]

    @property
    def impurity(self) -> float:
        """The Gini impurity."""
        return 1 - sum(count * count for count in self.tickets.values()) / self.size**2

    @property
    def threshold(self) -> float | None:
        """The split threshold as a TF-IDF weight. Tickets at or below it go left."""
        return None if self.left is None else (self.at_least - 0.5) * self.idf


def to_tree_arrays(nodes: list[Node], width: int) -> kernels.TreeArrays:
    """Convert depth-ordered nodes to flat arrays for traversal on the executors."""
    return kernels.TreeArrays(
        roots=sum(node.depth == 0 for node in nodes),
        width=width,
        left=np.array(
            [i if node.left is None else node.left for i, node in enumerate(nodes)]
        ),
        bucket=np.array([node.bucket or 0 for node in nodes]),
        at_least=np.array(
            [np.inf if node.left is None else node.at_least for node in nodes]
        ),
    )


@dataclass(frozen=True, eq=False)
class TreeModel(Model):
    """A decision tree or forest. ``nodes`` is ordered by depth, so the roots come first.

    Predicts the assignee with the highest leaf probability, averaged over the trees.
    ``idf`` is needed for exports but not for scoring, and is stored in the first root's row.
    """

    nodes: list[Node]
    idf: np.ndarray

    @property
    def weights_per_task(self) -> int:
        leaves = (node for node in self.nodes if node.left is None and self.trees > 1)
        return 8 * len(self.nodes) + sum(max(leaf.tickets) + 1 for leaf in leaves)

    @cached_property
    def trees(self) -> int:
        return sum(node.depth == 0 for node in self.nodes)

    def walk(self) -> Iterator[tuple[int, int, Node]]:
        """Yield ``(tree, number, node)``, numbering roots 1 and the children of n 2n and 2n + 1."""
        locations: dict[int, tuple[int, int]] = {}
        for index, node in enumerate(self.nodes):
            tree, number = locations.get(index, (index, 1))
            if node.left is not None:
                locations |= {
                    node.left + side: (tree, 2 * number + side) for side in (0, 1)
                }
            yield tree, number, node

    def cut_to(self, max_depth: int) -> "TreeModel":
        """Return a copy pruned to ``max_depth``, equivalent to training with that depth limit."""
        nodes = [
            node if node.depth < max_depth else Node(max_depth, node.tickets)
            for node in self.nodes
            if node.depth <= max_depth
        ]
        return replace(self, nodes=nodes)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions using a JVM array expression, evaluated only for rows that need it."""
        predict_fn = self._vote if self.trees > 1 else self._decide
        terms = unwrap_udt(col(self.hashing.column))
        return self.hashing.apply(df).withColumn(output_col, let(terms, predict_fn))

    def _leaves(self, terms: Column) -> Column:
        """Return the index of the leaf that a sparse term-count vector reaches in each tree.

        A ticket satisfies few split conditions, so start from an empty ticket's leaves. Apply the
        satisfied splits top-down, updating a tree's leaf whenever the split is on the path to it.
        """
        default_leaves = self._resting_leaves()
        right_leaves = [
            None if node.left is None else default_leaves[node.left + 1]
            for node in self.nodes
        ]
        old_leaf = constant_array(default_leaves, "int")
        new_leaf = constant_array(right_leaves, "int")
        tree_by_node = constant_array([tree for tree, _, _ in self.walk()], "int")

        def apply_split(leaves: Column, split: Column) -> Column:
            tree = tree_by_node[split]
            prefix = F.slice(leaves, 1, tree)
            suffix = F.slice(leaves, tree + 2, self.trees)
            updated = concat(prefix, array(new_leaf[split]), suffix)
            return when(leaves[tree] == old_leaf[split], updated).otherwise(leaves)

        initial_leaves = constant_array(default_leaves[: self.trees], "int")
        return aggregate(self._passed_splits(terms), initial_leaves, apply_split)

    def _resting_leaves(self) -> list[int]:
        """Return each node's default leaf: the one a ticket without terms reaches from it."""
        leaves = list(range(len(self.nodes)))
        for index, node in reversed(list(enumerate(self.nodes))):
            if node.left is not None:
                leaves[index] = leaves[node.left + (node.at_least <= 0)]
        return leaves

    def _passed_splits(self, terms: Column) -> Column:
        """Return the sorted indices of all splits where the ticket's terms would send it right."""
        slots: list[list[int]] = [[] for _ in self.nodes]
        for index, node in enumerate(self.nodes):
            if node.left is not None and node.at_least > 0:
                slots[node.bucket % len(slots)].append(index)
        splits_by_slot = constant_array(slots, "array<int>")
        buckets = constant_array([node.bucket for node in self.nodes], "int")
        thresholds = constant_array([node.at_least for node in self.nodes], "double")

        def match_splits(bucket: Column, count: Column) -> Column:
            candidates = splits_by_slot[bucket % len(slots)]
            return F.filter(
                candidates, lambda i: (buckets[i] == bucket) & (count >= thresholds[i])
            )

        return sort_array(
            flatten(zip_with(terms["indices"], terms["values"], match_splits))
        )

    def _decide(self, terms: Column) -> Column:
        labels = constant_array([node.majority for node in self.nodes], "int")
        probs = constant_array(
            [max(n.tickets.values()) / n.size for n in self.nodes], "double"
        )
        return let(
            self._leaves(terms)[0], lambda leaf: self.choice(labels[leaf], probs[leaf])
        )

    def _vote(self, terms: Column) -> Column:
        """Predict by soft voting over the leaf probabilities, breaking ties by lowest label.

        A label that ranks first in no leaf is bounded by the sum of the leaves' second-highest
        probabilities, so such labels are scored only if no top-ranked label exceeds that bound.
        """
        leaf_probs = [node.shares if node.left is None else [] for node in self.nodes]
        probs = constant_array(leaf_probs, "array<double>")
        top_labels = constant_array(
            [p.index(max(p)) if p else None for p in leaf_probs], "int"
        )
        second_probs = constant_array(
            [sorted([0.0, 0.0, *p])[-2] for p in leaf_probs], "double"
        )
        all_labels = constant_array(range(max(map(len, leaf_probs))), "int")

        def select_best(labels: Column, leaves: Column) -> Column:
            def score_label(label: Column) -> Column:
                votes = sum_of(
                    leaves, lambda i: coalesce(get(probs[i], label), lit(0.0))
                )
                return struct((-votes).alias("cost"), label.alias("label"))

            return array_min(transform(labels, score_label))

        def aggregate_votes(leaves: Column) -> Column:
            candidates = array_distinct(transform(leaves, lambda i: top_labels[i]))
            bound = sum_of(leaves, lambda i: second_probs[i])
            fallback = select_best(all_labels, leaves)
            best = select_best(candidates, leaves)
            return let(best, lambda x: when(-x.cost > bound, x).otherwise(fallback))

        prediction = let(self._leaves(terms), aggregate_votes)
        return let(prediction, lambda x: self.choice(x.label, -x.cost / self.trees))

    def parameters(self, spark: SparkSession) -> DataFrame:
        idf = self.idf.tolist()
        rows = (
            (i, *astuple(node), None if i else idf) for i, node in enumerate(self.nodes)
        )
        return create_local_df(spark, rows, _NODE_SCHEMA).coalesce(1)

    @classmethod
    def restore(
        cls,
        algorithm: str,
        hashing: Hashing,
        class_sizes: dict[str, int],
        params_df: DataFrame,
    ) -> "TreeModel":
        rows = {row.pop("position"): row for row in params_df.toArrow().to_pylist()}
        idf, *_ = (rows[position].pop("every_idf") for position in sorted(rows))
        nodes = [
            Node(**rows[i] | {"tickets": dict(rows[i]["tickets"])})
            for i in sorted(rows)
        ]
        return cls(algorithm, hashing, class_sizes, nodes, np.array(idf))
