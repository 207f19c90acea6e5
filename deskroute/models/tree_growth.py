"""Decision trees and random forests, grown level by level with one aggregation per level.

Spark ML's trees first convert every row to a dense feature array: 40 kB for a 25-word ticket at
the default width. Here each level aggregates only nonzero term counts. A left child's counts are
the parent's minus the right child's, so zeros are never visited, and the trees of all folds share
each pass. A level too wide for one pass is processed in batches of nodes.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from deskroute.models import kernels
from deskroute.models.base import Learner
from deskroute.models.corpus import Corpus, Split
from deskroute.models.trees import Node, TreeModel, to_tree_arrays
from deskroute.runtime import limits
from deskroute.runtime.sizing import batch_by_size
from deskroute.schemas import DOUBLE, INT, LONG, make_schema

DECISION_TREE = "decision-tree"
RANDOM_FOREST = "random-forest"

# A node's histogram is searched in blocks of buckets, each capped at roughly this many cells.
_CELLS_PER_BLOCK = 8_000_000
_BLOCKS_PER_TASK = 100

_SPLIT = make_schema(
    node=INT, gain=DOUBLE, bucket=INT, at_least=INT, right=ArrayType(LONG)
)


@dataclass(frozen=True)
class DecisionTree(Learner):
    """A decision tree that searches all buckets for the largest decrease in Gini impurity."""

    max_depth: int = 5
    max_bins: int = 32

    algorithm: ClassVar[str] = DECISION_TREE

    def fit_splits(self, corpus: Corpus, splits: Sequence[Split]) -> list[TreeModel]:
        return _TreeBuilder(self, corpus, splits).run()

    def samples(self) -> list[int | None]:
        """Return each tree's bootstrap sample ID, where None means using every row once."""
        return [None]

    def tried_buckets(
        self, used_buckets: np.ndarray, sample: int | None, node: int
    ) -> np.ndarray | None:
        """Return the ``used_buckets`` that node number ``node`` may split on, or None for all."""
        return None


@dataclass(frozen=True)
class RandomForest(DecisionTree):
    """Trees trained on bootstrap samples, with ``sqrt(width)`` candidate buckets per node.

    Candidates are sampled from the buckets present in the training rows, as no others can split.
    """

    trees: int = 20
    seed: int = 0

    algorithm: ClassVar[str] = RANDOM_FOREST

    def samples(self) -> list[int | None]:
        return [self.seed * self.trees + tree for tree in range(self.trees)]

    def tried_buckets(
        self, used_buckets: np.ndarray, sample: int | None, node: int
    ) -> np.ndarray | None:
        count = min(math.ceil(math.sqrt(self.hashing.width)), len(used_buckets))
        return np.random.default_rng([sample, node]).choice(
            used_buckets, count, replace=False
        )


class _NodeLocation(NamedTuple):
    """A node's tree and its ``number`` there: 1 for the root, 2n and 2n + 1 for children of n."""

    split: int
    sample: int | None
    number: int


class _TreeBuilder:
    """Builds the trees of all training splits in one node list, using corpus-wide labels."""

    def __init__(self, learner: DecisionTree, corpus: Corpus, splits: Sequence[Split]):
        self._learner, self._splits = learner, splits
        self._width = learner.hashing.width
        self._rows = corpus.numbered(learner.hashing)
        self._counts = corpus.counts(learner.hashing)
        self._names = list(self._counts.class_sizes())
        self._idf = [self._counts.idf(split) for split in splits]
        self._used = [np.flatnonzero(self._counts.doc_freq(split)) for split in splits]
        self._parts = [self._counts.parts(split) for split in splits]
        self._places = [
            _NodeLocation(i, s, 1)
            for i in range(len(splits))
            for s in learner.samples()
        ]
        self._nodes = [Node(0, {}) for _ in self._places]

    def run(self) -> list[TreeModel]:
        self._fill_roots()
        for depth in range(self._learner.max_depth):
            level_nodes = (
                i for i, node in enumerate(self._nodes) if node.depth == depth
            )
            impure_nodes = [i for i in level_nodes if len(self._nodes[i].tickets) > 1]
            limit = limits.MAX_MODEL_WEIGHTS.of(self._rows.sparkSession)
            for batch in batch_by_size(
                impure_nodes, lambda i: len(self._nodes[i].tickets), limit
            ):
                histogram_df = self._count_cells(self._rows, batch, self._tried(batch))
                for split in self._best_splits(histogram_df, batch):
                    self._divide(
                        split["node"],
                        split["bucket"],
                        split["at_least"],
                        split["right"],
                    )
        return [self._model(index) for index in range(len(self._splits))]

    def _fill_roots(self) -> None:
        """Compute each root's class counts by giving every ticket a single dummy term.

        A tree without a bootstrap sample uses its training split's class sizes. So does one whose
        sample is empty, as can happen on a tiny corpus; it stays a leaf and votes by those sizes.
        """
        if any(location.sample is not None for location in self._places):
            dummy_term_df = self._rows.withColumns(
                {"buckets": lit([0]), "counts": lit([1.0])}
            )
            histogram_df = self._count_cells(
                dummy_term_df, range(len(self._nodes)), tried={}
            )
            for row in histogram_df.toArrow().sort_by("label").to_pylist():
                self._nodes[row["node"]].tickets[row["label"]] = row["tickets"]
        for node, location in zip(self._nodes, self._places, strict=True):
            if not node.tickets:
                sizes = self._counts.class_sizes(self._splits[location.split])
                node.tickets = {
                    k: sizes[n] for k, n in enumerate(self._names) if n in sizes
                }

    def _tried(self, active_nodes: Sequence[int]) -> dict[_NodeLocation, np.ndarray]:
        """Return encoded (node, bucket) candidates by root, for trees that subsample features."""
        by_root: dict[_NodeLocation, list[np.ndarray]] = {}
        for node in active_nodes:
            location = self._places[node]
            used_buckets = self._used[location.split]
            buckets = self._learner.tried_buckets(
                used_buckets, location.sample, location.number
            )
            if buckets is not None:
                by_root.setdefault(location._replace(number=1), []).append(
                    node * self._width + buckets
                )
        return {
            root: np.concatenate(candidates) for root, candidates in by_root.items()
        }

    def _count_cells(
        self,
        rows: DataFrame,
        active_nodes: Sequence[int],
        tried: dict[_NodeLocation, np.ndarray],
    ) -> DataFrame:
        """Count tickets by node, bucket, term count and label in one pass over the corpus."""
        trees = to_tree_arrays(self._nodes, self._width)
        num_labels = len(self._names)
        shape = len(self._nodes), self._width, num_labels
        is_active = np.isin(np.arange(len(self._nodes)), active_nodes)
        growing_trees = [
            kernels.GrowingTree(self._parts[root.split], root.sample, tried.get(root))
            for root in self._places[: trees.roots]
        ]

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield kernels.count_cells(batch, trees, growing_trees, is_active, shape)

        partial_df = rows.mapInArrow(
            count_partition, make_schema(cell=LONG, count=LONG, tickets=LONG)
        )
        return (
            partial_df.groupBy("cell", "count")
            .agg(F.sum("tickets").alias("tickets"))
            .selectExpr(
                f"cell div {self._width * num_labels} AS node",
                f"cell div {num_labels} % {self._width} AS bucket",
                f"cell % {num_labels} AS label",
                "count",
                "tickets",
            )
        )

    def _best_splits(
        self, histogram_df: DataFrame, active_nodes: Sequence[int]
    ) -> list[dict]:
        """Return each active node's best split in node order, breaking ties by lowest bucket."""
        totals = {
            i: (self._nodes[i].tickets, self._places[i].split) for i in active_nodes
        }
        max_bins = self._learner.max_bins
        schema = to_arrow_schema(_SPLIT)
        # A bucket present in every ticket has zero IDF, so its weight is zero for any term count.
        zero_idf_buckets = [np.flatnonzero(idf == 0) for idf in self._idf]

        def find_block_split(block: pa.Table) -> pa.Table:
            node = block["node"][0].as_py()
            counts, split_index = totals[node]
            best = kernels.find_best_split(
                block, counts, zero_idf_buckets[split_index], max_bins
            )
            return pa.Table.from_pylist(
                [{"node": node, **split} for split in best], schema
            )

        cells_per_bucket = max_bins * max(len(counts) for counts, _ in totals.values())
        block_size = math.ceil(_CELLS_PER_BLOCK / cells_per_bucket)
        blocks_df = histogram_df.withColumn("block", expr(f"bucket div {block_size}"))
        # A forest has many small blocks, which size-based partitioning would put in a single task.
        if (
            num_tasks := len(active_nodes)
            * math.ceil(self._width / block_size)
            // _BLOCKS_PER_TASK
        ) > 1:
            blocks_df = blocks_df.repartition(num_tasks, "node", "block")
        candidates = (
            blocks_df.groupBy("node", "block")
            .applyInArrow(find_block_split, _SPLIT)
            .toArrow()
            .to_pylist()
        )
        candidates.sort(
            key=lambda split: (split["node"], split["gain"], -split["bucket"])
        )
        return list({split["node"]: split for split in candidates}.values())

    def _divide(
        self, position: int, bucket: int, at_least: int, right: list[int]
    ) -> None:
        node = self._nodes[position]
        location = self._places[position]
        node.left, node.bucket, node.at_least = len(self._nodes), bucket, at_least
        node.idf = float(self._idf[location.split][bucket])
        labels = sorted(node.tickets)
        left = [
            node.tickets[label] - count
            for label, count in zip(labels, right, strict=True)
        ]
        for side, counts in enumerate((left, right)):
            child_counts = {
                label: count
                for label, count in zip(labels, counts, strict=True)
                if count
            }
            self._nodes.append(Node(node.depth + 1, child_counts))
            self._places.append(location._replace(number=2 * location.number + side))

    def _model(self, split_index: int) -> TreeModel:
        """Build one training split's model, reindexing its nodes and labels."""
        sizes = self._counts.class_sizes(self._splits[split_index])
        new_labels = {name: label for label, name in enumerate(sizes)}
        node_indices = [
            i
            for i, location in enumerate(self._places)
            if location.split == split_index
        ]
        new_indices = {old: new for new, old in enumerate(node_indices)}

        def reindex(node: Node) -> Node:
            counts = {
                new_labels[self._names[label]]: n for label, n in node.tickets.items()
            }
            return replace(node, tickets=counts, left=new_indices.get(node.left))

        nodes = [reindex(self._nodes[i]) for i in node_indices]
        learner = self._learner
        return TreeModel(
            learner.algorithm, learner.hashing, sizes, nodes, self._idf[split_index]
        )
