"""Numeric kernels that run on executors over Arrow batches of hashed tickets.

Spark handles partitioning, shuffling and aggregation; these functions only compute partial sums per
batch. They import nothing else from the package and are pickled by value, so executors need NumPy
and PyArrow but not this library.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Impurity decreases smaller than this are treated as floating-point noise.
_MIN_GAIN = 1e-12

# CDF of Poisson(1), used to draw the number of times a row appears in a bootstrap sample.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])

# SplitMix64 constants: the increment and the (shift, multiplier) pairs.
_MIX_INCREMENT = 0x9E3779B97F4A7C15
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))

# Low-bit mask used to prefilter terms before the exact lookup against a tree's candidate splits.
_PREFILTER_MASK = 2**16 - 1


class SparseTermCounts(NamedTuple):
    """COO-format term counts for ``size`` tickets, with ticket indices in ``rows``."""

    size: int
    rows: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


class Postings(NamedTuple):
    """An inverted index of ``terms`` sorted by bucket. Bucket b is ``starts[b]:starts[b + 1]``."""

    terms: SparseTermCounts
    starts: np.ndarray


class TreeArrays(NamedTuple):
    """Trees stored as arrays indexed by node. Roots come first; a leaf is its own left child."""

    roots: int
    width: int
    left: np.ndarray
    bucket: np.ndarray
    at_least: np.ndarray


class GrowingTree(NamedTuple):
    """A tree being trained, with its training ``parts`` and optional bootstrap ``sample`` index.

    ``tried`` encodes its candidate splits as ``node * width + bucket``; None means all buckets.
    """

    parts: list[int]
    sample: int | None
    tried: np.ndarray | None


class RegressionTrial(NamedTuple):
    """A one-vs-rest trial point for ``label`` on ``parts``. Weights apply to raw term counts."""

    question: int
    label: int
    parts: list[int]
    intercept: float
    weights: np.ndarray


def build_sparse_term_counts(
    buckets: pa.ListArray, counts: pa.ListArray
) -> SparseTermCounts:
    rows = np.repeat(np.arange(len(buckets)), buckets.value_lengths().to_numpy())
    flat_buckets = buckets.flatten().to_numpy().astype(np.intp)
    return SparseTermCounts(
        len(buckets), rows, flat_buckets, counts.flatten().to_numpy()
    )


def build_postings(terms: SparseTermCounts, width: int) -> Postings:
    sorted_terms = _take(terms, _argsort_buckets(terms.buckets, width))
    return Postings(sorted_terms, _starts(terms.buckets, width))


def _argsort_buckets(buckets: np.ndarray, width: int) -> np.ndarray:
    # Downcast so that NumPy can use its linear-time radix sort for small integer types.
    return np.argsort(buckets.astype(np.min_scalar_type(width)), kind="stable")


def _take(terms: SparseTermCounts, indices: np.ndarray) -> SparseTermCounts:
    return SparseTermCounts(
        terms.size, terms.rows[indices], terms.buckets[indices], terms.counts[indices]
    )


def _starts(keys: np.ndarray, size: int) -> np.ndarray:
    return np.append(0, np.bincount(keys, minlength=size).cumsum())


def _find_bucket_entries(postings: Postings, buckets: np.ndarray) -> np.ndarray:
    """Return the posting indices for the given buckets without scanning other buckets."""
    buckets = np.unique(buckets)
    ends = postings.starts[buckets + 1]
    lengths = ends - postings.starts[buckets]
    return np.repeat(ends - lengths.cumsum(), lengths) + np.arange(lengths.sum())


def find_leaves(postings: Postings, trees: TreeArrays) -> Iterator[np.ndarray]:
    """Yield the tickets' leaf nodes for each tree. Tickets without a split's term go left."""
    for root in range(trees.roots):
        nodes = np.full(postings.terms.size, root)
        level = np.array([root])
        while len(level := level[trees.left[level] != level]):
            terms = _take(
                postings.terms, _find_bucket_entries(postings, trees.bucket[level])
            )
            current = nodes[terms.rows]
            goes_right = (trees.bucket[current] == terms.buckets) & (
                terms.counts >= trees.at_least[current]
            )
            nodes = trees.left[nodes]
            nodes[terms.rows[goes_right]] += 1
            level = np.append(trees.left[level], trees.left[level] + 1)
        yield nodes


def bootstrap_weights(row_keys: np.ndarray, sample_id: int) -> np.ndarray:
    """Return each row's Poisson bootstrap weight, deterministic across task retries."""
    bits = row_keys.view(np.uint64) + np.uint64(
        (sample_id + 1) * _MIX_INCREMENT % 2**64
    )
    for shift, multiplier in _MIX_STEPS:
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(multiplier)
    return np.searchsorted(_POISSON_CDF, bits / 2.0**64)


def count_cells(
    batch: pa.RecordBatch,
    trees: TreeArrays,
    growing_trees: list[GrowingTree],
    is_open: np.ndarray,
    shape: tuple[int, int, int],
) -> pa.RecordBatch:
    """Count ``tickets`` by term ``count`` and ``cell``, a flat (open node, bucket, label) index."""
    postings = build_postings(
        build_sparse_term_counts(batch["buckets"], batch["counts"]), trees.width
    )
    terms = postings.terms
    labels, parts, keys = (
        batch[name].to_numpy() for name in ("label", "part", "row_key")
    )
    samples = {tree.sample for tree in growing_trees}
    sample_weights = {
        s: 1 if s is None else bootstrap_weights(keys, s) for s in samples
    }
    train_masks = {
        ids: np.isin(parts, ids) for ids in {tuple(t.parts) for t in growing_trees}
    }
    occurs = np.bincount(terms.counts.astype(np.intp), minlength=1) > 0
    counts = np.flatnonzero(occurs)
    count_ranks = occurs.cumsum()[terms.counts.astype(np.intp)]
    bucket_stride = shape[2] * len(counts)
    offsets = (
        terms.buckets * bucket_stride
        + labels[terms.rows] * len(counts)
        + count_ranks
        - 1
    )
    cells, ticket_counts = [], []
    for nodes, tree in zip(find_leaves(postings, trees), growing_trees, strict=True):
        weights = sample_weights[tree.sample] * (
            is_open[nodes] & train_masks[tuple(tree.parts)]
        )
        selected = _select_candidate_terms(postings, nodes, tree.tried, trees.width)
        rows = terms.rows[selected]
        cells.append(nodes[rows] * (shape[1] * bucket_stride) + offsets[selected])
        ticket_counts.append(weights[rows])
    repeated = np.repeat(np.concatenate(cells), np.concatenate(ticket_counts))
    unique_cells, ticket_counts = np.unique(repeated, return_counts=True)
    cell, count_idx = np.divmod(unique_cells, len(counts))
    return pa.record_batch(
        {"cell": cell, "count": counts[count_idx], "tickets": ticket_counts}
    )


def _select_candidate_terms(
    postings: Postings, nodes: np.ndarray, candidates: np.ndarray | None, width: int
) -> np.ndarray | slice:
    if candidates is None:
        return slice(None)
    terms = postings.terms
    indices = _find_bucket_entries(postings, candidates % width)
    keys = nodes[terms.rows[indices]] * width + terms.buckets[indices]
    prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
    prefilter[candidates & _PREFILTER_MASK] = True
    hits = np.flatnonzero(prefilter[keys & _PREFILTER_MASK])
    lookup, keys = np.sort(candidates), keys[hits]
    return indices[
        hits[lookup.take(np.searchsorted(lookup, keys), mode="clip") == keys]
    ]


def find_best_split(
    cells: pa.Table,
    class_totals: dict[int, int],
    excluded_buckets: np.ndarray,
    max_bins: int,
) -> list[dict]:
    """Return a list with the node's best split by Gini gain, or an empty list if there is no gain.

    A bucket's bin edges are the term counts observed in the node, evenly subsampled to fit
    ``max_bins``. ``right`` holds the right child's ticket count for each label in ``class_totals``,
    in label order. All other tickets go left, so zero term counts are never needed.
    """
    labels, sizes = np.array(sorted(class_totals.items()), float).T
    bucket, count, label = (
        cells[name].to_numpy() for name in ("bucket", "count", "label")
    )
    candidates, candidate_idx = np.unique(bucket << 32 | count, return_inverse=True)
    buckets, thresholds = np.divmod(candidates, 1 << 32)
    histogram = np.zeros((len(candidates), len(labels)))
    histogram[candidate_idx, np.searchsorted(labels, label)] = cells[
        "tickets"
    ].to_numpy()
    cumulative = histogram.cumsum(axis=0)
    start, end = (np.searchsorted(buckets, buckets, side) for side in ("left", "right"))
    right = cumulative[end - 1] - cumulative + histogram
    gain = (
        _weighted_purity(right)
        + _weighted_purity(sizes - right)
        - _weighted_purity(sizes)
    ) / sizes.sum()
    is_edge = (np.arange(len(buckets)) - start) * (max_bins - 1) % (
        end - start
    ) < max_bins - 1
    gain[np.isin(buckets, excluded_buckets) | ~is_edge] = 0
    best = gain.argmax()
    split = {
        "bucket": buckets[best],
        "at_least": thresholds[best],
        "right": right[best].astype(int),
    }
    return [{"gain": gain[best], **split}] if gain[best] > _MIN_GAIN else []


def _weighted_purity(class_counts: np.ndarray) -> np.ndarray:
    """Return ``1 - Gini impurity``, weighted by the total ticket count."""
    return (class_counts**2).sum(axis=-1) / np.maximum(class_counts.sum(axis=-1), 1)


def sum_log_losses(
    batches: Iterable[pa.RecordBatch], trials: list[RegressionTrial]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's ``sums`` per trial: log loss, intercept gradient and weight gradients."""
    width = len(trials[0].weights)
    sums = np.zeros((len(trials), 2 + width))
    for batch in batches:
        for parts, group in groupby(
            range(len(trials)), lambda index: trials[index].parts
        ):
            subset = batch.filter(np.isin(batch["part"].to_numpy(), parts))
            terms = build_sparse_term_counts(subset["buckets"], subset["counts"])
            labels = subset["label"].to_numpy()
            by_ticket, by_bucket = _build_count_matrices(terms, width)
            for pair in map(list, batched(group, 2)):
                sums[pair] += _log_losses(
                    by_ticket, by_bucket, labels, [trials[i] for i in pair]
                )
    regression_ids = pa.array([trial.question for trial in trials], pa.int32())
    yield pa.record_batch([regression_ids, pa.array(list(sums))], ["question", "sums"])


class _SparseRows:
    """A CSR-style count matrix that stores a count of n by repeating the column index n times."""

    def __init__(self, starts: np.ndarray, columns: np.ndarray):
        self._size = len(starts) - 1
        self._filled = np.flatnonzero(np.diff(starts))
        self._starts = starts[self._filled]
        self._columns = columns
        self._products = np.empty(len(columns), complex)

    def times(self, vectors: Sequence[np.ndarray]) -> np.ndarray:
        """Multiply by one or two vectors, packed into a single complex vector to share lookups."""
        packed = np.empty(len(vectors[0]), complex)
        result = np.zeros(self._size, complex)
        packed.real, packed.imag = vectors[0], vectors[-1]
        if len(self._columns):
            packed.take(self._columns, out=self._products, mode="clip")
            result[self._filled] = np.add.reduceat(self._products, self._starts)
        return np.array([result.real, result.imag][: len(vectors)])


def _build_count_matrices(
    terms: SparseTermCounts, width: int
) -> tuple[_SparseRows, _SparseRows]:
    """Build the ticket-by-bucket term count matrix and its transpose."""
    repeats = terms.counts.astype(np.intp)
    rows = terms.rows.repeat(repeats)
    buckets = terms.buckets.repeat(repeats)
    by_bucket = _SparseRows(
        _starts(buckets, width), rows.take(_argsort_buckets(buckets, width))
    )
    return _SparseRows(_starts(rows, terms.size), buckets), by_bucket


def _log_losses(
    by_ticket: _SparseRows,
    by_bucket: _SparseRows,
    labels: np.ndarray,
    trials: list[RegressionTrial],
) -> np.ndarray:
    margins = by_ticket.times([t.weights for t in trials]) + [
        [t.intercept] for t in trials
    ]
    signs = np.where(labels == [[t.label] for t in trials], 1.0, -1.0)
    losses = np.logaddexp(0, -signs * margins)
    errors = signs * np.expm1(-losses)
    return np.column_stack(
        [losses.sum(axis=1), errors.sum(axis=1), by_bucket.times(errors)]
    )
