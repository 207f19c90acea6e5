"""Tests that builds avoid recomputation and optimized code matches reference implementations."""

import numpy as np
import pyarrow as pa
import pytest

from deskroute.models import corpus, kernels
from deskroute.models.trees import Node, TreeModel
from deskroute.operators.features import Hashing, with_tokens
from deskroute.plans.builds import SharedCorpus, retrain
from deskroute.schemas import TICKET_SCHEMA
from deskroute.sources.model_store import ModelStore
from deskroute.sources.tables import Tables
from deskroute.streaming.commands import stream_build_commands
from tests.awkward import make_simple_corpus, ticket
from tests.support import at, append_parquet_file, make_df, rows_of, write_tables


def test_builds_reuse_term_counts_when_table_is_unchanged(spark, tmp_path, monkeypatch):
    counted_dfs, count_terms = [], corpus.count_terms
    monkeypatch.setattr(
        corpus,
        "count_terms",
        lambda *args: counted_dfs.append(args[0]) or count_terms(*args),
    )
    commands = [
        {"command_id": n, "sent_at": at(hours=n), "kind": "Build"} for n in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path, labeled_tickets=make_simple_corpus(), build_commands=commands
    )
    outcomes = rows_of(stream_build_commands(spark, data_dir))
    assert {(r["outcome"], r["serving_build"]) for r in outcomes} == {
        ("built", 1),
        ("built", 2),
    }
    assert len(counted_dfs) == 1 and not counted_dfs[0].storageLevel.useMemory


def test_shared_corpus_refreshes_when_table_changes(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    store = ModelStore(spark, f"{tmp_path}/models")
    with SharedCorpus(tables.labeled_version) as shared_corpus:
        for ticket_id, assignee in enumerate(("roads", "water")):
            append_parquet_file(
                tmp_path / "labeled_tickets.parquet",
                [ticket(ticket_id, "x", assignee)],
                TICKET_SCHEMA,
            )
            build = retrain(tables.labeled, store, shared=shared_corpus)
    assert build.model.class_sizes == {"roads": 1, "water": 1}


@pytest.mark.parametrize("trees", [1, 4])
def test_tree_predictions_match_naive_traversal(spark, trees):
    hashing = Hashing(8)
    rng = np.random.default_rng(0)
    nodes = [
        Node(
            depth,
            {label: int(rng.integers(1, 4)) for label in range(rng.integers(1, 6))},
        )
        for depth in range(4)
        for _ in range(trees * 2**depth)
    ]
    for index, node in enumerate(nodes[: 7 * trees]):
        node.left = trees + 2 * index
        node.bucket, node.at_least = int(rng.integers(8)), int(rng.integers(3))
    model = TreeModel(
        "random-forest", hashing, dict.fromkeys("abcde", 1), nodes, np.ones(8)
    )
    tickets = with_tokens(make_df(spark, make_simple_corpus(), TICKET_SCHEMA))
    for row in model.predict(tickets, "choice").collect():
        counts = row[hashing.column].toArray()
        votes = np.zeros(5)
        for node in nodes[:trees]:
            while node.left is not None:
                node = nodes[node.left + int(counts[node.bucket] >= node.at_least)]
            votes[: len(node.shares)] += node.shares
        assert tuple(row.choice) == ("abcde"[votes.argmax()], votes.max() / trees)


def test_soft_voting_can_predict_label_not_ranked_first_by_any_leaf(spark):
    nodes = [Node(0, {0: 3, 2: 2}), Node(0, {1: 3, 2: 2})]
    model = TreeModel(
        "random-forest", Hashing(8), dict.fromkeys("abc", 1), nodes, np.ones(8)
    )
    scored = model.predict(
        with_tokens(make_df(spark, [ticket(1, "leak")], TICKET_SCHEMA)), "choice"
    )
    assert tuple(scored.first().choice) == ("c", 0.4)


def test_batched_log_losses_and_gradients_match_dense_computation():
    rng = np.random.default_rng(0)
    dense = rng.integers(3, size=(12, 6)) * (np.arange(12) % 5 > 0)[:, None]
    labels = np.arange(12) % 3
    parts = np.arange(12) % 2
    buckets = [np.flatnonzero(row) for row in dense]
    counts = [row[row > 0] * 1.0 for row in dense]
    batch = pa.record_batch(
        {"label": labels, "part": parts, "buckets": buckets, "counts": counts}
    )
    trials = [
        kernels.RegressionTrial(
            index, index % 3, train_parts, rng.normal(), rng.normal(size=6)
        )
        for index, train_parts in enumerate([[0], [0], [0], [0, 1], [2]])
    ]
    (result_batch,) = kernels.sum_log_losses([batch], trials)
    for trial, sums in zip(trials, result_batch["sums"].to_pylist(), strict=True):
        mask = np.isin(parts, trial.parts)
        margins = dense[mask] @ trial.weights + trial.intercept
        targets = labels[mask] == trial.label
        losses = np.logaddexp(0, margins) - targets * margins
        errors = 1 / (1 + np.exp(-margins))
        errors -= targets
        assert sums == pytest.approx(
            [losses.sum(), errors.sum(), *errors @ dense[mask]]
        )
