"""Validate decision trees and random forests against brute force, Spark ML and held-out accuracy."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from deskroute.models import kernels, tree_growth
from deskroute.models.corpus import Corpus
from deskroute.models.tree_growth import DecisionTree, RandomForest
from deskroute.models.validation import TRAINING_SPLITS, fold_by_id
from deskroute.operators.features import Hashing
from deskroute.operators.routing import predict_by_selector
from deskroute.plans import builds, features_sql, inspection
from deskroute.plans.features import write_features
from deskroute.plans.shared_sql import BUCKETED_TOKENS, LABELS, TRAINING
from deskroute.runtime import limits
from deskroute.schemas import TICKET_SCHEMA
from deskroute.sources.model_store import ModelStore
from deskroute.sources.tables import Tables
from tests.awkward import ticket
from tests.support import (
    make_df,
    get_formatted_plan,
    rows_of,
    run_sql,
    session_settings,
)

SMALL_HASHING = Hashing(64)


def gini(labels) -> float:
    return 1 - sum((count / len(labels)) ** 2 for count in Counter(labels).values())


def test_tree_rules_match_training_data_and_splits_are_optimal(spark, awkward):
    rules = {
        row["node"]: row
        for row in rows_of(inspection.decision_tree_rules(spark, awkward))
    }
    sql = f"SELECT id, label, assignee FROM {TRAINING} JOIN {LABELS} USING (assignee)"
    labels = {
        row["id"]: (row["label"], row["assignee"])
        for row in rows_of(run_sql(sql, awkward))
    }
    weights = defaultdict(dict)
    for row in rows_of(run_sql(features_sql.TFIDF_FEATURES, awkward)):
        weights[row["bucket"]][row["id"]] = row["weight"]
    sql = f"""SELECT bucket, token FROM {BUCKETED_TOKENS} GROUP BY bucket, token
        ORDER BY count(*), token DESC"""
    token_by_bucket = {
        row["bucket"]: row["token"] for row in rows_of(run_sql(sql, awkward))
    }

    def split_ids(ids, bucket, threshold):
        left_ids = [i for i in ids if weights[bucket].get(i, 0) <= threshold]
        return left_ids, [i for i in ids if i not in left_ids]

    def gini_cost(groups):
        return sum(len(group) * gini([labels[i] for i in group]) for group in groups)

    def check_subtree(node_id, ids):
        rule = rules.pop(node_id)
        counts = Counter(labels[i] for i in ids)
        assert (rule["tickets"], rule["depth"]) == (len(ids), node_id.bit_length() - 1)
        assert (
            rule["assignee"]
            == min(counts, key=lambda label: (-counts[label], label))[1]
        )
        assert rule["impurity"] == pytest.approx(gini_cost([ids]) / len(ids))
        min_cost = min(
            gini_cost(split_ids(ids, bucket, threshold))
            for bucket in list(weights)
            for threshold in {0, *weights[bucket].values()}
        )
        if rule["bucket"] is None:
            assert rule["threshold"] is None and rule["token"] is None
            assert rule["depth"] == 5 or min_cost == pytest.approx(gini_cost([ids]))
            return
        split = split_ids(ids, rule["bucket"], rule["threshold"])
        assert rule["token"] == token_by_bucket[rule["bucket"]]
        assert gini_cost(split) == pytest.approx(min_cost) and gini_cost(
            split
        ) < gini_cost([ids])
        check_subtree(2 * node_id, split[0])
        check_subtree(2 * node_id + 1, split[1])

    check_subtree(1, list(labels))
    assert not rules


def test_tree_training_accuracy_matches_spark_ml(spark, sample, tmp_path):
    train_df = Tables(spark, sample).training_rows()
    features_df = write_features(train_df, str(tmp_path), SMALL_HASHING)
    spark_ml_df = (
        DecisionTreeClassifier(maxDepth=3).fit(features_df).transform(features_df)
    )
    tree = DecisionTree(SMALL_HASHING, max_depth=3).fit(train_df)
    num_correct = sum(
        max(node.tickets.values()) for node in tree.nodes if node.left is None
    )
    assert num_correct == spark_ml_df.filter("label = prediction").count()


def test_tree_does_not_split_on_bucket_present_in_every_ticket(spark):
    corpus = [ticket(n, "leak " * (1 + n % 2), f"unit{n % 2}") for n in range(6)]
    assert len(DecisionTree().fit(make_df(spark, corpus, TICKET_SCHEMA)).nodes) == 1


@pytest.mark.parametrize(("few", "many"), [(40, 80), (66_000, 70_000)])
def test_split_separates_distinct_term_frequencies(spark, few, many):
    corpus = [ticket(n, "leak " * (few, many)[n % 2], f"unit{n % 2}") for n in range(6)]
    tree = DecisionTree().fit(
        make_df(spark, [*corpus, ticket(9, "other", "unit0")], TICKET_SCHEMA)
    )
    assert tree.nodes[0].at_least == many
    assert [node.tickets for node in tree.nodes[1:]] == [{0: 4}, {1: 3}]


def test_bin_edges_span_observed_term_frequencies(spark):
    corpus = [
        ticket(n, "leak " * 10 * n + "x", f"unit{int(n > 20)}") for n in range(31)
    ]
    tree = DecisionTree(max_depth=1, max_bins=4).fit(
        make_df(spark, corpus, TICKET_SCHEMA)
    )
    assert tree.nodes[0].at_least == 210
    coarse_tree = DecisionTree(max_depth=1, max_bins=3).fit(
        make_df(spark, corpus, TICKET_SCHEMA)
    )
    assert coarse_tree.nodes[0].at_least == 160


def test_forest_is_unchanged_under_low_size_limits(spark, awkward, tmp_path):
    df = Tables(spark, awkward).training_rows()
    estimator = RandomForest(SMALL_HASHING, 2, trees=4)
    low_limits = {
        limits.MAX_MODEL_WEIGHTS.setting: 20,
        limits.MAX_CONTROL_ROWS.setting: 2,
    }
    with session_settings(spark, low_limits | {limits.MAX_COUNT_CELLS.setting: 2}):
        store = ModelStore(spark, str(tmp_path))
        reloaded_model = store.load(store.save("forest", estimator.fit(df)))
    assert reloaded_model.nodes == estimator.fit(df).nodes


def test_each_fold_is_scored_in_separate_branch_without_python_udfs(spark, awkward):
    corpus = Corpus.hashed(
        Tables(spark, awkward).tokenized(), [SMALL_HASHING], fold_by_id()
    )
    models = RandomForest(SMALL_HASHING, max_depth=1, trees=2).fit_each(
        corpus, TRAINING_SPLITS
    )
    plan = get_formatted_plan(
        predict_by_selector(corpus.rows, "part", models).select("choice")
    )
    assert "Python" not in plan and "Exchange" not in plan
    (scoring_line,) = (line for line in plan.splitlines() if "zip_with" in line)
    assert (
        "coalesce(CASE WHEN" in scoring_line
        and scoring_line.count("THEN transform(") == 3
    )


def test_tree_fit_in_bucket_blocks_matches_pruned_deeper_tree(
    spark, awkward, monkeypatch
):
    train_df = Tables(spark, awkward).training_rows()
    pruned_tree = DecisionTree(SMALL_HASHING, max_depth=3).fit(train_df).cut_to(2)
    monkeypatch.setattr(tree_growth, "_CELLS_PER_BLOCK", 1000)
    assert (
        DecisionTree(SMALL_HASHING, max_depth=2).fit(train_df).nodes
        == pruned_tree.nodes
    )


def test_forest_is_independent_of_partitioning_and_held_out_fold(spark, sample):
    tables = Tables(spark, sample)
    estimator = RandomForest(SMALL_HASHING, max_depth=2, trees=3)
    corpus = Corpus.hashed(tables.tokenized(), [SMALL_HASHING], fold_by_id())
    fold_models = estimator.fit_each(corpus, TRAINING_SPLITS)
    standalone_model = estimator.fit(
        tables.training_rows().filter(fold_by_id() != 1).repartition(3)
    )

    def summarize_nodes(model):
        return [
            (
                node.bucket,
                node.threshold,
                {model.assignees[k]: n for k, n in node.tickets.items()},
            )
            for node in model.nodes
        ]

    assert summarize_nodes(fold_models[1]) == summarize_nodes(standalone_model)
    assert len({node.size for node in standalone_model.nodes[:3]}) > 1
    buckets = np.flatnonzero(corpus.counts(SMALL_HASHING).doc_freq(TRAINING_SPLITS[1]))
    for tree, node_id, node in standalone_model.walk():
        assert node.left is None or node.bucket in estimator.tried_buckets(
            buckets, tree, node_id
        )


def test_bootstrap_weights_are_independent_poisson_draws():
    first, second = (
        kernels.bootstrap_weights(np.arange(100_000), sample) for sample in (0, 1)
    )
    assert (first.mean(), first.var()) == pytest.approx((1, 1), abs=0.02)
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02


def test_retrained_tree_leaf_probabilities_match_class_proportions(spark, sample):
    leaves = defaultdict(list)
    for row in rows_of(builds.retrain_decision_tree(spark, sample)):
        leaves[row["predicted_assignee"], row["probability"]].append(row["assignee"])
    assert 1 < len(leaves) <= 32
    for (pred, probability), labels in leaves.items():
        assert labels.count(pred) / len(labels) == pytest.approx(probability)
    majority_count = max(
        Counter(label for labels in leaves.values() for label in labels).values()
    )
    assert (
        sum(labels.count(pred) for (pred, _), labels in leaves.items())
        >= 1.5 * majority_count
    )


def test_forest_feature_importance_favours_discriminative_buckets(spark, sample):
    rows = rows_of(
        inspection.forest_term_importance(spark, sample).orderBy("importance_rank")
    )
    importances = [row["importance"] for row in rows]
    assert importances == sorted(importances, reverse=True) and min(importances) > 0
    assert sum(importances) == pytest.approx(1)
    sql = f"""SELECT token, max(n) / sum(n) AS purity
        FROM (SELECT token, assignee, count(*) AS n FROM {BUCKETED_TOKENS} GROUP BY ALL)
        GROUP BY token"""
    purity_by_token = {
        row["token"]: row["purity"] for row in rows_of(run_sql(sql, sample))
    }
    assert np.mean([purity_by_token[row["token"]] for row in rows[:10]]) > 0.4
