"""Reports for inspecting and auditing fitted models."""

from collections import Counter, defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, first, lead, lit, row_number, when
from pyspark.sql.types import ArrayType

from deskroute.models.corpus import Corpus
from deskroute.models.linear import softplus
from deskroute.models.logistic import OneVsRest, BinaryProblem
from deskroute.models.naive_bayes import NaiveBayes
from deskroute.models.tree_growth import DecisionTree, RandomForest
from deskroute.models.trees import TreeModel
from deskroute.operators.features import Hashing, top_token_per_bucket
from deskroute.operators.ordering import top_n_per_group
from deskroute.runtime.sizing import create_local_df
from deskroute.schemas import DOUBLE, INT, LONG, TEXT, make_schema
from deskroute.sources.tables import Tables

TOP_TERMS = 20

_TREE_RULE_SCHEMA = make_schema(
    node=INT,
    depth=INT,
    bucket=INT,
    threshold=DOUBLE,
    tickets=LONG,
    assignee=TEXT,
    impurity=DOUBLE,
)
_IMPORTANCE_SCHEMA = make_schema(
    importance_rank=INT, bucket=INT, importance=DOUBLE, trees=INT
)
_CONVERGENCE_SCHEMA = make_schema(
    assignee=TEXT,
    tickets=LONG,
    first_loss=DOUBLE,
    iterations=INT,
    losses=ArrayType(DOUBLE),
    last_loss=DOUBLE,
)


def _naive_bayes_parameters(tables: Tables) -> DataFrame:
    estimator = NaiveBayes()
    return estimator.parameter_table(
        Corpus.hashed(tables.tokenized()).counts(estimator.hashing)
    )


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default model's log prior and log-likelihood for each assignee and bucket."""
    parameters_df = _naive_bayes_parameters(Tables(spark, data_dir))
    return parameters_df.select("assignee", "bucket", "log_prior", "log_likelihood")


def top_terms_per_assignee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assignee's most discriminative buckets, with its most frequent token in each.

    ``advantage`` is the assignee's log-likelihood minus the highest among the other assignees.
    """
    tables = Tables(spark, data_dir)
    log_likelihood = col("log_likelihood")
    window = Window.partitionBy("bucket").orderBy(log_likelihood.desc(), "label")
    is_top = row_number().over(window) == 1
    best_other = when(is_top, lead(log_likelihood).over(window)).otherwise(
        first(log_likelihood).over(window)
    )
    advantages_df = (
        _naive_bayes_parameters(tables)
        .withColumn("advantage", log_likelihood - best_other)
        .filter((col("term_count") > 0) & col("advantage").isNotNull())
    )
    top_tokens_df = top_token_per_bucket(tables.tokenized(), Hashing(), "assignee")
    sort_keys = [F.round("advantage", 6).desc(), "bucket"]
    return (
        top_n_per_group(advantages_df, ["assignee"], sort_keys, TOP_TERMS, "term_rank")
        .join(top_tokens_df, ["assignee", "bucket"], "left")
        .select("assignee", "term_rank", "bucket", "token", "occurrences", "advantage")
    )


def decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per decision tree node. At node n, weights <= threshold go to node 2n."""
    tables = Tables(spark, data_dir)
    estimator = DecisionTree()
    tree = estimator.fit(tables.training_rows())
    rules = [
        (
            node_id,
            n.depth,
            n.bucket,
            n.threshold,
            n.size,
            tree.assignees[n.majority],
            n.impurity,
        )
        for _, node_id, n in (tree.walk() if tree else ())
    ]
    return (
        create_local_df(spark, rules, _TREE_RULE_SCHEMA)
        .join(
            top_token_per_bucket(tables.tokenized(), estimator.hashing),
            "bucket",
            "left",
        )
        .select(
            "node",
            "depth",
            "bucket",
            "threshold",
            "token",
            "tickets",
            "assignee",
            "impurity",
        )
    )


def compute_feature_importance(forest: TreeModel) -> list[tuple[int, float, int]]:
    """Return (bucket, importance, tree count) for each split feature, most important first.

    Importance is the bucket's share of a tree's total impurity decrease, averaged over the trees
    with at least one split. The importances sum to 1.
    """
    gains_by_tree: dict[int, Counter] = defaultdict(Counter)
    for tree_id, _, node in forest.walk():
        if node.left is not None:
            children = forest.nodes[node.left : node.left + 2]
            child_impurity = sum(child.size * child.impurity for child in children)
            gains_by_tree[tree_id][node.bucket] += (
                node.size * node.impurity - child_impurity
            )
    importance, tree_counts = Counter(), Counter()
    for gains in gains_by_tree.values():
        importance.update(
            {b: gain / gains.total() / len(gains_by_tree) for b, gain in gains.items()}
        )
        tree_counts.update(gains.keys())
    ranked = sorted(importance, key=lambda bucket: (-importance[bucket], bucket))
    return [(bucket, importance[bucket], tree_counts[bucket]) for bucket in ranked]


def forest_term_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buckets by random forest feature importance, each with its most frequent token."""
    tables = Tables(spark, data_dir)
    estimator = RandomForest()
    forest = estimator.fit(tables.training_rows())
    ranked = enumerate(compute_feature_importance(forest) if forest else (), start=1)
    return (
        create_local_df(
            spark, [(rank, *entry) for rank, entry in ranked], _IMPORTANCE_SCHEMA
        )
        .join(
            top_token_per_bucket(tables.tokenized(), estimator.hashing),
            "bucket",
            "left",
        )
        .select(
            "importance_rank", "bucket", "token", "occurrences", "importance", "trees"
        )
    )


def one_vs_rest_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assignee's training loss history, to check convergence within ten iterations."""
    estimator = OneVsRest()
    with Corpus.hashed(Tables(spark, data_dir).tokenized()).cached() as corpus:
        class_sizes = corpus.counts(estimator.hashing).class_sizes()
        fits = estimator.regress(
            corpus,
            [BinaryProblem(name) for name in class_sizes if len(class_sizes) > 1],
        )
        loss_history = {problem.assignee: fit.losses for problem, fit in fits}
    rows = [
        (name, class_sizes[name], losses[0], len(losses) - 1, losses, losses[-1])
        for name, losses in loss_history.items()
    ]
    return create_local_df(spark, rows, _CONVERGENCE_SCHEMA)


def binary_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression for the most frequent assignee and score each training row."""
    estimator = OneVsRest()
    corpus = Corpus.hashed(Tables(spark, data_dir).tokenized(), keep=["id"]).written()
    target = next(iter(corpus.counts(estimator.hashing).class_sizes()), None)
    if target is None:
        scored_df = corpus.rows.withColumn("margins", lit([0.0]))
    else:
        model = estimator.combine(
            corpus, dict(estimator.regress(corpus, [BinaryProblem(target)]))
        )
        scored_df = model.scores(corpus.rows, "margins")
    return scored_df.select(
        "id",
        (col("assignee") == lit(target)).alias("is_target"),
        exp(-softplus(-col("margins")[0])).alias("probability"),
    ).withColumn("predicted", col("probability") > 0.5)
