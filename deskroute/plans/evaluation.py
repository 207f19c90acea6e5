"""Model evaluation: cross-validation, hyperparameter tuning, comparisons and backtesting."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    date_from_unix_date,
    exp,
    explode,
    lit,
    log,
    row_number,
    unix_date,
)
from pyspark.sql.types import BooleanType

from deskroute.functions.arrays import constant_array, first_position, sum_of
from deskroute.functions.times import utc_quarter
from deskroute.models.algorithms import ALGORITHMS
from deskroute.models.corpus import Corpus, Split
from deskroute.models.naive_bayes import NaiveBayes
from deskroute.models.tree_growth import DecisionTree
from deskroute.models.validation import (
    TRAINING_SPLITS,
    best_candidate,
    fold_by_id,
    fold_scores,
    held_out_counts,
    mean_score,
)
from deskroute.operators.cleaning import with_clean_tokens
from deskroute.operators.features import Hashing
from deskroute.operators.metrics import measure, compute_weighted_metrics
from deskroute.operators.routing import prediction_columns, predict, predict_by_selector
from deskroute.plans.features import CANDIDATE_WIDTHS
from deskroute.runtime.sizing import create_local_df
from deskroute.runtime.workspace import materialize
from deskroute.schemas import DOUBLE, INT, LONG, make_schema
from deskroute.sources.tables import Tables

# Listed in tie-break order: smaller width first, then smaller smoothing.
NAIVE_BAYES_GRID = tuple(
    NaiveBayes(Hashing(width), smoothing)
    for width in CANDIDATE_WIDTHS
    for smoothing in (0.1, 1.0)
)
TREE_DEPTHS = (5, 10, 15)
TEMPERATURES = (1.0, 2.0, 4.0, 6.0, 8.0, 12.0, 16.0, 24.0, 32.0, 64.0)

_TEMPERATURE_SCHEMA = make_schema(
    temperature=DOUBLE,
    tickets=LONG,
    log_loss=DOUBLE,
    mean_probability=DOUBLE,
    accuracy=DOUBLE,
    is_best=BooleanType(),
)
_GRID_SEARCH_SCHEMA = make_schema(
    width=INT,
    smoothing=DOUBLE,
    mean_f_measure=DOUBLE,
    min_f_measure=DOUBLE,
    max_f_measure=DOUBLE,
    is_best=BooleanType(),
)


def score_labeled_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default model's in-sample predictions as assignee names and label indices."""
    corpus = Corpus.hashed(Tables(spark, data_dir).tokenized(), keep=["id"]).written()
    model = NaiveBayes().fit_corpus(corpus)
    assignees = constant_array(model.assignees if model else [], "string")
    return predict(corpus.rows, model).select(
        "id",
        "assignee",
        col("choice.assignee").alias("predicted_assignee"),
        first_position(assignees, col("assignee")).alias("label"),
        first_position(assignees, col("choice.assignee")).alias("prediction"),
        "choice.probability",
    )


def _build_cv_corpus(
    tables: Tables, hashings: Sequence[Hashing] = (Hashing(),)
) -> Corpus:
    return Corpus.hashed(tables.tokenized(), hashings, fold_by_id(), keep=["id"])


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each training row with a default model trained on the other folds."""
    corpus = _build_cv_corpus(Tables(spark, data_dir)).written()
    scored = predict_by_selector(
        corpus.rows, "part", NaiveBayes().fit_each(corpus, TRAINING_SPLITS)
    )
    return scored.select(
        "id", col("part").alias("fold"), "assignee", *prediction_columns()
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default model's held-out metrics for three folds, and the mean F-measure."""
    corpus = _build_cv_corpus(Tables(spark, data_dir)).written()
    counts = held_out_counts(
        corpus.rows, [NaiveBayes().fit_each(corpus, TRAINING_SPLITS)]
    )
    candidate_window = Window.partitionBy("candidate")
    return compute_weighted_metrics(counts, "candidate", "fold").select(
        "fold",
        (F.sum("tickets").over(candidate_window) - col("tickets")).alias(
            "training_rows"
        ),
        col("tickets").alias("test_rows"),
        "weighted_f_measure",
        "accuracy",
        avg("weighted_f_measure").over(candidate_window).alias("mean_f_measure"),
    )


def tune_confidence_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune temperature scaling to calibrate the default model's probabilities.

    Naive Bayes treats correlated words as independent evidence, so it is highly overconfident.
    Dividing all scores by a temperature changes the probabilities but not the predictions. Each
    candidate is ranked by log loss on held-out folds and reported with its mean confidence and
    accuracy. Tickets whose assignee was unseen by their fold's model have no defined loss and are
    excluded.
    """
    corpus = _build_cv_corpus(Tables(spark, data_dir)).written()
    models = NaiveBayes().fit_each(corpus, TRAINING_SPLITS)
    if not models:
        return create_local_df(spark, [], _TEMPERATURE_SCHEMA)
    scored_folds = (
        model.scores(corpus.rows.filter(col("part") == fold), "scores").withColumn(
            "label", model.label_of(col("assignee"))
        )
        for fold, model in models.items()
    )
    scores = col("scores")
    max_score = col("top")
    temperature = col("temperature")
    loss = (max_score - scores[col("label")]) / temperature + log("mass")
    return (
        reduce(DataFrame.unionByName, scored_folds)
        .filter(col("label") >= 0)
        .select("label", "scores", array_max("scores").alias("top"))
        .withColumn("temperature", explode(constant_array(TEMPERATURES, "double")))
        .withColumn(
            "mass", sum_of(scores, lambda score: exp((score - max_score) / temperature))
        )
        .groupBy("temperature")
        .agg(
            count("*").alias("tickets"),
            avg(loss).alias("log_loss"),
            avg(1 / col("mass")).alias("mean_probability"),
            avg((first_position(scores, max_score) == col("label")).cast("int")).alias(
                "accuracy"
            ),
        )
        .withColumn(
            "is_best",
            row_number().over(Window.orderBy(F.round("log_loss", 9), temperature)) == 1,
        )
    )


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate every combination of width and smoothing, and flag the best.

    The text is read once, and one pass counts terms at all widths. Each width's counts are reused
    across smoothing values and folds, and a fold's rows are scored with all settings together.
    """
    hashings = [estimator.hashing for estimator in NAIVE_BAYES_GRID]
    with _build_cv_corpus(Tables(spark, data_dir), hashings).cached() as corpus:
        corpus.count_together(hashings)
        fold_models = [
            estimator.fit_each(corpus, TRAINING_SPLITS)
            for estimator in NAIVE_BAYES_GRID
        ]
        scores = fold_scores(held_out_counts(corpus.rows, fold_models))
    best_index = best_candidate(scores)
    rows = [
        (
            estimator.hashing.width,
            estimator.smoothing,
            mean_score(f_scores),
            min(f_scores),
            max(f_scores),
            index == best_index,
        )
        for index, estimator in enumerate(NAIVE_BAYES_GRID)
        if (f_scores := scores.get(index))
    ]
    return create_local_df(spark, rows, _GRID_SEARCH_SCHEMA)


def _compare_candidates(
    counts: DataFrame, output_col: str, names: Sequence
) -> DataFrame:
    """Add the mean F-measure and ``is_best`` to held-out counts per candidate, fold and class."""
    scores = fold_scores(counts)
    candidate = col("candidate")
    mean_scores = [mean_score(scores.get(index, [])) for index in range(len(names))]
    return counts.filter(col("tickets") > 0).select(
        lit(list(names))[candidate].alias(output_col),
        *("fold", "assignee", "tickets", "predicted", "correct"),
        constant_array(mean_scores, "double")[candidate].alias("mean_f_measure"),
        (candidate == best_candidate(scores)).alias("is_best"),
    )


def compare_algorithms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the four algorithms on the same folds, with results per assignee."""
    names = sorted(ALGORITHMS)
    with _build_cv_corpus(Tables(spark, data_dir)).cached() as corpus:
        fold_models = [
            ALGORITHMS[name].fit_each(corpus, TRAINING_SPLITS) for name in names
        ]
        counts = materialize(held_out_counts(corpus.rows, fold_models), "held-out")
    return _compare_candidates(counts, "algorithm", names)


def tune_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the decision tree at several depths.

    Pruning the deepest tree yields the shallower ones, so each fold's tree is trained only once.
    """
    with _build_cv_corpus(Tables(spark, data_dir)).cached() as corpus:
        deepest_trees = DecisionTree(max_depth=max(TREE_DEPTHS)).fit_each(
            corpus, TRAINING_SPLITS
        )
        pruned_trees = [
            {fold: tree.cut_to(depth) for fold, tree in deepest_trees.items()}
            for depth in TREE_DEPTHS
        ]
        counts = materialize(held_out_counts(corpus.rows, pruned_trees), "held-out")
    return _compare_candidates(counts, "max_depth", TREE_DEPTHS)


def compare_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate with no cleaning, cleaning at scoring only (as in routing), and throughout."""
    tables = Tables(spark, data_dir)
    estimator = NaiveBayes()
    raw_corpus = _build_cv_corpus(tables).written()
    cleaned = with_clean_tokens(tables.training_rows(), tables.stop_list())
    clean_corpus = Corpus.hashed(cleaned, part=fold_by_id()).written()
    raw_models = estimator.fit_each(raw_corpus, TRAINING_SPLITS)
    clean_models = estimator.fit_each(clean_corpus, TRAINING_SPLITS)

    def evaluate_variants(corpus: Corpus, **variants: dict) -> DataFrame:
        counts = held_out_counts(corpus.rows, list(variants.values()))
        return counts.withColumn("variant", lit(list(variants))[col("candidate")])

    all_counts = evaluate_variants(raw_corpus, neither=raw_models).unionByName(
        evaluate_variants(clean_corpus, scoring_only=raw_models, both=clean_models)
    )
    return (
        compute_weighted_metrics(all_counts, "variant", "fold")
        .groupBy("variant")
        .agg(
            F.sum("tickets").alias("tickets"),
            F.sum("correct").alias("correct"),
            (F.sum("correct") / F.sum("tickets")).alias("accuracy"),
            avg("weighted_f_measure").alias("mean_f_measure"),
        )
    )


def quarterly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on each quarter's labelled tickets with a model trained on all earlier quarters.

    Takes two passes for any number of quarters: one to count terms by quarter and one to route.
    """
    tables = Tables(spark, data_dir)
    estimator = NaiveBayes()
    quarter_col = unix_date(utc_quarter("created_at"))
    corpus = Corpus.hashed(tables.tokenized(), part=quarter_col)
    counts = corpus.counts(estimator.hashing)
    quarters = counts.parts()
    train_splits = {
        quarter: Split(frozenset(quarters[:index]))
        for index, quarter in enumerate(quarters)
    }
    models = estimator.fit_each(corpus, train_splits)

    def get_quarter_counts(quarter: int) -> tuple[int, int, int]:
        train_sizes = models[quarter].class_sizes
        test_sizes = counts.class_sizes(Split(frozenset([quarter])))
        return (
            quarter,
            sum(train_sizes.values()),
            sum(n for name, n in test_sizes.items() if name not in train_sizes),
        )

    test_rows = tables.training_rows().withColumn("quarter", quarter_col)
    test_rows = test_rows.filter(col("quarter").isin(list(models)))
    routed = predict_by_selector(
        with_clean_tokens(test_rows, tables.stop_list()), "quarter", models
    )
    schema = make_schema(quarter=INT, training_rows=LONG, new_assignee_tickets=LONG)
    return (
        measure(routed.select("quarter", "assignee", *prediction_columns()), "quarter")
        .join(
            create_local_df(spark, map(get_quarter_counts, models), schema), "quarter"
        )
        .select(
            date_from_unix_date("quarter").alias("quarter_start"),
            *(
                "training_rows",
                "tickets",
                "new_assignee_tickets",
                "accuracy",
                "weighted_f_measure",
            ),
        )
    )
