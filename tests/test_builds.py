"""Tests for the build job and for the accuracy of algorithms that have no SQL reference."""

from collections import Counter, defaultdict
from statistics import fmean

import pytest

from deskroute.errors import EmptyCorpus, InvalidCorpus, UnknownAlgorithm
from deskroute.models.algorithms import ALGORITHMS
from deskroute.models.naive_bayes import NaiveBayes
from deskroute.operators.cleaning import StopList, summarize
from deskroute.operators.metrics import METRICS
from deskroute.plans import builds, evaluation, evaluation_sql, inspection, routing
from deskroute.plans.shared_sql import CLOSURES, LABELS, class_counts, measures
from deskroute.schemas import TICKET_SCHEMA
from deskroute.sources.build_log import (
    METRIC_ENTRIES,
    STAGES,
    SessionLog,
    read_build_log,
)
from deskroute.sources.model_store import ModelStore
from deskroute.streaming.routing import stream_route_one_vs_rest
from tests.awkward import make_simple_corpus, ticket
from tests.support import assert_same_rows, make_df, rows_of, run_sql


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path / "models"))


def expected_training_metrics(data_dir) -> dict:
    predictions_sql = f"""(SELECT 0 AS part, assignee, predicted_assignee AS choice
        FROM ({evaluation_sql.SCORE_LABELED_TICKETS}))"""
    return rows_of(run_sql(f"SELECT * FROM {measures(predictions_sql)}", data_dir))[0]


def test_default_build_reports_training_metrics(spark, sample):
    (report,) = rows_of(builds.retrain_naive_bayes(spark, sample))
    expected = expected_training_metrics(sample)
    assert report["training_rows"] == expected["tickets"]
    assert report["classes"] == expected["classes"]
    assert [report[name] for name in METRICS] == pytest.approx(
        [expected[n] for n in METRICS]
    )
    reference_f_measure = rows_of(run_sql(evaluation_sql.CROSS_VALIDATE, sample))[0][
        "mean_f_measure"
    ]
    assert report["cv_f_measure"] == pytest.approx(reference_f_measure, abs=0.05)


def test_manual_build_logs_stages_then_metrics(spark, awkward):
    rows = rows_of(builds.manual_build_log(spark, awkward).orderBy("seq"))
    expected = expected_training_metrics(awkward)
    assert [row["seq"] for row in rows] == [*range(1, 10), *[10] * 6, 11]
    assert [(row["entry"], row["value"]) for row in rows[:9]] == [
        (name, None) for name in STAGES
    ]
    entries = {**METRIC_ENTRIES, "accuracy_percent": "accuracy_percent"}
    logged = {row["entry"]: row["value"] for row in rows[9:]}
    assert logged == pytest.approx(
        {entry: expected[name] for name, entry in entries.items()}
    )
    assert all(row["id"] == 10_000 and row["log"] for row in rows)


def test_manual_build_on_empty_corpus_stops_after_load_stage(spark, data_dirs):
    rows = rows_of(
        builds.manual_build_log(spark, data_dirs["no_training_rows"]).orderBy("seq")
    )
    assert [row["entry"] for row in rows] == ["initialize", "read", "collect", "load"]


def test_rerun_overwrites_only_its_own_session_log(spark, tmp_path):
    for session_id, stages in [
        (1, ["initialize", "read"]),
        (2, ["initialize"]),
        (1, ["initialize"]),
    ]:
        log = SessionLog(spark, str(tmp_path), session_id)
        for stage in stages:
            log.stage(stage)
    records = read_build_log(spark, str(tmp_path)).select("id", "seq")
    assert_same_rows(records, [{"id": 1, "seq": 1}, {"id": 2, "seq": 1}])


def test_invalid_input_raises_without_publishing_model(spark, store):
    corpus = make_df(spark, make_simple_corpus(), TICKET_SCHEMA)
    with pytest.raises(UnknownAlgorithm):
        builds.retrain(
            lambda: pytest.fail("the table was opened"), store, "Random Forest"
        )
    with pytest.raises(InvalidCorpus, match="no column 'assignee'"):
        builds.retrain(lambda: corpus.drop("assignee"), store)
    with pytest.raises(InvalidCorpus, match="must be text"):
        builds.retrain(lambda: corpus.withColumn("description", corpus.id), store)
    with pytest.raises(EmptyCorpus):
        builds.retrain(
            lambda: make_df(spark, [ticket(1, "leak")], TICKET_SCHEMA), store
        )
    assert store.served() is None


def test_interrupted_build_preserves_served_model(spark, store, monkeypatch):
    corpus = make_df(spark, make_simple_corpus(), TICKET_SCHEMA).select(
        "description", "assignee"
    )
    first_build = builds.retrain(lambda: corpus, store)
    assert first_build.cv_f_measure > 0.6
    assert store.report(first_build.saved) == first_build.report()

    def interrupt_commit(*_):
        raise InterruptedError

    monkeypatch.setattr("deskroute.runtime.files.CommitLog.commit", interrupt_commit)
    with pytest.raises(InterruptedError):
        builds.retrain(lambda: corpus.limit(5), store)
    assert store.served() == store.find("naive-bayes") == first_build.saved
    assert store.load_served().class_sizes == first_build.model.class_sizes


def test_build_with_stop_list_trains_on_cleaned_text(spark, store):
    corpus = make_df(
        spark,
        [ticket(1, "The LEAK!", "water"), ticket(2, "tree", "parks")],
        TICKET_SCHEMA,
    )
    stop_list = StopList(["the"])
    build = builds.retrain(lambda: corpus, store, stop_list=stop_list)
    expected = NaiveBayes().fit(summarize(corpus, stop_list))
    assert (build.model.coefficients == expected.coefficients).all()


@pytest.mark.parametrize("algorithm", ALGORITHMS)
def test_build_succeeds_with_single_training_row(spark, store, algorithm):
    build = builds.retrain(
        lambda: make_df(spark, [ticket(1, " ", "")], TICKET_SCHEMA), store, algorithm
    )
    assert (build.measures["accuracy"], build.cv_f_measure) == (1.0, None)
    assert store.load(algorithm).assignees == [""]


@pytest.mark.parametrize(
    "job",
    [
        builds.retrain_naive_bayes,
        builds.retrain_decision_tree,
        builds.retrain_random_forest,
        builds.retrain_one_vs_rest,
        evaluation.compare_algorithms,
        evaluation.tune_tree_depth,
        inspection.binary_logistic_regression,
        inspection.decision_tree_rules,
        inspection.forest_term_importance,
        inspection.one_vs_rest_convergence,
        routing.route_decision_tree,
        routing.route_random_forest,
        stream_route_one_vs_rest,
    ],
)
def test_empty_training_set_returns_no_rows(spark, data_dirs, job):
    assert rows_of(job(spark, data_dirs["no_training_rows"])) == []


@pytest.mark.parametrize(
    ("job", "lift"),
    [(builds.retrain_random_forest, 1.5), (builds.retrain_one_vs_rest, 2.0)],
)
def test_builds_outperform_majority_class_baseline(spark, sample, job, lift):
    rows = rows_of(job(spark, sample))
    num_correct = sum(row["assignee"] == row["predicted_assignee"] for row in rows)
    assert num_correct >= lift * max(Counter(row["assignee"] for row in rows).values())


@pytest.mark.parametrize(
    ("job", "lift"),
    [
        (routing.route_decision_tree, 1.5),
        (routing.route_random_forest, 1.4),
        (stream_route_one_vs_rest, 1.5),
    ],
)
def test_stored_models_predict_closing_assignee_of_new_tickets(
    spark, sample, job, lift
):
    closures = rows_of(run_sql(f"SELECT * FROM {CLOSURES}", sample))
    closed_by = {row["ticket_id"]: row["assignee"] for row in closures}
    labels = rows_of(run_sql(f"SELECT * FROM {LABELS} ORDER BY label", sample))
    rows = rows_of(job(spark, sample))
    assert len(rows) == run_sql("SELECT id FROM incoming_tickets", sample).num_rows
    assert all(1 / len(labels) <= row["probability"] <= 1 for row in rows)
    label_pairs = [
        (row["assignee"], closed_by[row["id"]])
        for row in rows
        if row["id"] in closed_by
    ]
    baseline = sum(actual == labels[0]["assignee"] for _, actual in label_pairs)
    assert (
        sum(predicted == actual for predicted, actual in label_pairs) >= lift * baseline
    )


def check_comparison(rows, candidate_col, min_lift):
    candidates = defaultdict(list)
    for row in rows:
        candidates[row[candidate_col]].append(row)
    for candidate_rows in candidates.values():
        class_sizes, fold_sizes = Counter(), Counter()
        for row in candidate_rows:
            class_sizes[row["assignee"]] += row["tickets"]
            fold_sizes[row["fold"]] += row["tickets"]
        weights = [row["tickets"] / fold_sizes[row["fold"]] for row in candidate_rows]
        f_measures = [
            2 * row["correct"] / (row["tickets"] + row["predicted"])
            for row in candidate_rows
        ]
        mean = fmean(f_measures, weights)
        assert [row["mean_f_measure"] for row in candidate_rows] == pytest.approx(
            [mean] * len(candidate_rows)
        )
        assert sum(row["correct"] for row in candidate_rows) >= min_lift * max(
            class_sizes.values()
        )
    best_candidate = max(rows, key=lambda row: row["mean_f_measure"])[candidate_col]
    assert all(row["is_best"] == (row[candidate_col] == best_candidate) for row in rows)
    return candidates


def test_algorithms_are_compared_on_the_same_folds(spark, sample):
    rows = rows_of(evaluation.compare_algorithms(spark, sample))
    candidates = check_comparison(rows, "algorithm", 1.3)
    assert candidates.keys() == ALGORITHMS.keys()
    predictions_sql = f"""(SELECT fold AS part, assignee, predicted_assignee AS choice
        FROM ({evaluation_sql.OUT_OF_FOLD_PREDICTIONS}))"""
    sql = f"""SELECT part AS fold, name AS assignee, n AS tickets, p AS predicted, c AS correct
        FROM {class_counts(predictions_sql)} WHERE n > 0"""
    expected = run_sql(sql, sample)
    actual = [
        {name: row[name] for name in expected.column_names}
        for row in candidates["naive-bayes"]
    ]
    assert_same_rows(actual, expected)


def test_tree_depths_are_compared(spark, sample):
    rows = rows_of(evaluation.tune_tree_depth(spark, sample))
    assert check_comparison(rows, "max_depth", 1.5).keys() == {5, 10, 15}
