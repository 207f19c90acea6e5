"""Tests for legacy model archives, exports to standard Spark ML, and the release gate."""

import io
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.ml.tuning import CrossValidatorModel

from deskroute.errors import DeskrouteError
from deskroute.models.logistic import OneVsRest
from deskroute.models.naive_bayes import NaiveBayes
from deskroute.models.tree_growth import DecisionTree, RandomForest
from deskroute.operators.cleaning import StopList, summarize
from deskroute.operators.features import Hashing, count_terms
from deskroute.operators.routing import Backlog, route
from deskroute.plans.gating import ReleaseGate
from deskroute.plans.migration import (
    score_with_exported_model,
    export_model,
    load_legacy_model,
)
from deskroute.plans.routing import ROUTING_RESULT_COLUMNS
from deskroute.runtime import limits
from deskroute.runtime.files import Location
from deskroute.schemas import TICKET_SCHEMA
from deskroute.sources.exported_models import export_stored_model
from deskroute.sources.legacy_models import import_model, extract_archive
from deskroute.sources.model_store import ModelStore
from deskroute.sources.tables import Tables
from tests.awkward import make_simple_corpus, ticket
from tests.support import (
    assert_same_rows,
    make_df,
    rows_of,
    sample_dir,
    session_settings,
)

SMALL_HASHING = Hashing(64)


def route_with_spark_ml(tables, model_dir):
    cleaned_df = summarize(tables.read("incoming_tickets"), tables.stop_list()).drop(
        "assignee"
    )
    return score_with_exported_model(cleaned_df, model_dir).select(
        *ROUTING_RESULT_COLUMNS
    )


def fit_constant_model(spark, assignee):
    return NaiveBayes(SMALL_HASHING).fit(
        make_df(spark, [ticket(1, "leak", assignee)], TICKET_SCHEMA)
    )


def test_complete_legacy_archives_match_spark_ml_predictions(spark, tmp_path, caplog):
    tables = Tables(spark, sample_dir("sf0.001"))
    routed_rows = rows_of(load_legacy_model(spark, tables.folder))
    loaded_ids = {row["model_id"] for row in routed_rows}
    assert len(loaded_ids) == 4 and "incomplete" in caplog.text
    for archive in pq.read_table(tables.path("legacy_models")).to_pylist():
        if (model_id := archive["model_id"]) in loaded_ids:
            zipfile.ZipFile(io.BytesIO(archive["archive"])).extractall(
                tmp_path / str(model_id)
            )
            expected = rows_of(route_with_spark_ml(tables, f"{tmp_path}/{model_id}"))
            actual = [row for row in routed_rows if row["model_id"] == model_id]
            assert_same_rows(
                actual, [{"model_id": model_id, **row} for row in expected]
            )


def test_backlog_is_cleaned_once_across_hashing_configs(spark, awkward, monkeypatch):
    tables = Tables(spark, awkward)
    remove_calls = []
    original_remove = StopList.remove
    tickets_df = tables.incoming().selectExpr("*", "id AS tokens")
    stop_list = tables.stop_list()
    training_df = make_df(spark, make_simple_corpus(), TICKET_SCHEMA)
    models = [
        NaiveBayes(hashing).fit(training_df)
        for hashing in (Hashing(32, legacy=True), SMALL_HASHING)
    ]
    expected_dfs = [route(tickets_df, model, stop_list) for model in models]
    monkeypatch.setattr(
        StopList,
        "remove",
        lambda *args: remove_calls.append(args) or original_remove(*args),
    )
    backlog = Backlog(tickets_df, stop_list)
    for model, expected_df in zip(models, expected_dfs, strict=True):
        assert_same_rows(backlog.route(model), expected_df)
    assert len(remove_calls) == 1


def test_rejects_corrupt_and_path_traversal_archives(spark, tmp_path):
    # Both archives are synthetic test data.
    with zipfile.ZipFile(traversal_archive := io.BytesIO(), "w") as zip_file:
        zip_file.writestr("../outside", "x")
    for archive in (b"no archive", traversal_archive.getvalue()):
        with pytest.raises(DeskrouteError, match="archive"):
            extract_archive(spark, archive, f"{tmp_path}/model")
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "learner",
    [
        NaiveBayes(SMALL_HASHING),
        DecisionTree(SMALL_HASHING, max_depth=3),
        RandomForest(SMALL_HASHING, max_depth=2, trees=3),
        OneVsRest(SMALL_HASHING, max_iterations=2),
    ],
    ids=lambda learner: learner.algorithm,
)
def test_exported_model_matches_original_predictions_in_spark_ml(
    spark, awkward, tmp_path, learner
):
    tables = Tables(spark, awkward)
    store = ModelStore(spark, f"{tmp_path}/models")
    model = learner.fit(make_df(spark, make_simple_corpus(), TICKET_SCHEMA))
    store.save("router", model, {"grid": [{"fold_scores": [0.5, 1.0]}]})
    export_dir = export_stored_model(store, "router", f"{tmp_path}/exported")
    expected_df = route(tables.read("incoming_tickets"), model, tables.stop_list())
    assert_same_rows(
        route_with_spark_ml(tables, export_dir),
        expected_df.select(*ROUTING_RESULT_COLUMNS),
    )
    assert CrossValidatorModel.load(export_dir).avgMetrics == [0.75]


def test_export_replaces_previous_export_only_when_complete(
    spark, tmp_path, monkeypatch
):
    store = ModelStore(spark, f"{tmp_path}/models")
    original_move = Location.move_to

    def export(assignee):
        store.save("router", fit_constant_model(spark, assignee))
        return export_stored_model(store, "router", f"{tmp_path}/exported")

    def fail_before_commit(source, target):
        if "_drafts" in source.path:
            raise InterruptedError
        original_move(source, target)

    export_dir = export("roads")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", fail_before_commit)
        export("parks")
    assert import_model(spark, export_dir).assignees == ["roads"]
    with session_settings(spark, {limits.MAX_TASK_WEIGHTS.setting: 10}):
        imported_model = import_model(spark, export("water"))
    assert (imported_model.assignees, imported_model.weights_per_task) == (["water"], 0)


@pytest.mark.parametrize(
    ("tables", "exports"), [("one_class_one_fold", 4), ("no_training_rows", 0)]
)
def test_export_handles_single_class_and_empty_training_data(
    spark, data_dirs, tables, exports
):
    rows = rows_of(export_model(spark, data_dirs[tables]))
    assert len(rows) == exports * Tables(spark, data_dirs[tables]).incoming().count()
    assert {tuple(row.values())[3:] for row in rows} <= {("water", 1.0, "water", 1.0)}


def test_exports_reuse_term_counts_and_cleaned_tickets(spark, data_dirs, monkeypatch):
    count_calls = []
    original_limit = spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    monkeypatch.setattr(
        "deskroute.models.corpus.count_terms",
        lambda *args: count_calls.append(args) or count_terms(*args),
    )
    comparison_df = export_model(spark, data_dirs["one_class_one_fold"])
    assert len(count_calls) == 1
    assert not any("incoming_tickets" in path for path in comparison_df.inputFiles())
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == original_limit


def test_release_gate_rejects_worse_models_and_is_idempotent(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    test_df = make_df(
        spark,
        [ticket(n, "leak", "water" if n else "roads") for n in range(3)],
        TICKET_SCHEMA,
    )
    candidates = [
        fit_constant_model(spark, name) for name in ("water", "roads", "water")
    ]
    for _ in range(2):
        gate = ReleaseGate(store, StopList())
        promoted = [
            gate.offer(model, n, n, test_df) for n, model in enumerate(candidates)
        ]
    assert promoted == [True, False, True]
    assert [tuple(row.values())[:5] for row in rows_of(gate.decisions())] == [
        (0, None, 3, 2, None),
        (1, 0, 3, 1, 2),
        (2, 0, 3, 2, 2),
    ]
    assert [release.model_version for release in store.releases()] == [0, 2]
    assert store.find("candidate-naive-bayes").number == 3
