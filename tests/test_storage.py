"""Tests for versioned tables, the model store, and the merges built on them."""

import random
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from deskroute.errors import (
    ConcurrentWrite,
    DeskrouteError,
    ModelNotFound,
    MemoryLimitExceeded,
)
from deskroute.models.logistic import OneVsRest
from deskroute.models.naive_bayes import NaiveBayes
from deskroute.models.tree_growth import DecisionTree, RandomForest
from deskroute.operators.features import Hashing
from deskroute.operators.routing import route
from deskroute.plans import corpus, corpus_sql
from deskroute.plans.assignments import AssignmentTable
from deskroute.plans.routing import fit_default_model, route_backlog
from deskroute.plans.shared_sql import CLOSURES, LATEST_MESSAGES, routed
from deskroute.runtime import limits
from deskroute.runtime.files import CommitLog
from deskroute.runtime.sizing import collect_bounded
from deskroute.runtime.workspace import materialize, get_shared_dir
from deskroute.schemas import (
    INCOMING_TICKET_SCHEMA,
    LONG,
    TICKET_SCHEMA,
    TICKET_UPDATE_SCHEMA,
    make_schema,
)
from deskroute.sources.model_store import ModelStore, Release, SavedModelRef
from deskroute.sources.tables import Tables
from deskroute.sources.versioned_table import VersionedTable
from tests.awkward import make_edge_case_tables, make_message, ticket
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    rows_of,
    run_sql,
    session_settings,
)

SMALL_HASHING = Hashing(64)


def numbers(spark, *ids):
    return make_df(
        spark, ({"id": n, "last": n % 10} for n in ids), make_schema(id=LONG, last=LONG)
    )


def collect_sorted_ids(df):
    return sorted(row["id"] for row in rows_of(df))


def test_table_appends_and_replaces_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "last")
    with pytest.raises(DeskrouteError):
        table.read()
    table.append(numbers(spark, 1, 2, 3))
    table.append(numbers(spark, 11, 12))
    snapshot_df = table.read()
    table.replace(numbers(spark, 21), partitions=[1, 3])
    reopened_table = VersionedTable(spark, str(tmp_path))
    assert collect_sorted_ids(reopened_table.read()) == [2, 12, 21]
    assert collect_sorted_ids(reopened_table.read([2, 7])) == [2, 12]
    assert collect_sorted_ids(snapshot_df) == [1, 2, 3, 11, 12]


def test_table_rewrite_preserves_increment_and_reports_unused_folders(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "last")
    table.append(numbers(spark, 1, 2), increment=table.next_increment)
    table.replace(table.read(), partitions=range(20))
    assert (table.version, table.next_increment, collect_sorted_ids(table.read())) == (
        2,
        2,
        [1, 2],
    )
    (unused_dir,) = table.unused_folders()
    assert not any(unused_dir in path for path in table.read().inputFiles())


def test_failed_and_stale_writes_leave_table_unchanged(spark, tmp_path):
    table, stale_table = (VersionedTable(spark, str(tmp_path)) for _ in range(2))
    table.replace(numbers(spark, 1))
    with pytest.raises(ConcurrentWrite):
        stale_table.replace(numbers(spark, 2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            numbers(spark, 3).withColumn("last", raise_error("stopped").cast("long"))
        )
    assert collect_sorted_ids(VersionedTable(spark, str(tmp_path)).read()) == [1]


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(3), "test")
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_shared_dir_falls_back_to_warehouse_only_in_local_mode():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/w/"}
        )

    assert get_shared_dir(make_fake_session("local[2]")) == "file:/w"
    with pytest.raises(DeskrouteError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn"))


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    def try_commit(version, writer_id):
        try:
            CommitLog(spark, str(tmp_path)).commit(version, {"writer": writer_id})
        except ConcurrentWrite:
            return False
        return True

    with ThreadPoolExecutor(8) as pool:
        for version in range(1, 11):
            succeeded = list(pool.map(try_commit, [version] * 8, range(8)))
            assert sum(succeeded) == 1
            assert CommitLog(spark, str(tmp_path)).read(version) == {
                "writer": succeeded.index(True)
            }


def test_collect_bounded_enforces_row_limit(spark):
    with session_settings(spark, {limits.MAX_CONTROL_ROWS.setting: 5}):
        assert collect_bounded(spark.range(5), "rows").num_rows == 5
        with pytest.raises(MemoryLimitExceeded, match="maxControlRows"):
            collect_bounded(spark.range(6), "rows")


@pytest.mark.parametrize(
    "learner",
    [
        NaiveBayes(Hashing(20_000)),
        NaiveBayes(Hashing(64, legacy=True)),
        DecisionTree(SMALL_HASHING, max_depth=2),
        RandomForest(SMALL_HASHING, max_depth=2, trees=3),
        OneVsRest(SMALL_HASHING, max_iterations=2),
    ],
    ids=repr,
)
def test_model_save_load_round_trip_preserves_routing(
    spark, awkward, tmp_path, learner
):
    tables = Tables(spark, awkward)
    model = learner.fit(tables.training_rows())
    ModelStore(spark, tmp_path.as_uri()).save("router", model)
    loaded_model = ModelStore(spark, str(tmp_path)).load("router")
    tickets_df = tables.read("incoming_tickets")
    stop_list = tables.stop_list()
    assert rows_of(route(tickets_df, loaded_model, stop_list)) == rows_of(
        route(tickets_df, model, stop_list)
    )


def test_model_store_resolves_names_and_schedules_releases(
    spark, awkward, tmp_path, caplog
):
    store = ModelStore(spark, str(tmp_path))
    model = NaiveBayes(SMALL_HASHING).fit(Tables(spark, awkward).training_rows())
    first_ref = store.save("router", model)
    second_ref = store.save("router", model, {"why": "newer"})
    assert store.find("router") == second_ref == SavedModelRef("router", 2)
    assert store.describe(second_ref)["notes"] == {"why": "newer"}
    for name in ("missing", "", None, "../router", "_releases"):
        with pytest.raises(ModelNotFound):
            store.find(name)
    with pytest.raises(ValueError):
        store.save("../outside", model)
    assert store.served() is None and store.serve("router")
    assert not store.serve("missing") and "no model named 'missing'" in caplog.text
    store.reschedule([Release(2**62, 7, 7, first_ref)])
    assert store.served() == second_ref
    store.reschedule(withdraw=[7])
    assert [release.saved for release in store.releases()] == [second_ref]


def test_rerouting_backlog_overwrites_output(spark, awkward, tmp_path):
    tables = Tables(spark, awkward)
    model = fit_default_model(tables)
    tickets_df = tables.read("incoming_tickets")
    for _ in range(2):
        routed_df = route_backlog(tickets_df, model, tables.stop_list(), str(tmp_path))
    assert routed_df.columns == ["message_id", "received_at", "ticket", "probability"]
    assert routed_df.count() == tickets_df.count()


def test_assignment_merge_handles_unordered_empty_and_replayed_batches(
    spark, awkward, tmp_path
):
    tables = Tables(spark, awkward)
    messages = make_edge_case_tables()["incoming_tickets"]
    random.Random(5).shuffle(messages)
    model = fit_default_model(tables)
    stop_list = tables.stop_list()
    for batch in (messages[:60], [], messages[60:], messages[:60]):
        assignments = AssignmentTable(spark, str(tmp_path))
        assignments.merge(
            make_df(spark, batch, INCOMING_TICKET_SCHEMA), model, stop_list
        )
    sql = f"""SELECT id, message_id, received_at, first_received_at, reporter, description,
        choice AS assignee, probability FROM {routed(LATEST_MESSAGES)}"""
    assert_matches_sql(assignments.current(), sql, awkward)
    sql = "SELECT DISTINCT message_id FROM incoming_tickets WHERE id IS NULL"
    assert_matches_sql(assignments.without_id().select("message_id"), sql, awkward)


def test_merge_closures_is_idempotent(spark, awkward, tmp_path):
    tables = Tables(spark, awkward)
    input_dfs = [
        tables.read(n)
        for n in ("labeled_tickets", "incoming_tickets", "ticket_updates")
    ]
    for _ in range(2):
        merged_df = corpus.merge_closures(*input_dfs, str(tmp_path))
    assert_matches_sql(merged_df, corpus_sql.MERGE_CLOSED_TICKETS, awkward)
    unmatched_df = (
        input_dfs[2]
        .dropna(subset=["assignee", "closed_at"])
        .withColumn("ticket_id", lit(-77))
    )
    assert_same_rows(
        corpus.merge_closures(*input_dfs[:2], unmatched_df, str(tmp_path)), merged_df
    )
    sql = f"""SELECT ticket_id AS id FROM {CLOSURES} EXCEPT SELECT id FROM labeled_tickets
        EXCEPT SELECT id FROM incoming_tickets UNION SELECT -77"""
    unknown_tickets_df = VersionedTable(spark, f"{tmp_path}/unknown_tickets").read()
    assert_matches_sql(unknown_tickets_df.select("id"), sql, awkward)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1, 0)])
def test_incremental_merges_in_any_order_match_single_merge(
    spark, awkward, tmp_path, order
):
    ticket_dfs = [
        Tables(spark, awkward).read(n) for n in ("labeled_tickets", "incoming_tickets")
    ]
    sorted_updates = sorted(
        make_edge_case_tables()["ticket_updates"], key=lambda row: row["updated_at"]
    )
    batch_size = len(sorted_updates) // 3 + 1
    for index in order:
        updates_df = make_df(
            spark,
            sorted_updates[index * batch_size :][:batch_size],
            TICKET_UPDATE_SCHEMA,
        )
        merged_df = corpus.merge_closures(*ticket_dfs, updates_df, str(tmp_path))
    assert_matches_sql(merged_df, corpus_sql.MERGE_CLOSED_TICKETS, awkward)


def test_single_update_rewrites_small_key_range_and_is_reversible(spark, tmp_path):
    labeled_df = make_df(
        spark, (ticket(n, "leak", "water") for n in range(20_000)), TICKET_SCHEMA
    )

    def merge_updates(updates, messages=()):
        rows = [
            {"update_id": n, "updated_at": at(hours=n), "ticket_id": ticket_id}
            | {"assignee": "roads", "closed_at": at() if is_closed else None}
            for n, ticket_id, is_closed in updates
        ]
        input_dfs = make_df(spark, messages, INCOMING_TICKET_SCHEMA), make_df(
            spark, rows, TICKET_UPDATE_SCHEMA
        )
        return corpus.merge_closures(labeled_df, *input_dfs, str(tmp_path))

    initial_df = merge_updates([(1, 30_000, True)])
    closed_df = merge_updates([(2, 7, True)])
    rewritten_files = set(closed_df.inputFiles()) - set(initial_df.inputFiles())
    assert spark.read.parquet(*rewritten_files).count() < 5000
    assert collect_sorted_ids(closed_df.filter("assignee = 'roads'")) == [7]
    reopened_df = merge_updates(
        [(3, 7, False)], [make_message(1, 30_000, "arrives after its closure")]
    )
    assert collect_sorted_ids(
        reopened_df.filter("assignee = 'roads' OR merge_action <> 'kept'")
    ) == [30_000]
    assert VersionedTable(spark, f"{tmp_path}/unknown_tickets").read().isEmpty()


def test_validation_splits_usable_and_quarantined_rows(spark, awkward, tmp_path):
    labeled_df = Tables(spark, awkward).labeled()
    with session_settings(spark, {limits.MAX_BROADCAST_ROWS.setting: 1}):
        result = corpus.validate(labeled_df, str(tmp_path))
    assert result.passed
    assert_matches_sql(result.findings, corpus_sql.VALIDATE_TRAINING_CORPUS, awkward)
    sql = """SELECT coalesce(description, '') AS description, assignee FROM labeled_tickets
        WHERE assignee IS NOT NULL"""
    assert_matches_sql(VersionedTable(spark, f"{tmp_path}/usable").read(), sql, awkward)
    unlabeled_rows = run_sql(
        "SELECT * FROM labeled_tickets WHERE assignee IS NULL", awkward
    )
    assert_same_rows(
        VersionedTable(spark, f"{tmp_path}/quarantine").read(), unlabeled_rows
    )
    assert not corpus.validate(
        labeled_df.filter("assignee IS NULL"), str(tmp_path)
    ).passed
    assert CommitLog(spark, f"{tmp_path}/checks").latest()[1]["passed"] is False
