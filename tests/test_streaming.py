"""Tests for streaming jobs across multiple input batches, interruptions, and restarts."""

import json
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pytest

from deskroute.models.naive_bayes import NaiveBayes
from deskroute.operators.cleaning import StopList
from deskroute.operators.routing import flatten, route
from deskroute.plans.routing import fit_default_model, create_serving_store
from deskroute.plans.shared_sql import DISTINCT_MESSAGES, TICKET_COLUMNS, utc_date_trunc
from deskroute.runtime import limits
from deskroute.runtime.files import CommitLog
from deskroute.schemas import (
    INCOMING_TICKET_SCHEMA,
    TICKET_SCHEMA,
    TICKET_MESSAGE_SCHEMA,
    TICKET_UPDATE_SCHEMA,
)
from deskroute.sources.model_store import ModelStore, Release
from deskroute.sources.tables import Tables, stream_files
from deskroute.sources.versioned_table import VersionedTable
from deskroute.streaming import monitoring, monitoring_sql, router, routing, routing_sql
from deskroute.streaming.ingest import (
    ingest,
    read_json_ticket_stream,
    list_merged_increments,
)
from deskroute.streaming.journal import land_stream
from deskroute.streaming.learning import update_model
from deskroute.streaming.replies import ReplyOutbox, stream_route_messages
from tests.awkward import make_edge_case_tables, make_message, ticket
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    append_parquet_file,
    make_df,
    get_formatted_plan,
    rows_of,
    session_settings,
)

ROWS = make_edge_case_tables()


def split_into_thirds(table_name):
    return [ROWS[table_name][start::3] for start in range(3)]


@contextmanager
def stopping_before_commit():
    """Interrupt a run after it reads its stream and writes its files, but before it commits."""

    def fail_commit(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "commit", fail_commit)
        yield


def run_with_interruption(write_batch, run_job):
    """Run the job on three batches, interrupting the second run, then rerun with no new input."""
    write_batch(0)
    run_job()
    write_batch(1)
    with stopping_before_commit():
        run_job()
    write_batch(2)
    run_job()
    return run_job()


def read_live_folder(published_df, topic):
    """Read a topic's live Parquet files directly, as a file-based consumer would."""
    files = (
        path for path in published_df.inputFiles() if f"live/topic={topic}" in path
    )
    return published_df.sparkSession.read.parquet(*files)


@pytest.fixture(scope="module")
def route_feed(spark, awkward):
    tables = Tables(spark, awkward)
    model = fit_default_model(tables)
    stop_list = tables.stop_list()
    return lambda path: route(
        stream_files(spark, str(path), INCOMING_TICKET_SCHEMA), model, stop_list
    )


def test_releases_apply_on_schedule_and_replays_are_idempotent(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "models"))
    source_dir = tmp_path / "feed"

    def schedule_release(version, hours, assignee):
        model = NaiveBayes().fit(
            make_df(spark, [ticket(1, "x", assignee)], TICKET_SCHEMA)
        )
        released_at = int(at(hours=hours).timestamp()) * 10**6
        store.reschedule(
            [Release(released_at, version, version, store.save("router", model))]
        )

    def run_routing(*ids):
        if rows := [make_message(n, n, "leak", assignee="given") for n in ids]:
            append_parquet_file(source_dir, rows, INCOMING_TICKET_SCHEMA)
        outbox = routing.TicketOutbox(
            spark, str(tmp_path / "out"), str(tmp_path / "progress")
        )
        outbox.route(
            stream_files(spark, str(source_dir), INCOMING_TICKET_SCHEMA),
            store,
            StopList(),
        )
        return [
            sorted(
                (row["id"], row["model_version"], row["assignee"], row["probability"])
                for row in rows_of(flatten(published_df, "model_version"))
            )
            for published_df in (outbox.routed(), outbox.unrouted())
        ]

    expected_unrouted = [(1, None, "given", 0.0)]
    assert run_routing(1) == [[], expected_unrouted]
    schedule_release(1, 10, "roads")
    assert run_routing(10, 25) == [
        [(10, 1, "roads", 1.0), (25, 1, "roads", 1.0)],
        expected_unrouted,
    ]
    schedule_release(2, 20, "water")
    final_output = run_routing(19, 20, 20)
    assert [row[:3] for row in final_output[0]] == [
        (10, 1, "roads"),
        (19, 1, "roads"),
        (20, 2, "water"),
        (20, 2, "water"),
        (25, 1, "roads"),
    ]
    assert run_routing() == final_output
    # Delete the commit marker so Spark treats the last batch as incomplete and replays it.
    for marker in ("2", ".2.crc"):
        (tmp_path / "progress" / "commits" / marker).unlink()
    assert run_routing() == final_output


@pytest.mark.parametrize(
    "limit", [limits.MAX_TASK_WEIGHTS, limits.MAX_INLINE_STOP_WORDS]
)
def test_batch_fallback_publishes_to_live_folder(spark, awkward, limit):
    with session_settings(spark, {limit.setting: 2}):
        routed_df = routing.stream_model_swap(spark, awkward)
    assert_matches_sql(routed_df, routing_sql.STREAM_MODEL_SWAP, awkward)
    assert read_live_folder(routed_df, "routed").count() == routed_df.count()


def test_only_tickets_for_older_releases_are_deferred(spark, awkward, monkeypatch):
    monkeypatch.setattr(router, "_MODELS_PER_PLAN", 1)
    routed_df = routing.stream_model_swap(spark, awkward)
    assert_matches_sql(routed_df, routing_sql.STREAM_MODEL_SWAP, awkward)
    assert read_live_folder(routed_df, "routed").count() == routed_df.count()
    live_df = read_live_folder(routed_df, "routed").filter("from_feed")
    assert rows_of(live_df.select("model_version").distinct()) == [{"model_version": 4}]


def test_consumer_reads_live_and_deferred_rows_exactly_once(spark, awkward, tmp_path):
    tables = Tables(spark, awkward)
    source_dir = tmp_path / "feed"
    store = create_serving_store(spark, fit_default_model(tables))
    outbox = routing.TicketOutbox(spark, str(tmp_path / "out"))
    for rows, max_inline_words in zip(
        split_into_thirds("incoming_tickets"), (2, 100, 2), strict=True
    ):
        append_parquet_file(source_dir, rows, INCOMING_TICKET_SCHEMA)
        with session_settings(
            spark, {limits.MAX_INLINE_STOP_WORDS.setting: max_inline_words}
        ):
            stop_list = tables.stop_list()
        ticket_stream = stream_files(spark, str(source_dir), INCOMING_TICKET_SCHEMA)
        outbox.route(ticket_stream, store, stop_list, router.served_now)
        consumed_df = land_stream(
            outbox.follow_routed().drop("received_at"), str(tmp_path / "follower")
        )
    assert_matches_sql(consumed_df, routing_sql.STREAM_ROUTE_TICKETS, awkward)


def test_monitoring_works_when_routing_requires_join(spark, awkward):
    with session_settings(spark, {limits.MAX_INLINE_STOP_WORDS.setting: 2}):
        assignee_load_df = monitoring.stream_assignee_load(spark, awkward)
    assert_matches_sql(assignee_load_df, monitoring_sql.STREAM_ASSIGNEE_LOAD, awkward)


def test_accuracy_uses_first_assignment_of_redelivered_message(spark, tmp_path):
    routed_dir = tmp_path / "routed"
    updates_dir = tmp_path / "updates"
    closure = {"update_id": 1, "ticket_id": 7, "assignee": "water"}
    append_parquet_file(
        updates_dir,
        [{**closure, "updated_at": at(days=1), "closed_at": at()}],
        TICKET_UPDATE_SCHEMA,
    )
    for assignee in ("water", "roads"):
        append_parquet_file(
            routed_dir,
            [make_message(1, 7, "leak", assignee=assignee)],
            INCOMING_TICKET_SCHEMA,
        )
        accuracy_df = monitoring.update_routing_accuracy(
            stream_files(spark, str(routed_dir), INCOMING_TICKET_SCHEMA),
            stream_files(spark, str(updates_dir), TICKET_UPDATE_SCHEMA),
            str(tmp_path),
        )
    assert [(row["messages"], row["correct"]) for row in rows_of(accuracy_df)] == [
        (1, 1)
    ]


def test_each_message_is_answered_unrouted_or_quarantined_exactly_once(
    spark, awkward, tmp_path
):
    model = fit_default_model(Tables(spark, awkward))
    source_dir = tmp_path / "feed"
    outbox = ReplyOutbox(spark, str(tmp_path / "out"), str(tmp_path / "progress"))
    store = ModelStore(spark, str(tmp_path / "models"))
    for index, rows in enumerate([*split_into_thirds("ticket_messages"), []]):
        append_parquet_file(source_dir, rows, TICKET_MESSAGE_SCHEMA)
        if index == 1:
            store.publish(store.save("router", model))
        message_stream = stream_files(spark, str(source_dir), TICKET_MESSAGE_SCHEMA)
        outbox.answer(message_stream, store, StopList(), router.served_now)
    topic_rows = list(
        map(rows_of, (outbox.replies(), outbox.unrouted(), outbox.quarantine()))
    )
    assert all(topic_rows)
    processed_ids = sorted(row["message_id"] for rows in topic_rows for row in rows)
    assert processed_ids == sorted(row["message_id"] for row in ROWS["ticket_messages"])
    errors_by_payload = {row["payload"]: row["problem"] for row in topic_rows[2]}
    assert errors_by_payload == {
        None: "bad_payload",
        "{": "bad_payload",
        '{"id": "x"}': "bad_id",
    }


def test_deferred_replies_match_live_replies(spark, awkward):
    with session_settings(spark, {limits.MAX_INLINE_STOP_WORDS.setting: 2}):
        deferred_df = stream_route_messages(spark, awkward)
    assert (
        read_live_folder(deferred_df, "replies").filter("NOT from_feed").count()
        == deferred_df.count()
    )
    assert_same_rows(deferred_df, stream_route_messages(spark, awkward))


def test_routing_does_not_reparse_deferred_messages(spark, tmp_path, monkeypatch):
    original_route_batch = router.ScheduledRouter.route_batch
    batch_sizes = []

    def spy_route_batch(self, tickets, received):
        assert "from_json" not in get_formatted_plan(tickets)
        batch_sizes.append(tickets.count())
        return original_route_batch(self, tickets, received)

    monkeypatch.setattr(router.ScheduledRouter, "route_batch", spy_route_batch)
    monkeypatch.setattr(router, "_MODELS_PER_PLAN", 1)
    store = ModelStore(spark, str(tmp_path / "models"))
    source_dir = tmp_path / "feed"
    for hour, assignee in enumerate(["roads", "water", "parks"], start=1):
        model = NaiveBayes().fit(
            make_df(spark, [ticket(1, "x", assignee)], TICKET_SCHEMA)
        )
        released_at = int(at(hours=hour).timestamp()) * 10**6
        store.reschedule(
            [Release(released_at, hour, hour, store.save("router", model))]
        )
    # The payloads are synthetic, and the last one is intentionally truncated.
    payloads = [
        *(json.dumps({"id": 10 + hour, "description": "leak"}) for hour in range(4)),
        "{",
    ]
    rows = [
        {
            "message_id": hour,
            "received_at": at(hours=hour),
            "kind": "NewTicket",
            "payload": payload,
        }
        for hour, payload in enumerate(payloads)
    ]
    append_parquet_file(source_dir, rows, TICKET_MESSAGE_SCHEMA)
    outbox = ReplyOutbox(spark, str(tmp_path / "out"))
    outbox.answer(
        stream_files(spark, str(source_dir), TICKET_MESSAGE_SCHEMA), store, StopList()
    )
    outcomes = rows_of(outbox.outcomes().orderBy("message_id"))
    assert batch_sizes == [2]
    assert [(row["id"], row["outcome"], row["assignee"]) for row in outcomes] == [
        (10, "no_model", None),
        (11, "answered", "roads"),
        (12, "answered", "water"),
        (13, "answered", "parks"),
        (None, "quarantined", None),
    ]


def test_ingest_deduplicates_messages(spark, awkward, tmp_path):
    source_dir = tmp_path / "feed"
    source_dir.mkdir()

    def write_batch(index):
        rows = split_into_thirds("incoming_tickets")[index]
        lines = [json.dumps(row, default=lambda ts: ts.isoformat()) for row in rows]
        # The last line is intentionally truncated.
        (source_dir / f"{index}.json").write_text(
            "\n".join([*lines, '{"message_id": 9'])
        )

    ticket_stream = read_json_ticket_stream(spark, str(source_dir))
    ingested_df = run_with_interruption(
        write_batch, lambda: ingest(ticket_stream, str(tmp_path))
    )
    sql = f"""SELECT message_id, received_at, {utc_date_trunc("day", "received_at")} AS received_day,
        {TICKET_COLUMNS} FROM {DISTINCT_MESSAGES}"""
    assert_matches_sql(ingested_df, sql, awkward)
    assert all("/received_day=2024-" in path for path in ingested_df.inputFiles())


def corrupt_data_files(base_dir, pattern):
    """Overwrite matching Parquet files with invalid bytes so any job that reads them fails."""
    files = list(Path(base_dir).glob(f"{pattern}/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"spoiled on purpose")


def test_ingest_accepts_valid_redelivery_of_malformed_record_and_prunes_old_partitions(
    spark, tmp_path
):
    def run_ingest(filename, *rows):
        (tmp_path / "feed").mkdir(exist_ok=True)
        lines = (json.dumps(row, default=lambda ts: ts.isoformat()) for row in rows)
        (tmp_path / "feed" / filename).write_text("\n".join(lines))
        return ingest(read_json_ticket_stream(spark, f"{tmp_path}/feed"), str(tmp_path))

    # The malformed records are synthetic.
    valid_row = make_message(500, 7, "leak")
    malformed_rows = [
        valid_row | {"id": "x"},
        valid_row | {"message_id": "y"},
        valid_row | {"received_at": None},
    ]
    assert run_ingest("1.json", make_message(1, 1, "old"), *malformed_rows).count() == 1
    (merged_increment_dir,) = list_merged_increments(spark, str(tmp_path))
    corrupt_data_files(merged_increment_dir, "*")
    corrupt_data_files(tmp_path, "tickets/data/*/received_day=2024-07-01")
    run_ingest("2.json", valid_row)
    recent_df = run_ingest("3.json", valid_row).filter(
        "received_day > DATE '2024-07-01'"
    )
    assert [(row["message_id"], row["id"]) for row in rows_of(recent_df)] == [(500, 7)]
    assert VersionedTable(spark, f"{tmp_path}/quarantine").read().count() == 3


def test_reporter_burst_update_prunes_earlier_month_partitions(spark, tmp_path):
    def update_bursts(*hours):
        rows = [
            make_message(hour, 1, "leak", reporter="desk", assignee="water")
            for hour in hours
        ]
        append_parquet_file(tmp_path / "feed", rows, INCOMING_TICKET_SCHEMA)
        routed_stream = stream_files(spark, f"{tmp_path}/feed", INCOMING_TICKET_SCHEMA)
        return monitoring.update_reporter_bursts(
            routed_stream.selectExpr("*", "1D probability"), tmp_path
        )

    update_bursts(1, 2, 2000, 2040)
    corrupt_data_files(tmp_path, "table/data/*/month=2024-07-01")
    corrupt_data_files(tmp_path, "journal/rows/*/week=2024-07-01")
    update_bursts(2020)
    recent_df = VersionedTable(spark, f"{tmp_path}/table").read(["2024-09-01"])
    assert [row["messages"] for row in rows_of(recent_df)] == [3]


@pytest.mark.parametrize(
    ("update", "sql"),
    [
        (monitoring.update_assignee_load, monitoring_sql.STREAM_ASSIGNEE_LOAD),
        (monitoring.update_reporter_bursts, monitoring_sql.STREAM_REPORTER_BURSTS),
    ],
    ids=["load", "bursts"],
)
def test_late_and_duplicate_messages_are_counted_once(
    awkward, route_feed, tmp_path, update, sql
):
    source_dir = tmp_path / "feed"
    result_df = run_with_interruption(
        lambda index: append_parquet_file(
            source_dir,
            split_into_thirds("incoming_tickets")[index],
            INCOMING_TICKET_SCHEMA,
        ),
        lambda: update(route_feed(source_dir), str(tmp_path)),
    )
    assert_matches_sql(result_df, sql, awkward)


def test_accuracy_is_independent_of_stream_arrival_order(
    spark, awkward, route_feed, tmp_path
):
    tickets_dir = tmp_path / "tickets"
    updates_dir = tmp_path / "updates"
    sorted_updates = sorted(ROWS["ticket_updates"], key=lambda row: row["updated_at"])

    def update_accuracy(new_tickets, new_updates):
        append_parquet_file(tickets_dir, new_tickets, INCOMING_TICKET_SCHEMA)
        append_parquet_file(updates_dir, new_updates, TICKET_UPDATE_SCHEMA)
        update_stream = stream_files(spark, str(updates_dir), TICKET_UPDATE_SCHEMA)
        return monitoring.update_routing_accuracy(
            route_feed(tickets_dir), update_stream, str(tmp_path)
        )

    assert update_accuracy([], sorted_updates[60:]).isEmpty()
    with stopping_before_commit():
        update_accuracy(ROWS["incoming_tickets"][:70], [])
    update_accuracy(ROWS["incoming_tickets"][70:], sorted_updates[:40])
    assert_matches_sql(
        update_accuracy([], sorted_updates[40:60]),
        monitoring_sql.STREAM_ROUTING_ACCURACY,
        awkward,
    )


def test_incremental_training_matches_batch_training(spark, awkward, tmp_path):
    store = ModelStore(spark, str(tmp_path / "models"))
    source_dir = tmp_path / "feed"
    run_with_interruption(
        lambda index: append_parquet_file(
            source_dir, split_into_thirds("labeled_tickets")[index], TICKET_SCHEMA
        ),
        lambda: update_model(
            stream_files(spark, str(source_dir), TICKET_SCHEMA), str(tmp_path), store
        ),
    )
    incremental_model = store.load_served()
    batch_model = fit_default_model(Tables(spark, awkward))
    assert len(store.releases()) == 3
    assert list(incremental_model.class_sizes.items()) == list(
        batch_model.class_sizes.items()
    )
    for name in ("idf", "intercepts", "coefficients"):
        np.testing.assert_array_equal(
            getattr(incremental_model, name), getattr(batch_model, name)
        )


def test_single_run_saves_model_per_labeled_micro_batch(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "models"))
    source_dir = tmp_path / "feed"
    for ticket_id, assignee in enumerate(["roads", None, "water", "parks"]):
        append_parquet_file(
            source_dir, [ticket(ticket_id, "leak", assignee)], TICKET_SCHEMA
        )
    update_model(
        stream_files(spark, str(source_dir), TICKET_SCHEMA, maxFilesPerTrigger="1"),
        tmp_path,
        store,
    )
    assert [
        len(store.load(release.saved).class_sizes) for release in store.releases()
    ] == [1, 2, 3]
