"""Tests for the service with late-arriving commands and long-running streams."""

from dataclasses import replace
from functools import partial
from threading import Event

from deskroute.models import algorithms
from deskroute.models.logistic import OneVsRest
from deskroute.models.naive_bayes import NaiveBayes
from deskroute.models.tree_growth import DecisionTree, RandomForest
from deskroute.operators.cleaning import StopList
from deskroute.operators.features import Hashing
from deskroute.operators.routing import flatten
from deskroute.schemas import (
    INCOMING_TICKET_SCHEMA,
    TICKET_SCHEMA,
    TICKET_MESSAGE_SCHEMA,
)
from deskroute.sources.model_store import ModelStore, Release
from deskroute.sources.tables import Tables, stream_files
from deskroute.streaming.live import Live, running
from deskroute.streaming.replies import ReplyOutbox
from deskroute.streaming.router import ScheduledRouter
from deskroute.streaming.routing import TicketOutbox
from deskroute.streaming.service import Service, build_settings
from tests.awkward import make_message, ticket
from tests.support import (
    assert_same_rows,
    at,
    append_parquet_file,
    make_df,
    get_formatted_plan,
    rows_of,
    write_build_commands,
)

COMMANDS = [
    (1, 2, "Build", None),
    (2, 3, "Algorithm", "decision-tree"),
    (3, 5, "Build", None),
    (4, 6, "Algorithm", "random-forest"),
    (5, 7, "Build", None),
    (6, 8, "Algorithm", "one-vs-rest"),
    (7, 9, "Build", None),
    (8, 11, "Load", "decision-tree"),
]
TICKETS = [
    make_message(n, n, ("leak pipe", "bench lawn")[n % 2]) for n in [*range(13), 6, 6]
]


def make_isolated_settings(spark, data_dir, work_dir, **overrides):
    """Build service settings with dedicated, initially empty command and ticket feeds."""
    write_build_commands(work_dir / "commands")
    append_parquet_file(work_dir / "tickets", [], INCOMING_TICKET_SCHEMA)
    feed_paths = {"commands": f"{work_dir}/commands", "tickets": f"{work_dir}/tickets"}
    return replace(
        build_settings(Tables(spark, data_dir), str(work_dir)),
        **feed_paths,
        **overrides,
    )


def release(store, version, hours, assignee):
    model = NaiveBayes(Hashing(8)).fit(
        make_df(store.spark, [ticket(1, "x", assignee)], TICKET_SCHEMA)
    )
    released_at = int(at(hours=hours).timestamp()) * 10**6
    store.reschedule(
        [Release(released_at, version, version, store.save("router", model))]
    )


def collect_routed_tickets(service):
    return flatten(service.tickets.routed(), "model_version", "algorithm")


def test_out_of_order_batches_match_single_batch(spark, awkward, tmp_path, monkeypatch):
    small_hashing = Hashing(32)
    fast_learners = (
        DecisionTree(small_hashing, 1),
        RandomForest(small_hashing, 1, trees=2),
        OneVsRest(small_hashing, 1),
    )
    for learner in (NaiveBayes(small_hashing), *fast_learners):
        monkeypatch.setitem(algorithms.ALGORITHMS, learner.algorithm, learner)

    def run_service(name, *batches):
        settings = make_isolated_settings(spark, awkward, tmp_path / name)
        for commands, tickets in batches:
            write_build_commands(tmp_path / name / "commands", *commands)
            append_parquet_file(
                tmp_path / name / "tickets", tickets, INCOMING_TICKET_SCHEMA
            )
            (service := Service(spark, settings)).catch_up()
        return service

    single_batch_service = run_service("at_once", (COMMANDS, TICKETS))
    expected = rows_of(collect_routed_tickets(single_batch_service))
    assert len(expected) == 13 and len({row["algorithm"] for row in expected}) == 4
    tickets_df = make_df(spark, TICKETS, INCOMING_TICKET_SCHEMA).repartition(1)
    router = ScheduledRouter(
        single_batch_service.store, StopList(), ModelStore.releases
    )
    assert "Python" not in get_formatted_plan(
        router.route_live(tickets_df, tickets_df.received_at)
    )

    out_of_order_service = run_service(
        "late",
        ([], TICKETS[:7]),
        (COMMANDS[2:], TICKETS[7:-1]),
        (COMMANDS[1:2], []),
        (COMMANDS[:1], TICKETS[-1:]),
    )
    assert_same_rows(collect_routed_tickets(out_of_order_service), expected)
    assert sorted(
        row["message_id"] for row in rows_of(out_of_order_service.tickets.unrouted())
    ) == [0, 1]


def test_routing_is_corrected_after_each_schedule_change(spark, tmp_path):
    store = ModelStore(spark, f"{tmp_path}/models")
    outbox = TicketOutbox(spark, f"{tmp_path}/out")
    rows = [make_message(n, n, "leak", assignee="given") for n in (1, 5, 9)]
    append_parquet_file(tmp_path / "feed", rows, INCOMING_TICKET_SCHEMA)

    def route_and_get_assignees():
        stream_df = stream_files(spark, f"{tmp_path}/feed", INCOMING_TICKET_SCHEMA)
        outbox.route(stream_df, store, StopList(), correct=True)
        all_tickets_df = flatten(outbox.routed().union(outbox.unrouted())).orderBy("id")
        return [row["assignee"] for row in rows_of(all_tickets_df)]

    release(store, 1, 8, "roads")
    assert route_and_get_assignees() == ["given", "given", "roads"]
    release(store, 2, 0, "water")
    assert route_and_get_assignees() == ["water", "water", "roads"]
    release(store, 3, 5, "parks")
    store.reschedule(withdraw=[1, 2])
    assert (
        route_and_get_assignees()
        == route_and_get_assignees()
        == ["given", "parks", "parks"]
    )


def test_ticket_arriving_right_after_release_uses_new_schedule(spark, tmp_path):
    store = ModelStore(spark, f"{tmp_path}/models")
    outbox = TicketOutbox(spark, f"{tmp_path}/out")
    append_parquet_file(tmp_path / "feed", [], INCOMING_TICKET_SCHEMA)

    class ConcurrentReleaseRouter(ScheduledRouter):
        def route_live(self, tickets, at):
            if not store.releases():
                release(store, 1, 0, "roads")
                append_parquet_file(
                    tmp_path / "feed",
                    [make_message(1, 1, "leak")],
                    INCOMING_TICKET_SCHEMA,
                )
            return super().route_live(tickets, at)

    stream_df = stream_files(spark, f"{tmp_path}/feed", INCOMING_TICKET_SCHEMA)
    outbox.publish(
        stream_df,
        ConcurrentReleaseRouter(store, StopList(), ModelStore.releases),
        live=None,
    )
    assert (outbox.routed().count(), outbox.unrouted().count()) == (1, 0)


def test_running_scorer_picks_up_releases_and_loads_each_model_once(
    spark, tmp_path, monkeypatch
):
    store = ModelStore(spark, f"{tmp_path}/models")
    outbox = ReplyOutbox(spark, f"{tmp_path}/out")
    loaded_versions, original_load = [], store.load
    monkeypatch.setattr(
        store,
        "load",
        lambda saved: loaded_versions.append(saved.number) or original_load(saved),
    )

    def send_requests(*hours):
        common_fields = {"kind": "NewTicket", "payload": "{}"}
        rows = [
            {"message_id": hour, "received_at": at(hours=hour), **common_fields}
            for hour in hours
        ]
        append_parquet_file(tmp_path / "feed", rows, TICKET_MESSAGE_SCHEMA)

    send_requests()
    stream_df = stream_files(spark, f"{tmp_path}/feed", TICKET_MESSAGE_SCHEMA)
    scorer = partial(outbox.answer, stream_df, store, StopList(), ModelStore.releases)
    with running(spark, Live(), scorer) as trigger:
        release(store, 1, 10, "roads")
        send_requests(1, 10)
        trigger.wait_until(lambda: outbox.replies().count() == 1, seconds=300)
        release(store, 2, 20, "water")
        send_requests(19, 20)
        trigger.wait_until(lambda: outbox.replies().count() == 3, seconds=300)
    assert loaded_versions == [1, 2]
    send_requests(21)
    scorer(None)
    outcomes = rows_of(outbox.outcomes().orderBy("message_id"))
    assert [row["assignee"] for row in outcomes] == [
        None,
        "roads",
        "roads",
        "water",
        "water",
    ]
    assert [row["outcome"] for row in outcomes] == ["no_model"] + ["answered"] * 4


def test_tickets_are_published_while_build_is_blocked(spark, awkward, tmp_path):
    settings = make_isolated_settings(spark, awkward, tmp_path, takeover="ready")
    trigger = Live()
    build_started = Event()
    build_unblocked = Event()
    wait_until = partial(trigger.wait_until, seconds=300)

    def load_training_data_blocking():
        build_started.set()
        wait_until(build_unblocked.is_set)
        return make_df(spark, [ticket(1, "leak", "new")], TICKET_SCHEMA)

    def send_ticket_and_wait(number):
        append_parquet_file(
            tmp_path / "tickets",
            [make_message(number, number, "leak")],
            INCOMING_TICKET_SCHEMA,
        )
        wait_until(lambda: service.tickets.routed().count() == number)

    service = Service(spark, settings, load_training_data_blocking)
    release(service.store, 100, 0, "old")
    with service.running(trigger):
        write_build_commands(
            tmp_path / "commands",
            (1, 1, "ManualBuildModel", "no id"),
            (2, 1, "Build", None),
        )
        wait_until(build_started.is_set)
        send_ticket_and_wait(1)
        build_unblocked.set()
        wait_until(lambda: service.builds.applied() == 2)
        send_ticket_and_wait(2)
    during_build, after_build = rows_of(
        flatten(service.tickets.routed(), "published_at").orderBy("id")
    )
    assert (during_build["assignee"], after_build["assignee"]) == ("old", "new")
    _, build = service.builds.finished_builds().values()
    assert build["started"] < during_build["published_at"].isoformat() < build["ended"]
