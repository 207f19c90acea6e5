"""Tests for the build service, the end-to-end routing service, and the CLI."""

import json
from functools import partial

import pytest

from deskroute import cli
from deskroute.models.naive_bayes import NaiveBayes
from deskroute.operators.routing import flatten
from deskroute.plans.routing_sql import ROUTE_TICKETS
from deskroute.plans.shared_sql import routed
from deskroute.schemas import (
    BUILD_COMMAND_SCHEMA,
    INCOMING_TICKET_SCHEMA,
    TICKET_SCHEMA,
)
from deskroute.sources.build_log import read_build_log
from deskroute.sources.model_store import ModelStore
from deskroute.sources.tables import stream_files
from deskroute.sources.versioned_table import VersionedTable
from deskroute.streaming.commands import BuildService, stream_build_commands
from deskroute.streaming.monitoring_sql import STREAM_ROUTING_ACCURACY
from deskroute.streaming.routing import TicketOutbox
from deskroute.streaming.service import routing_service
from tests.awkward import make_message, make_simple_corpus, ticket
from tests.support import (
    assert_matches_sql,
    append_parquet_file,
    make_df,
    rows_of,
    write_build_commands,
)


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path / "models"))


@pytest.fixture
def follow(spark, store, tmp_path):
    """Provide a function that sends commands to a new service and returns all outcomes so far."""
    corpus_df = make_df(spark, [ticket(1, "leak", "water")], TICKET_SCHEMA)

    def run_commands(*commands):
        write_build_commands(tmp_path / "feed", *commands)
        service = BuildService(
            lambda: corpus_df, store, str(tmp_path / "work"), str(tmp_path / "log")
        )
        outcomes_df = service.run(
            stream_files(spark, str(tmp_path / "feed"), BUILD_COMMAND_SCHEMA)
        )
        return {
            row.pop("command_id"): tuple(row.values()) for row in rows_of(outcomes_df)
        }

    return run_commands


def test_commands_apply_in_order_and_persist_across_restarts(
    spark, follow, store, tmp_path
):
    initial_outcomes = follow(
        (3, 2, "Algorithm", "decision-tree"),
        (2, 2, "Build", None),
        (2, 2, "Build", None),
        (9, 1, "Load", "naive-bayes"),
    )
    assert initial_outcomes == {
        9: ("failed", "naive-bayes", None, None),
        2: ("built", "naive-bayes", 2, None),
        3: ("selected", "decision-tree", 2, None),
    }
    assert follow(
        (2, 2, "Build", None),
        (10, 3, "ManualBuildModel", "-1"),
        (11, 3, "ManualBuildModel", "007"),
        (12, 4, "Load", "naive-bayes"),
        (13, 5, "Load", None),
        (14, 6, "Algorithm", None),
        (15, 7, "Build", None),
        (16, 8, "build", None),
        (17, 8, None, None),
    ) == initial_outcomes | {
        10: ("failed", "decision-tree", 2, None),
        11: ("built", "decision-tree", 11, 7),
        12: ("loaded", "decision-tree", 2, None),
        13: ("failed", "decision-tree", 2, None),
        14: ("selected", None, 2, None),
        15: ("failed", None, 2, None),
        16: ("ignored", None, 2, None),
        17: ("ignored", None, 2, None),
    }
    assert store.find("naive-bayes").number == 1
    assert [release.model_version for release in store.releases()] == [2, 11, 2]
    assert [
        row["id"] for row in rows_of(read_build_log(spark, str(tmp_path / "log")))
    ] == [7] * 16


def test_late_command_recomputes_subsequent_outcomes(follow, store):
    assert follow((5, 5, "Build", None))[5][0] == "built"
    outcomes = follow((1, 1, "Load", "naive-bayes"), (2, 2, "Algorithm", "unheard-of"))
    assert [outcomes[command_id][0] for command_id in (1, 2, 5)] == [
        "failed",
        "selected",
        "failed",
    ]
    assert store.releases() == []
    assert follow((3, 3, "Algorithm", "naive-bayes"))[5] == (
        "built",
        "naive-bayes",
        5,
        None,
    )
    assert store.served().number == 1


def test_build_is_retried_after_transient_error(spark, store, tmp_path):
    def run_service():
        read_corpus = partial(spark.read.parquet, f"{tmp_path}/labeled")
        service = BuildService(
            read_corpus, store, f"{tmp_path}/work", f"{tmp_path}/log"
        )
        return (
            service.run(stream_files(spark, f"{tmp_path}/feed", BUILD_COMMAND_SCHEMA))
            .first()
            .outcome
        )

    write_build_commands(tmp_path / "feed", (1, 1, "Build", None))
    assert run_service() == "failed"
    append_parquet_file(
        tmp_path / "labeled", [ticket(1, "leak", "water")], TICKET_SCHEMA
    )
    assert [run_service(), run_service()] == ["built", "built"]
    assert store.served().number == 1


def test_loads_externally_saved_model(spark, follow, store):
    model_ref = store.save(
        "imported",
        NaiveBayes().fit(make_df(spark, make_simple_corpus(), TICKET_SCHEMA)),
    )
    assert follow((4, 1, "Load", "imported")) == {4: ("loaded", "naive-bayes", 4, None)}
    assert store.served() == model_ref


def test_builds_fail_without_training_rows(spark, data_dirs):
    outcomes = rows_of(stream_build_commands(spark, data_dirs["no_training_rows"]))
    assert [row["outcome"] for row in outcomes] == ["failed"]
    assert routing_service(spark, data_dirs["no_training_rows"]).isEmpty()


def test_service_starts_routing_at_build_command_timestamp(spark, awkward):
    sql = f"""SELECT message_id, id, 1::BIGINT AS serving_build, 'naive-bayes' AS algorithm,
            choice AS assignee, probability
        FROM {routed("incoming_tickets")}
        WHERE received_at >= (SELECT sent_at FROM build_commands)"""
    assert_matches_sql(routing_service(spark, awkward), sql, awkward)


def test_service_resumes_using_settings_file(spark, tmp_path):
    path_keys = [
        "labeled",
        "commands",
        "tickets",
        "models",
        "output",
        "progress",
        "build_log",
    ]
    paths = {name: tmp_path / name for name in path_keys} | {
        "stop_words": tmp_path / "stop.txt"
    }
    settings_path = tmp_path / "service.toml"
    settings_path.write_text(
        "".join(f'{name} = "{path}"\n' for name, path in paths.items())
    )
    paths["stop_words"].write_text("pothole\nthe\n")
    append_parquet_file(paths["labeled"], make_simple_corpus(), TICKET_SCHEMA)

    def run_service(commands, ids):
        write_build_commands(paths["commands"], *commands)
        text = "pothole pothole pothole bench lawn"
        append_parquet_file(
            paths["tickets"],
            [make_message(n, n, text) for n in ids],
            INCOMING_TICKET_SCHEMA,
        )
        assert cli.main(["serve", "--settings", str(settings_path)]) == 0

    run_service(
        [(1, 2, "Build", None), (2, 3, "Algorithm", "decision-tree")], [1, 2, 3]
    )
    run_service(
        [(3, 5, "Build", None), (4, 6, "Load", "gone"), (5, 7, "Load", "naive-bayes")],
        [4, 6, 7],
    )
    published_df = TicketOutbox(
        spark, str(paths["output"]), str(paths["progress"])
    ).routed()
    rows = rows_of(flatten(published_df, "model_version", "algorithm").orderBy("id"))
    assert [(row["id"], row["model_version"]) for row in rows] == [
        (2, 1),
        (3, 1),
        (4, 1),
        (6, 3),
        (7, 1),
    ]
    assert rows[3]["algorithm"] == "decision-tree"
    assert {row["assignee"] for row in rows} == {"parks"}
    assert len({row["probability"] for row in rows if row["model_version"] == 1}) == 1


def test_cli_builds_routes_and_monitors(spark, awkward, tmp_path, capsys):
    model_args = ["--models", str(tmp_path / "models")]
    routing_args = ["--source", f"{awkward}/incoming_tickets.parquet", *model_args]
    routing_args += ["--stop-words", f"{awkward}/stop_words.parquet"]
    assert cli.main(["route", *routing_args, "--output", str(tmp_path / "batch")]) == 1
    assert (
        cli.main(
            ["build", "--source", f"{awkward}/labeled_tickets.parquet", *model_args]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out)["algorithm"] == "naive-bayes"
    assert cli.main(["load", *model_args, "--name", "missing"]) == 1

    assert cli.main(["route", *routing_args, "--output", str(tmp_path / "batch")]) == 0
    batch_df = VersionedTable(spark, str(tmp_path / "batch")).read()
    assert_matches_sql(flatten(batch_df), ROUTE_TICKETS, awkward)

    output_dir = str(tmp_path / "live")
    checkpoint_dir = str(tmp_path / "progress")
    output_args = ["--output", output_dir, "--progress", checkpoint_dir]
    assert (
        cli.main(["stream", *routing_args, "--name", "naive-bayes", *output_args]) == 0
    )
    published_df = TicketOutbox(spark, output_dir, checkpoint_dir).routed()
    assert_matches_sql(flatten(published_df), ROUTE_TICKETS, awkward)

    monitor_args = [
        "--source",
        output_dir,
        "--updates",
        f"{awkward}/ticket_updates.parquet",
    ]
    assert cli.main(["monitor", *monitor_args, "--output", str(tmp_path)]) == 0
    accuracy_df = VersionedTable(spark, f"{tmp_path}/accuracy/table").read()
    assert_matches_sql(accuracy_df, STREAM_ROUTING_ACCURACY, awkward)


def test_cli_lists_and_runs_jobs(spark, awkward, capsys):
    assert cli.main(["jobs"]) == 0
    assert "label_index" in capsys.readouterr().out
    assert cli.main(["run", "--job", "label_index", "--data", awkward]) == 0
    assert "roads" in capsys.readouterr().out
    assert cli.main(["run", "--job", "nothing", "--data", awkward]) == 1


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("validate --source {labeled} --output {out}", "findings"),
        (
            "merge-closed --source {labeled} --tickets {feed} {updates} --output {out}",
            "labeled",
        ),
        ("upsert --source {feed} {router} --output {out}", "current"),
        ("learn --source {labeled} --models {out}/models --progress {out}", "counts"),
    ],
    ids=lambda text: text.split()[0],
)
def test_cli_commands_populate_output_tables(
    spark, awkward, store, tmp_path, command, table
):
    store.publish(
        store.save(
            "router",
            NaiveBayes().fit(make_df(spark, make_simple_corpus(), TICKET_SCHEMA)),
        )
    )
    command_line = command.format(
        labeled=f"{awkward}/labeled_tickets.parquet",
        feed=f"{awkward}/incoming_tickets.parquet",
        updates=f"--updates {awkward}/ticket_updates.parquet",
        router=f"--models {store.folder} --stop-words {awkward}/stop_words.parquet",
        out=tmp_path / "out",
    )
    assert cli.main(command_line.split()) == 0
    assert not VersionedTable(spark, f"{tmp_path}/out/{table}").read().isEmpty()
