"""End-to-end service that builds models on command and routes tickets with the active model."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deskroute.operators.routing import flatten
from deskroute.plans.builds import SourceReader
from deskroute.runtime.workspace import new_scratch_dir
from deskroute.schemas import (
    BUILD_COMMAND_SCHEMA,
    INCOMING_TICKET_SCHEMA,
    TICKET_MESSAGE_SCHEMA,
)
from deskroute.settings import WHEN_READY, Settings, open_labeled
from deskroute.sources.model_store import ModelStore
from deskroute.sources.tables import Tables, read_stop_list, stream_files
from deskroute.streaming.commands import BuildService
from deskroute.streaming.live import Live, running
from deskroute.streaming.replies import ReplyOutbox
from deskroute.streaming.router import served_now
from deskroute.streaming.routing import TicketOutbox


class Service:
    """Consumes build commands, routes tickets and, if configured, replies to raw messages.

    A model's ``model_version`` is the ID of the command that built it. By default it applies to
    tickets received since that command was sent, and any that were routed before the build
    finished are rerouted. With ``takeover = "ready"`` it applies only to tickets that arrive after
    it is stored, so nothing is routed twice. Replies are never retracted. All state is stored in
    the directories configured in ``settings``; ``source`` overrides the configured labeled table.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        source: SourceReader | None = None,
    ):
        self._spark = spark
        self._settings = settings
        progress_dir = settings.progress
        self._stop_list = read_stop_list(spark, settings.stop_words)
        self._schedule = (
            served_now if settings.takeover == WHEN_READY else ModelStore.releases
        )
        source = source or partial(open_labeled, spark, settings.labeled)
        self.store = ModelStore(spark, settings.models)
        self.builds = BuildService(
            source, self.store, f"{progress_dir}/builds", settings.build_log
        )
        self.tickets = TicketOutbox(spark, settings.output, f"{progress_dir}/routing")
        self.messages = ReplyOutbox(
            spark, f"{settings.output}/messages", f"{progress_dir}/messages"
        )

    def catch_up(self) -> None:
        """Process pending build commands, route all available input, then return."""
        for job in self._jobs():
            job(None)

    def running(self, live_trigger: Live) -> AbstractContextManager[Live]:
        """Run continuously inside a ``with`` block. Builds never block routing."""
        return running(self._spark, live_trigger, *self._jobs())

    def _jobs(self) -> list[Callable[[Live | None], None]]:
        return [self._build, self._route] + (
            [self._answer] if self._settings.messages else []
        )

    def _build(self, live_trigger: Live | None) -> None:
        commands = stream_files(
            self._spark, self._settings.commands, BUILD_COMMAND_SCHEMA
        )
        if live_trigger:
            self.builds.follow(commands, live_trigger)
        else:
            self.builds.run(commands)

    def _route(self, live_trigger: Live | None) -> None:
        tickets = stream_files(
            self._spark, self._settings.tickets, INCOMING_TICKET_SCHEMA
        )
        reroute = self._settings.takeover != WHEN_READY
        self.tickets.route(
            tickets, self.store, self._stop_list, self._schedule, live_trigger, reroute
        )

    def _answer(self, live_trigger: Live | None) -> None:
        messages = stream_files(
            self._spark, self._settings.messages, TICKET_MESSAGE_SCHEMA
        )
        self.messages.answer(
            messages, self.store, self._stop_list, self._schedule, live_trigger
        )


def build_settings(tables: Tables, state_dir: str) -> Settings:
    """Return settings that read input from ``tables`` and store all state under ``state_dir``."""
    return Settings(
        labeled=tables.path("labeled_tickets"),
        stop_words=tables.path("stop_words"),
        commands=tables.path("build_commands"),
        tickets=tables.path("incoming_tickets"),
        models=f"{state_dir}/models",
        output=f"{state_dir}/output",
        progress=f"{state_dir}/progress",
        build_log=f"{state_dir}/build_log",
    )


def routing_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service from an empty store and return each ticket with the build that routed it."""
    service = Service(
        spark,
        build_settings(Tables(spark, data_dir), new_scratch_dir(spark, "service")),
    )
    service.catch_up()
    routed = flatten(service.tickets.routed(), "model_version", "algorithm")
    serving_build = col("model_version").alias("serving_build")
    return routed.select(
        "message_id", "id", serving_build, "algorithm", "assignee", "probability"
    )
