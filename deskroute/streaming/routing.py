"""Streaming ticket routing, using the model that was active when each ticket was received."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros

from deskroute.models.base import Model
from deskroute.models.logistic import OneVsRest
from deskroute.operators.cleaning import StopList
from deskroute.operators.routing import flatten, nest_ticket_columns
from deskroute.plans.releases import (
    get_first_usable_release,
    fit_releases,
    publish_releases,
)
from deskroute.plans.routing import (
    ROUTING_RESULT_COLUMNS,
    fit_default_model,
    create_serving_store,
)
from deskroute.runtime.workspace import new_scratch_dir
from deskroute.schemas import DOUBLE, INSTANT, LONG, TEXT, TICKET_SCHEMA, make_schema
from deskroute.sources.model_store import ModelStore
from deskroute.sources.tables import Tables
from deskroute.streaming.live import Live
from deskroute.streaming.outbox import Outbox, Route
from deskroute.streaming.router import (
    ROUTED,
    UNROUTED,
    Schedule,
    ScheduledRouter,
    served_now,
)


class TicketOutbox(Outbox):
    """Outbox for routed tickets, with a separate topic for those received before any release."""

    ROW = make_schema(
        message_id=LONG,
        received_at=INSTANT,
        model_version=LONG,
        algorithm=TEXT,
        ticket=TICKET_SCHEMA,
        probability=DOUBLE,
        given_assignee=TEXT,
    )

    def route(
        self,
        tickets: DataFrame,
        store: ModelStore,
        stop_list: StopList,
        schedule: Schedule = ModelStore.releases,
        live_trigger: Live | None = None,
        correct: bool = False,
    ) -> None:
        """Route and publish all available tickets, or run continuously with ``live_trigger``.

        New releases are picked up automatically. Published tickets are only rerouted if
        ``correct`` is set and the release timestamp precedes them.
        """
        self.publish(
            tickets, ScheduledRouter(store, stop_list, schedule), live_trigger, correct
        )

    def routed(self) -> DataFrame:
        return self.read(ROUTED)

    def follow_routed(self) -> DataFrame:
        """Return the routed tickets as a flattened streaming DataFrame."""
        return flatten(self.follow(ROUTED), "received_at")

    def unrouted(self) -> DataFrame:
        """Return the tickets that had no active model, unchanged and with probability 0."""
        return self.read(UNROUTED)

    def _respond(self, inputs: DataFrame, route: Route) -> DataFrame:
        routed = route(
            inputs.withColumn("given_assignee", col("assignee")), col("received_at")
        )
        return nest_ticket_columns(routed).select(*self.ROW.names, "topic")

    def _inputs_of(self, df: DataFrame) -> DataFrame:
        restored = df.withColumn(
            "ticket", df.ticket.withField("assignee", df.given_assignee)
        )
        return restored.select("message_id", "received_at", "ticket.*")


def route_feed(tables: Tables, model: Model | None) -> TicketOutbox:
    """Save a model to a store, then route and publish the entire ticket stream from that store."""
    store = create_serving_store(tables.spark, model)
    outbox = TicketOutbox(tables.spark, new_scratch_dir(tables.spark, "routed"))
    tickets = tables.stream("incoming_tickets")
    outbox.route(tickets, store, tables.stop_list(), served_now)
    return outbox


def stream_route_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the ticket stream with the stored default model and return the published rows."""
    tables = Tables(spark, data_dir)
    return flatten(route_feed(tables, fit_default_model(tables)).routed())


def stream_route_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the ticket stream with the stored one-vs-rest model and its normalized confidence."""
    tables = Tables(spark, data_dir)
    outbox = route_feed(tables, OneVsRest().fit(tables.training_rows()))
    return flatten(outbox.routed()).select(*ROUTING_RESULT_COLUMNS)


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the ticket stream, switching models as each release takes effect."""
    tables = Tables(spark, data_dir)
    outbox = TicketOutbox(spark, new_scratch_dir(spark, "routed"))
    store = ModelStore(spark, new_scratch_dir(spark, "models"))
    publish_releases(store, fit_releases(tables))
    outbox.route(tables.stream("incoming_tickets"), store, tables.stop_list())
    routed = flatten(outbox.routed(), "model_version")
    return routed.select("message_id", "id", "model_version", "assignee", "probability")


def stream_no_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tickets received before the first usable release as unrouted, so none are lost."""
    tables = Tables(spark, data_dir)
    outbox = TicketOutbox(spark, new_scratch_dir(spark, "routed"))
    tickets = tables.stream("incoming_tickets")
    first_release = get_first_usable_release(tables)
    if first_release:
        tickets = tickets.filter(
            col("received_at") < timestamp_micros(lit(first_release.released_at))
        )
    outbox.route(
        tickets, ModelStore(spark, new_scratch_dir(spark, "models")), StopList()
    )
    return flatten(outbox.unrouted())
