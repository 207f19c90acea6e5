"""Parse, validate, route and reply to raw broker messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from deskroute.models.base import Model
from deskroute.operators.cleaning import StopList
from deskroute.operators.messages import (
    REPLY,
    parse_ticket_messages,
    parse_replies,
    serialize_reply_payload,
)
from deskroute.operators.routing import flatten, route_by_selector
from deskroute.plans.routing import fit_default_model, create_serving_store
from deskroute.runtime.workspace import materialize, new_scratch_dir
from deskroute.schemas import LONG, TEXT, TICKET_MESSAGE_SCHEMA, make_schema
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

_REPLIES, _QUARANTINE = "replies", "quarantine"


def build_responses(
    messages: DataFrame, model: Model | None, stop_list: StopList
) -> DataFrame:
    """Build one outgoing message per new-ticket message, with its destination ``topic``.

    Routed tickets go to ``replies``. Malformed messages go to ``quarantine`` unchanged, with the
    error in ``problem``. If there is no model, valid messages go to ``unrouted``.
    """
    tickets = parse_ticket_messages(messages).withColumn(
        "sound", _is_valid().cast("int")
    )
    routed = route_by_selector(tickets, "sound", {1: model} if model else {}, stop_list)
    return _to_outgoing_messages(
        routed.withColumn("topic", lit(ROUTED if model else UNROUTED))
    )


def _is_valid() -> Column:
    return col("problem").isNull()


def _to_outgoing_messages(routed: DataFrame, *extra_cols: str) -> DataFrame:
    has_reply = _is_valid() & (col("topic") == ROUTED)
    topic = (
        when(has_reply, _REPLIES).when(_is_valid(), col("topic")).otherwise(_QUARANTINE)
    )
    return routed.select(
        "message_id",
        "received_at",
        when(has_reply, REPLY).otherwise(col("kind")).alias("kind"),
        when(has_reply, serialize_reply_payload())
        .otherwise(col("payload"))
        .alias("payload"),
        "problem",
        *extra_cols,
        topic.alias("topic"),
    )


class ReplyOutbox(Outbox):
    """Outbox for replies to new-ticket messages, and for quarantined and unrouted messages."""

    ROW = StructType(
        [*TICKET_MESSAGE_SCHEMA, *make_schema(problem=TEXT, model_version=LONG)]
    )

    def answer(
        self,
        messages: DataFrame,
        store: ModelStore,
        stop_list: StopList,
        schedule: Schedule = ModelStore.releases,
        live: Live | None = None,
    ) -> None:
        """Reply to the available messages, or keep replying to new ones if ``live`` is given.

        New releases are picked up automatically. Messages other than new tickets are skipped.
        """
        self.publish(messages, ScheduledRouter(store, stop_list, schedule), live)

    def replies(self) -> DataFrame:
        """Return the replies, whose JSON payload holds the routed ticket and its probability."""
        return self.read(_REPLIES, *TICKET_MESSAGE_SCHEMA.names, "model_version")

    def quarantine(self) -> DataFrame:
        """Return the malformed messages with their payload and validation error."""
        return self.read(_QUARANTINE, "message_id", "received_at", "payload", "problem")

    def unrouted(self) -> DataFrame:
        """Return the valid messages that had no serving model, unchanged."""
        return self.read(UNROUTED, *TICKET_MESSAGE_SCHEMA.names)

    def outcomes(self) -> DataFrame:
        """Return each ticket message's outcome: ``answered``, ``no_model`` or ``quarantined``."""
        rows_by_outcome = {
            "answered": flatten(parse_replies(self.replies()), "model_version"),
            "no_model": parse_ticket_messages(self.unrouted()).select(
                "message_id", "id"
            ),
            "quarantined": self.quarantine(),
        }
        combined, *remaining = (
            rows.withColumn("outcome", lit(name))
            for name, rows in rows_by_outcome.items()
        )
        for rows in remaining:
            combined = combined.unionByName(rows, allowMissingColumns=True)
        prediction_cols = ("model_version", "assignee", "probability")
        return combined.select(
            "message_id", "id", "outcome", "problem", *prediction_cols
        )

    def _respond(self, inputs: DataFrame, route: Route) -> DataFrame:
        tickets = parse_ticket_messages(inputs)
        if not tickets.isStreaming:
            # Batch routing filters by release. Without materializing, Spark would inline the
            # parsing expressions into each filter thousands of times.
            tickets = materialize(tickets, "parsed")
        routed = route(tickets, when(_is_valid(), col("received_at")))
        return _to_outgoing_messages(routed, "model_version")

    def _inputs_of(self, rows: DataFrame) -> DataFrame:
        return rows.select(*TICKET_MESSAGE_SCHEMA.names)


def stream_route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the message stream with the default model and return the published replies."""
    tables = Tables(spark, data_dir)
    outbox = ReplyOutbox(spark, new_scratch_dir(spark, "replies"))
    store = create_serving_store(spark, fit_default_model(tables))
    outbox.answer(
        tables.stream("ticket_messages"), store, tables.stop_list(), served_now
    )
    return flatten(parse_replies(outbox.replies()), "kind")
