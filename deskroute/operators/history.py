"""Ticket state and outcomes derived from the message, update and routing feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from deskroute.operators.ordering import latest_per_key

# The ticket columns included in an update.
HANDLING_COLUMNS = ("assignee", "assignee_name", "status", "closed_at", "resolution")


def get_latest_messages(
    messages: DataFrame, *columns: str, **extra_aggs: Column
) -> DataFrame:
    """Return the given columns of the most recently received message per non-null ticket ``id``."""
    order_cols = ["received_at", "message_id"]
    with_id_df = messages.filter(col("id").isNotNull()).select(
        "id", *order_cols, *columns
    )
    return latest_per_key(with_id_df, "id", order_cols, **extra_aggs)


def is_closing() -> Column:
    """Return a predicate for updates that close a ticket and have an assignee."""
    return col("closed_at").isNotNull() & col("assignee").isNotNull()


def get_closed_tickets(updates: DataFrame, *columns: str) -> DataFrame:
    """Return ``id``, ``assignee``, ``closed_at`` and any extra ``columns`` for closed tickets.

    Only the latest update per ticket is considered, so reopened tickets are excluded.
    """
    order_cols = ["updated_at", "update_id"]
    output_cols = dict.fromkeys(["assignee", "closed_at", *columns])
    projected_df = updates.select(
        col("ticket_id").alias("id"), *order_cols, *output_cols
    )
    return (
        latest_per_key(projected_df, "id", order_cols)
        .filter(is_closing())
        .select("id", *output_cols)
    )


def is_valid_routing() -> Column:
    return col("predicted_assignee").isNotNull() & col("probability").between(0, 1)


def get_routing_decisions(past_routings: DataFrame) -> DataFrame:
    """Return past routings without ticket text, exposing the assignee as ``predicted_assignee``."""
    prediction = col("ticket.assignee").alias("predicted_assignee")
    return past_routings.select(
        "message_id", "sent_at", "ticket_id", prediction, "probability"
    )


def outcomes(
    past_routings: DataFrame, labeled_df: DataFrame, *labeled_cols: str
) -> DataFrame:
    """Join each labelled ticket's latest routing to its true ``assignee`` and flag correct ones.

    Tickets whose latest routing is invalid are excluded, with no fallback to an earlier routing.
    """
    routings_df = get_routing_decisions(past_routings).filter(
        col("ticket_id").isNotNull()
    )
    latest_df = latest_per_key(routings_df, "ticket_id", ["sent_at", "message_id"])
    ground_truth_df = labeled_df.filter(col("assignee").isNotNull()).select(
        col("id").alias("ticket_id"), "assignee", *labeled_cols
    )
    return (
        latest_df.filter(is_valid_routing())
        .join(ground_truth_df, "ticket_id")
        .withColumn("correct", col("assignee") == col("predicted_assignee"))
        .select(
            *(
                "ticket_id",
                "sent_at",
                "assignee",
                "predicted_assignee",
                "probability",
                "correct",
            ),
            *labeled_cols,
        )
    )
