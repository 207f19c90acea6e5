"""Streaming metrics for routed tickets, stored in tables that are updated when late data arrives.

Each ``update_`` function takes streams, merges the rows that have arrived since its last run into
the table in ``folder``, and returns the full table.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    try_divide,
    unix_micros,
    when,
)

from deskroute.functions.times import DAY, utc_hour, utc_month
from deskroute.operators.history import is_closing
from deskroute.operators.ordering import with_next_event
from deskroute.operators.routing import LOW_CONFIDENCE_THRESHOLD, is_row_wise, route
from deskroute.plans.routing import fit_default_model
from deskroute.runtime.sizing import collect_distinct_values
from deskroute.runtime.workspace import new_scratch_dir
from deskroute.sources.tables import Tables
from deskroute.sources.versioned_table import VersionedTable
from deskroute.streaming.journal import Journal, date_in_filter
from deskroute.streaming.routing import route_feed

# Maximum delay after a message for a closing event to count as ground truth for its routing.
ACCURACY_WINDOW_DAYS = 14

_SESSION_KEYS = ["reporter", "assignee"]


def update_assignee_load(routed: DataFrame, folder: str) -> DataFrame:
    """Update message and low-confidence prediction counts per assignee and creation hour."""
    table = VersionedTable(routed.sparkSession, f"{folder}/table", "month")
    projected = routed.select(
        "message_id", "received_at", "created_at", "assignee", "probability"
    )
    journal = Journal.catch_up(
        projected, f"{folder}/journal", table.next_increment, "received_at"
    )
    new_rows = journal.first_deliveries().select(
        utc_month("created_at").alias("month"),
        utc_hour("created_at").alias("hour_start"),
        "assignee",
        lit(1).alias("messages"),
        (col("probability") < LOW_CONFIDENCE_THRESHOLD).cast("int").alias("unsure"),
        col("probability").alias("confidence"),
    )
    totals = [F.sum(name).alias(name) for name in ("messages", "unsure", "confidence")]
    months = collect_distinct_values(journal.new, utc_month("created_at"))
    if months or not table.version:
        combined = table.read(months, new_rows.schema).unionByName(new_rows)
        merged = combined.groupBy("month", "hour_start", "assignee").agg(*totals)
        table.replace(merged, months, journal.increment)
    mean_probability = (col("confidence") / col("messages")).alias("mean_probability")
    return table.read().select(
        "hour_start", "assignee", "messages", "unsure", mean_probability
    )


def update_reporter_bursts(routed: DataFrame, folder: str) -> DataFrame:
    """Sessionize messages by reporter and assignee, and return bursts of two or more messages.

    Consecutive messages in a session are at most a day apart. The table stores all sessions,
    including single-message ones, partitioned by end month. New messages can only affect sessions
    that ended at most a day before them, so earlier partitions are pruned and only sessions with
    the same keys are recomputed. Messages from the same day always share a session and are
    pre-aggregated, so the window sorts one row per day regardless of a reporter's volume.
    """
    table = VersionedTable(routed.sparkSession, f"{folder}/table", "month")
    projected = routed.filter(col("reporter").isNotNull()).select(
        "message_id", "received_at", *_SESSION_KEYS, "probability"
    )
    journal = Journal.catch_up(
        projected, f"{folder}/journal", table.next_increment, "received_at"
    )
    if journal.new_days or not table.version:
        spans = journal.first_deliveries().select(
            *_SESSION_KEYS,
            "day",
            col("received_at").alias("first_at"),
            col("received_at").alias("last_at"),
            lit(1).alias("messages"),
            col("probability").alias("min_probability"),
        )
        spans = _aggregate_spans(spans, "day")
        earliest_month = (
            min(journal.new_days, default=date.max) - timedelta(days=1)
        ).replace(day=1)
        months = [
            month for month in table.partitions if month >= earliest_month.isoformat()
        ]
        affected_keys = journal.new.select(
            *_SESSION_KEYS, lit(True).alias("touched")
        ).distinct()
        existing = table.read(months, spans.schema).join(
            affected_keys, _SESSION_KEYS, "left"
        )
        recomputed = _sessionize_spans(
            existing.filter("touched").select(*spans.columns).unionByName(spans)
        )
        sessions = (
            existing.filter(isnull("touched"))
            .select(*spans.columns)
            .unionByName(recomputed)
        )
        table.replace(
            sessions.withColumn("month", utc_month("last_at")),
            months,
            journal.increment,
        )
    return table.read().filter(col("messages") >= 2).drop("month")


def _aggregate_spans(spans: DataFrame, group_col: str) -> DataFrame:
    return (
        spans.groupBy(*_SESSION_KEYS, group_col)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("messages").alias("messages"),
            F.min("min_probability").alias("min_probability"),
        )
        .drop(group_col)
    )


def _sessionize_spans(spans: DataFrame) -> DataFrame:
    """Merge spans that overlap or are at most a day apart, per reporter and assignee."""
    window = Window.partitionBy(*_SESSION_KEYS).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("first_at") - unix_micros(max_previous_end)
    flagged = spans.withColumn("after_pause", gap_micros > DAY)
    return _aggregate_spans(
        flagged.withColumn("burst", count_if("after_pause").over(window)), "burst"
    )


def daily_accuracy(messages: DataFrame, closings: DataFrame) -> DataFrame:
    """Compute routing accuracy per ``received_day`` from deduplicated messages.

    A message is evaluated only if its ticket's next closing event is within the accuracy window.
    """
    grouped = messages.groupBy("id", col("received_at").alias("at"), "day", "assignee")
    message_counts = grouped.agg(count("*").alias("sent"))
    events = closings.select(
        col("ticket_id").alias("id"),
        col("updated_at").alias("at"),
        "update_id",
        "assignee",
    )
    is_in_window = (
        unix_micros("event.at") - unix_micros("at") <= ACCURACY_WINDOW_DAYS * DAY
    )
    is_correct = col("event.assignee") == col("assignee")
    return (
        with_next_event(message_counts, events, "id", "at")
        .groupBy(col("day").alias("received_day"))
        .agg(
            F.sum("sent").alias("messages"),
            F.sum(when(is_in_window, col("sent")).otherwise(0)).alias("judged"),
            F.sum(when(is_in_window & is_correct, col("sent")).otherwise(0)).alias(
                "correct"
            ),
        )
        .withColumn("accuracy", try_divide("correct", "judged"))
    )


def update_routing_accuracy(
    routed: DataFrame, updates: DataFrame, folder: str
) -> DataFrame:
    """Update daily accuracy, checking each message against its ticket's next closing in two weeks.

    Each run recomputes only the affected days: those with new messages, and the two weeks before
    each new closing event. The result does not depend on which stream arrives first.
    """
    table = VersionedTable(routed.sparkSession, f"{folder}/table")
    predictions = routed.select("message_id", "received_at", "id", "assignee")
    closing_events = updates.filter(is_closing()).select(
        "update_id", "updated_at", "ticket_id", "assignee"
    )
    increment = table.next_increment
    messages = Journal.catch_up(
        predictions, f"{folder}/messages", increment, "received_at"
    )
    closings = Journal.catch_up(
        closing_events, f"{folder}/closings", increment, "updated_at"
    )
    offsets = [timedelta(days=days) for days in range(ACCURACY_WINDOW_DAYS + 1)]
    affected_days = {
        *messages.new_days,
        *(day - offset for day in closings.new_days for offset in offsets),
    }
    if affected_days or not table.version:
        closing_days = {day + offset for day in affected_days for offset in offsets}
        recomputed = daily_accuracy(
            messages.as_first_delivered(affected_days), closings.on_days(closing_days)
        )
        unaffected = table.read(default_schema=recomputed.schema).filter(
            ~date_in_filter("received_day", affected_days)
        )
        table.replace(
            unaffected.unionByName(recomputed).hint("rebalance"), increment=increment
        )
    return table.read()


def _routed_stream(tables: Tables) -> DataFrame:
    """Route the ticket stream inline, or through an outbox if routing requires a join."""
    model = fit_default_model(tables)
    stop_list = tables.stop_list()
    if is_row_wise(model, stop_list):
        return route(tables.stream("incoming_tickets"), model, stop_list)
    return route_feed(tables, model).follow_routed()


def stream_assignee_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the ticket stream and maintain hourly counts per assignee."""
    return update_assignee_load(
        _routed_stream(Tables(spark, data_dir)), new_scratch_dir(spark, "load")
    )


def stream_reporter_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the ticket stream and detect bursts of tickets from one reporter to one assignee."""
    routed = _routed_stream(Tables(spark, data_dir))
    return update_reporter_bursts(routed, new_scratch_dir(spark, "bursts"))


def stream_routing_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the ticket stream and measure accuracy against subsequent closing events."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_dir(spark, "accuracy")
    return update_routing_accuracy(
        _routed_stream(tables), tables.stream("ticket_updates"), folder
    )
