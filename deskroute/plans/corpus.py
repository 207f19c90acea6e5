"""Validate the labelled table, upsert closed tickets into it and retrain on them."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    explode,
    lit,
    lower,
    row_number,
    struct,
    trim,
    when,
)

from deskroute.models.naive_bayes import NaiveBayes
from deskroute.operators.cleaning import with_clean_tokens
from deskroute.operators.features import training_rows
from deskroute.operators.history import HANDLING_COLUMNS, get_latest_messages
from deskroute.operators.ordering import exclude_keys
from deskroute.operators.routing import nest_ticket_columns, predict
from deskroute.plans.routing import fit_default_model
from deskroute.runtime.files import CommitLog
from deskroute.runtime.sizing import broadcast_if_small
from deskroute.runtime.workspace import materialize, new_scratch_dir
from deskroute.schemas import INCOMING_TICKET_SCHEMA, TICKET_SCHEMA
from deskroute.sources.id_ranges import RANGE_COLUMN, merge_by_id
from deskroute.sources.model_store import ModelStore
from deskroute.sources.tables import Tables
from deskroute.sources.versioned_table import VersionedTable, replace_table

logger = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """``passed`` indicates whether a build can run; ``findings`` lists the data quality issues."""

    passed: bool
    findings: DataFrame


def find_quality_issues(labeled: DataFrame) -> DataFrame:
    """Return one row per labelled ticket and issue: a missing value or a spurious class label.

    Spellings that differ only in case and leading or trailing spaces are treated as one assignee,
    and all but the most frequent are reported as variants.
    """
    assignee = col("assignee")
    normalized_assignee = lower(trim(assignee))
    frequency_window = Window.partitionBy(normalized_assignee).orderBy(
        desc("count"), assignee
    )
    variants = (
        labeled.filter(trim(assignee) != "")
        .groupBy(assignee)
        .count()
        .select(assignee, (row_number().over(frequency_window) > 1).alias("is_variant"))
        .filter("is_variant")
    )
    checks = {
        "null_assignee": assignee.isNull(),
        "null_description": col("description").isNull(),
        "blank_assignee": trim(assignee) == "",
        "variant_assignee": col("is_variant"),
    }
    findings = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return labeled.join(broadcast_if_small(variants), "assignee", "left").select(
        "id",
        explode(findings).alias("finding"),
        assignee,
        assignee.isNotNull().alias("used"),
    )


def validate(labeled: DataFrame, output_dir: str) -> ValidationResult:
    """Validate a labelled table and split it into ``usable`` and ``quarantine`` in ``output_dir``.

    Missing columns or wrong types raise an error. The result is also recorded under ``checks``.
    """
    usable_rows = training_rows(labeled).select("description", "assignee")
    usable_count = replace_table(usable_rows, f"{output_dir}/usable").count()
    replace_table(labeled.filter(col("assignee").isNull()), f"{output_dir}/quarantine")
    check_log = CommitLog(labeled.sparkSession, f"{output_dir}/checks")
    check_log.commit(
        check_log.latest_number() + 1,
        {"passed": usable_count > 0, "usable_rows": usable_count},
    )
    if not usable_count:
        logger.error("corpus check failed: no labelled row has an assignee")
    return ValidationResult(usable_count > 0, find_quality_issues(labeled))


def validate_training_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the labelled table before a build and return its data quality issues."""
    return validate(
        Tables(spark, data_dir).labeled(), new_scratch_dir(spark, "validation")
    ).findings


def _ticket_versions(tickets: DataFrame, labeled: bool) -> DataFrame:
    """Return ``id`` and a ``filed`` struct ordered so that ``max`` selects the base version."""
    sort_keys = {"labeled": lit(labeled)}
    for name in ("received_at", "message_id"):
        sort_keys[name] = (
            lit(None).cast(INCOMING_TICKET_SCHEMA[name].dataType)
            if labeled
            else col(name)
        )
    sort_fields = [value.alias(name) for name, value in sort_keys.items()]
    ticket_cols = [name for name in TICKET_SCHEMA.names[1:] if name in tickets.columns]
    return tickets.select("id", struct(*sort_fields, *ticket_cols).alias("filed"))


def _aggregate_ticket_history(
    incoming: DataFrame, updates: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return the ``filed`` ticket and latest ``update`` per ``id``, each null if absent.

    Both use ``max``, so a single aggregation scans each input once, and reprocessing feed rows
    already in ``existing`` is idempotent.
    """
    update = struct("updated_at", "update_id", *HANDLING_COLUMNS).alias("update")
    events = _ticket_versions(
        incoming.filter(col("id").isNotNull()), labeled=False
    ).unionByName(
        updates.select(col("ticket_id").alias("id"), update), allowMissingColumns=True
    )
    by_ticket = events.unionByName(existing, allowMissingColumns=True).groupBy("id")
    return by_ticket.agg(F.max("filed").alias("filed"), F.max("update").alias("update"))


def _is_closed() -> Column:
    return col("update.closed_at").isNotNull() & col("update.assignee").isNotNull()


def _apply_closures(histories: DataFrame) -> DataFrame:
    """Return labelled tickets and closed tickets, with closures applied and a ``merge_action``."""
    is_labeled = col("filed.labeled")
    filed_cols = histories.schema["filed"].dataType.names
    columns = {
        name: col("filed")[name] for name in TICKET_SCHEMA.names if name in filed_cols
    }
    for name in columns.keys() & HANDLING_COLUMNS:
        columns[name] = when(_is_closed(), col("update")[name]).otherwise(columns[name])
    action = (
        when(~is_labeled, "inserted").when(_is_closed(), "updated").otherwise("kept")
    )
    return histories.filter(
        is_labeled | (is_labeled.isNotNull() & _is_closed())
    ).select(
        "id",
        *(column.alias(name) for name, column in columns.items()),
        action.alias("merge_action"),
    )


def merge_closures(
    labeled: DataFrame, incoming: DataFrame, updates: DataFrame, corpus_dir: str
) -> DataFrame:
    """Upsert ``updates`` into the stored copy of the labelled table and return the full table.

    The copy is stored at ``corpus_dir/labeled`` and initialised from ``labeled``. It holds each
    filed ticket with its latest update, so order and batching do not matter: stale updates are
    ignored, and reopening a ticket reverts its closure. Later merges rewrite only the affected id
    ranges. Unmatched closures are staged in ``corpus_dir/unknown_tickets`` until their message
    arrives.
    """
    target_table = VersionedTable(
        labeled.sparkSession, f"{corpus_dir}/labeled", RANGE_COLUMN
    )
    pending_table = VersionedTable(
        labeled.sparkSession, f"{corpus_dir}/unknown_tickets"
    )
    changed_ids = updates.select(col("ticket_id").alias("id"))
    if pending_table.version:
        pending_ids = broadcast_if_small(pending_table.read().select("id"))
        changed_ids = changed_ids.union(
            incoming.select("id").join(pending_ids, "id", "left_semi")
        )
    messages = incoming.join(
        broadcast_if_small(changed_ids.distinct()), "id", "left_semi"
    )

    def merge_history(existing: DataFrame | None) -> DataFrame:
        return _aggregate_ticket_history(
            messages,
            updates,
            _ticket_versions(labeled, True) if existing is None else existing,
        )

    merge_ids = (
        changed_ids if target_table.version else changed_ids.union(labeled.select("id"))
    )
    merged = merge_by_id(target_table, merge_ids, merge_history)
    unmatched = merged.filter(col("filed.labeled").isNull() & _is_closed()).select(
        "id", "update.*"
    )
    if pending_table.version:
        unmatched = exclude_keys(pending_table.read(), merged, "id").unionByName(
            unmatched
        )
    pending_table.replace(unmatched)
    return read_merged(labeled.sparkSession, corpus_dir)


def read_merged(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labelled table that :func:`merge_closures` maintains in ``corpus_dir``."""
    return _apply_closures(VersionedTable(spark, f"{corpus_dir}/labeled").read())


def merge_closed_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled table with the closed tickets upserted."""
    tables = Tables(spark, data_dir)
    feeds = tables.read("incoming_tickets"), tables.read("ticket_updates")
    return merge_closures(
        tables.read("labeled_tickets"), *feeds, new_scratch_dir(spark, "corpus")
    )


def retrain_and_reroute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with the closed tickets included and reroute tickets that have no updates.

    The new model is saved and published, and reassigned tickets are written for publishing.
    """
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_dir(spark, "reroute")
    incoming = tables.read("incoming_tickets")
    updates = tables.read("ticket_updates")
    labeled = tables.labeled().select("id", "assignee", "description")
    old_model = fit_default_model(tables)
    messages = incoming.select("message_id", "received_at", *labeled.columns)
    new_model = NaiveBayes().fit(
        _apply_closures(
            _aggregate_ticket_history(
                messages, updates, _ticket_versions(labeled, True)
            )
        )
    )
    if new_model:
        store = ModelStore(spark, f"{output_dir}/models")
        store.publish(store.save(new_model.algorithm, new_model))

    latest_messages = get_latest_messages(
        incoming.filter(lit(new_model is not None)), *TICKET_SCHEMA.names[1:]
    )
    unhandled = exclude_keys(
        latest_messages, updates.withColumnRenamed("ticket_id", "id"), "id"
    )
    cleaned = with_clean_tokens(unhandled, tables.stop_list())
    rerouted = predict(predict(cleaned, old_model, "old"), new_model, "new").select(
        "message_id",
        *(name for name in TICKET_SCHEMA.names if name != "assignee"),
        "new.*",
        col("old.assignee").alias("old_assignee"),
        (~col("old.assignee").eqNullSafe(col("new.assignee"))).alias("moved"),
    )
    rerouted = materialize(rerouted, "rerouted")
    replace_table(
        nest_ticket_columns(rerouted.filter("moved").drop("moved")),
        f"{output_dir}/moved",
    )
    return rerouted.select("id", "old_assignee", "assignee", "probability", "moved")
