"""Incremental training of the Naive Bayes model on a stream of labelled tickets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, unix_micros

from deskroute.models.corpus import EVERYTHING, TermCounts
from deskroute.models.naive_bayes import NaiveBayes
from deskroute.operators.features import (
    roll_up_counts,
    count_terms,
    training_rows,
    with_tokens,
)
from deskroute.runtime.files import CommitLog
from deskroute.runtime.sizing import collect_distinct_values
from deskroute.schemas import INT, LONG, TEXT, make_schema
from deskroute.sources.model_store import ModelStore
from deskroute.sources.versioned_table import VersionedTable
from deskroute.streaming.journal import land_stream

_TERM_COUNTS_SCHEMA = make_schema(
    assignee=TEXT, bucket=INT, term_count=LONG, doc_freq=LONG
)


def update_model(
    labeled: DataFrame,
    folder: str,
    store: ModelStore,
    learner: NaiveBayes = NaiveBayes(),
) -> TermCounts:
    """Merge new tickets into the term counts in ``folder`` and return the updated counts.

    A model is saved and published after each micro-batch that has training rows. Storing raw counts
    instead of weights lets earlier tickets be weighted by the current IDF without being read again,
    so the model is identical to one fitted on the full dataset.
    """
    spark = labeled.sparkSession
    hashing = learner.hashing
    table = VersionedTable(spark, f"{folder}/counts")
    publish_log = CommitLog(spark, f"{folder}/published")

    def load_counts_and_publish() -> TermCounts:
        stored_counts = table.read(default_schema=_TERM_COUNTS_SCHEMA)
        counts = TermCounts(stored_counts.withColumn("part", lit(0)), hashing)
        if publish_log.latest_number() < table.version:
            (model,) = learner.from_counts(counts, [EVERYTHING])
            release = store.publish(store.save(learner.algorithm, model))
            publish_log.commit(table.version, {"model_version": release.model_version})
        return counts

    # In a streaming query, current_timestamp() is the micro-batch timestamp, even on replay.
    increment = table.next_increment
    partition_cols = {
        "increment": lit(increment),
        "batch": unix_micros(current_timestamp()),
    }
    hashed = hashing.apply(with_tokens(training_rows(labeled))).select(
        "assignee", hashing.column
    )
    new_rows = land_stream(
        hashed.withColumns(partition_cols), folder, *partition_cols
    ).filter(col("increment") == increment)
    merged_batches = table.notes.get("batches", [])
    pending_batches = [
        batch
        for batch in collect_distinct_values(new_rows, "batch")
        if batch not in merged_batches
    ]

    # First recover any run that stopped after committing counts but before publishing the model.
    if not pending_batches or publish_log.latest_number() < table.version:
        counts = load_counts_and_publish()
    for batch in pending_batches:
        batch_counts = count_terms(
            new_rows.filter(col("batch") == batch), hashing, "assignee"
        )
        totals = roll_up_counts(
            table.read(default_schema=_TERM_COUNTS_SCHEMA).unionByName(batch_counts),
            "assignee",
        )
        merged_batches = (
            [] if batch == pending_batches[-1] else [*merged_batches, batch]
        )
        table.replace(
            totals,
            increment=None if merged_batches else increment,
            notes={"batches": merged_batches},
        )
        counts = load_counts_and_publish()
    return counts
