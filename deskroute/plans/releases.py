"""Scheduled releases of the default model, each trained on tickets created before a cutoff."""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode_outer,
    inline,
    lit,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from deskroute.functions.arrays import constant_array
from deskroute.functions.times import count_boundaries_reached, value_as_of
from deskroute.models.base import Model
from deskroute.models.corpus import Corpus, Split
from deskroute.models.naive_bayes import NaiveBayes
from deskroute.operators.cleaning import with_clean_tokens
from deskroute.operators.features import training_rows
from deskroute.operators.history import get_closed_tickets
from deskroute.operators.ordering import deduplicate_messages
from deskroute.operators.routing import predict, route, route_by_selector
from deskroute.plans.cleaning import explode_words_by_month
from deskroute.runtime.sizing import collect_rows, create_local_df
from deskroute.schemas import DOUBLE, LONG, TEXT, make_schema
from deskroute.sources.model_store import ModelStore, Release
from deskroute.sources.tables import Tables

_RELEASE_DIFF_SCHEMA = make_schema(
    old_assignee=TEXT,
    new_assignee=TEXT,
    old_version=LONG,
    new_version=LONG,
    messages=LONG,
    mean_old_probability=DOUBLE,
    mean_new_probability=DOUBLE,
)


class PlannedRelease(NamedTuple):
    """A row of the release table, with timestamps in microseconds. Sorts in serving order."""

    released_at: int
    model_version: int
    corpus_until: int


def read_planned_releases(tables: Tables) -> list[PlannedRelease]:
    micros_cols = {name: unix_micros(name) for name in ("released_at", "corpus_until")}
    rows = collect_rows(
        tables.read("model_releases").withColumns(micros_cols), "releases"
    )
    return sorted(PlannedRelease(**row) for row in rows)


def get_usable_releases(tables: Tables) -> list[PlannedRelease]:
    """Return the releases with at least one training row before their cutoff."""
    (earliest,) = (
        training_rows(tables.labeled()).agg(unix_micros(F.min("created_at"))).first()
    )
    return [
        r
        for r in read_planned_releases(tables)
        if earliest is not None and earliest < r.corpus_until
    ]


def get_first_usable_release(tables: Tables) -> PlannedRelease | None:
    """Return the earliest usable release, breaking ties by highest model version."""
    usable = get_usable_releases(tables)
    return min(usable, key=lambda r: (r.released_at, -r.model_version), default=None)


def _training_cutoffs(releases: Sequence[PlannedRelease]) -> list[int]:
    return sorted({release.corpus_until for release in releases})


def fit_releases(
    tables: Tables, releases: Sequence[PlannedRelease] | None = None
) -> dict[PlannedRelease, Model]:
    """Fit a model for each release with training rows. Defaults to all releases, in serving order.

    The cutoffs divide the corpus into periods. Terms are counted per period in a single pass, and
    each release's model is built from the summed counts of the periods before its cutoff.
    """
    releases = read_planned_releases(tables) if releases is None else releases
    cutoffs = _training_cutoffs(releases)
    before_last_cutoff = col("created_at") < timestamp_micros(
        lit(max(cutoffs, default=0))
    )
    period = count_boundaries_reached("created_at", cutoffs)
    splits = {
        release: Split(frozenset(range(bisect_left(cutoffs, release.corpus_until) + 1)))
        for release in releases
    }
    corpus = Corpus.hashed(tables.tokenized().filter(before_last_cutoff), part=period)
    return NaiveBayes().fit_each(corpus, splits)


def publish_releases(store: ModelStore, models: Mapping[PlannedRelease, Model]) -> None:
    """Save each distinct model before updating the release schedule."""
    saved = {
        model: store.save(model.algorithm, model)
        for model in dict.fromkeys(models.values())
    }
    store.reschedule(
        Release(
            release.released_at,
            release.model_version,
            release.model_version,
            saved[model],
        )
        for release, model in models.items()
    )


def route_early_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route tickets received before the first usable release, using that release's model."""
    tables = Tables(spark, data_dir)
    release = get_first_usable_release(tables)
    model = fit_releases(tables, [release])[release] if release else None
    released_at = timestamp_micros(lit(release.released_at if release else 0))
    early_tickets = tables.incoming().filter(col("received_at") < released_at)
    version = (
        lit(release.model_version if release else None)
        .cast("long")
        .alias("model_version")
    )
    routed = route(early_tickets, model, tables.stop_list())
    return routed.select("message_id", "id", version, "assignee", "probability")


def model_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score messages with the last two usable releases and count them by old and new assignee."""
    tables = Tables(spark, data_dir)
    last_two = get_usable_releases(tables)[-2:]
    if len(last_two) < 2:
        return create_local_df(spark, [], _RELEASE_DIFF_SCHEMA)
    old_model, new_model = fit_releases(tables, last_two).values()
    old_version, new_version = (release.model_version for release in last_two)
    cleaned = with_clean_tokens(tables.incoming(), tables.stop_list())
    prediction_cols = [
        col(f"{prefix}.{field}").alias(f"{prefix}_{field}")
        for prefix in ("old", "new")
        for field in ("assignee", "probability")
    ]
    return (
        deduplicate_messages(
            predict(predict(cleaned, old_model, "old"), new_model, "new"),
            *prediction_cols,
        )
        .groupBy("old_assignee", "new_assignee")
        .agg(
            lit(old_version).cast("long").alias("old_version"),
            lit(new_version).cast("long").alias("new_version"),
            count("*").alias("messages"),
            avg("old_probability").alias("mean_old_probability"),
            avg("new_probability").alias("mean_new_probability"),
        )
    )


def release_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each release's accuracy on the messages it served, against the assignee at closure."""
    tables = Tables(spark, data_dir)
    models = fit_releases(tables)
    active_version = value_as_of(
        "received_at", [(r.released_at, r.model_version) for r in models]
    )
    tickets = tables.incoming().drop("assignee")
    served = tickets.withColumn("model_version", active_version).dropna(
        subset="model_version"
    )
    models_by_version = {
        release.model_version: model for release, model in models.items()
    }
    routed = route_by_selector(
        served, "model_version", models_by_version, tables.stop_list()
    )
    # Pre-aggregate per ticket so that frequently edited tickets do not skew the join to closures.
    predictions = (
        deduplicate_messages(routed, "id", "model_version", "assignee", "probability")
        .groupBy("id", "model_version", "assignee")
        .agg(count("*").alias("sent"), F.sum("probability").alias("confidence"))
    )
    closures = get_closed_tickets(tables.read("ticket_updates")).selectExpr(
        "id", "assignee AS closer"
    )
    message_count = col("sent")
    actual_assignee = col("closer")
    metrics = (
        predictions.join(closures, "id", "left")
        .groupBy("model_version")
        .agg(
            F.sum(message_count).alias("messages"),
            (F.sum("confidence") / F.sum(message_count)).alias("mean_probability"),
            F.sum(when(actual_assignee.isNotNull(), message_count)).alias("judged"),
            F.sum(when(actual_assignee == col("assignee"), message_count)).alias(
                "correct"
            ),
        )
    )
    return (
        tables.read("model_releases")
        .select("model_version")
        .join(metrics, "model_version", "left")
        .fillna(0, ["messages", "judged", "correct"])
        .withColumn("accuracy", try_divide("correct", "judged"))
    )


def unseen_word_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-vocabulary rate of incoming words per release and month.

    A word is in a release's vocabulary if and only if it first occurred before the cutoff, so one
    table of first occurrences covers the vocabularies of all releases.
    """
    tables = Tables(spark, data_dir)
    releases = read_planned_releases(tables)
    cutoffs = _training_cutoffs(releases)
    first_seen = (
        tables.tokenized()
        .select("created_at", explode_outer("tokens").alias("word"))
        .groupBy("word")
        .agg(F.min("created_at").alias("first_seen"))
        .select(
            "word",
            count_boundaries_reached("first_seen", cutoffs).alias("first_period"),
        )
    )
    counts_by_period = (
        explode_words_by_month(tables)
        .groupBy("month_start", "word")
        .agg(count("word").alias("uses"))
        .join(first_seen, "word", "left")
        .fillna(len(cutoffs), "first_period")
        .groupBy("month_start", "first_period")
        .agg(F.sum("uses").alias("uses"), count("word").alias("different"))
    )
    release_periods = constant_array(
        [
            {
                "model_version": r.model_version,
                "last_period": bisect_left(cutoffs, r.corpus_until),
            }
            for r in releases
        ],
        "struct<model_version: bigint, last_period: int>",
    )
    is_unseen = (col("first_period") > col("last_period")).cast("long")
    return (
        counts_by_period.select("*", inline(release_periods))
        .groupBy("model_version", "month_start")
        .agg(
            F.sum("uses").alias("words"),
            F.sum(is_unseen * col("uses")).alias("unseen_words"),
            F.sum(is_unseen * col("different")).alias("distinct_unseen"),
        )
        .withColumn("unseen_rate", try_divide("unseen_words", "words"))
    )
