"""Reports for dispatchers: candidate assignees, routing explanations and a review queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    explode,
    posexplode_outer,
    when,
)

from deskroute.functions.arrays import constant_array
from deskroute.functions.times import utc_week
from deskroute.models.linear import ScoringModel
from deskroute.operators.cleaning import StopList, with_clean_tokens
from deskroute.operators.history import get_latest_messages
from deskroute.operators.ordering import deduplicate_messages, top_n_per_group
from deskroute.operators.routing import LOW_CONFIDENCE_THRESHOLD, route
from deskroute.plans.routing import fit_default_model
from deskroute.runtime.sizing import create_local_df, estimate_text_partitions
from deskroute.schemas import DOUBLE, INT, LONG, TEXT, make_schema
from deskroute.sources.tables import Tables

NUM_CANDIDATES = 3
NUM_EXPLANATION_WORDS = 3
REVIEWS_PER_WEEK = 5

_NEGLIGIBLE_PROBABILITY = 1e-12
_NEGLIGIBLE_CONTRIBUTION = 1e-6

_CANDIDATE_SCHEMA = make_schema(
    message_id=LONG, candidate_rank=INT, assignee=TEXT, probability=DOUBLE
)
_EXPLANATION_SCHEMA = make_schema(
    message_id=LONG,
    word_rank=INT,
    assignee=TEXT,
    runner_up=TEXT,
    word=TEXT,
    contribution=DOUBLE,
)


def top_assignee_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most likely assignees for each message, with their probabilities."""
    tables = Tables(spark, data_dir)
    model = fit_default_model(tables)
    if model is None:
        return create_local_df(spark, [], _CANDIDATE_SCHEMA)
    cleaned = with_clean_tokens(tables.incoming(), tables.stop_list())
    probability = col("candidate.probability")
    reported_probability = when(
        probability >= _NEGLIGIBLE_PROBABILITY, probability
    ).otherwise(0.0)
    return (
        deduplicate_messages(
            model.candidates(cleaned, NUM_CANDIDATES, "candidates"), "candidates"
        )
        .select(
            "message_id", posexplode_outer("candidates").alias("position", "candidate")
        )
        .select(
            "message_id",
            col("position") + 1,
            "candidate.assignee",
            reported_probability,
        )
        .toDF(*_CANDIDATE_SCHEMA.names)
    )


def word_contributions(
    messages: DataFrame, model: ScoringModel, stop_list: StopList
) -> DataFrame:
    """Compute each distinct word's contribution to a message's score margin over the runner-up.

    The model is linear, so a word's effect is its standalone score minus that of an empty ticket.
    """
    ranked = model.candidates(with_clean_tokens(messages, stop_list), 2, "best")
    word_counts = (
        ranked.withColumns(
            {"first": col("best")[0].label, "second": col("best")[1].label}
        )
        .withColumn("word", explode(array_remove("tokens", "")))
        .groupBy("message_id", "first", "second", "word")
        .agg(count("*").alias("occurrences"))
    )
    word_scores = model.scores(
        word_counts.withColumn("tokens", array("word")), "scores"
    )
    top_label = col("first")
    runner_up_label = col("second")
    scores = col("scores")
    base_scores = constant_array(model.base_scores, "double")
    margin = (scores[top_label] - base_scores[top_label]) - (
        scores[runner_up_label] - base_scores[runner_up_label]
    )
    return word_scores.select(
        "message_id",
        model.assignee_of(top_label).alias("assignee"),
        model.assignee_of(runner_up_label).alias("runner_up"),
        "word",
        (col("occurrences") * margin).alias("contribution"),
    )


def explain_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three words per message that most favour its assignee over the runner-up."""
    tables = Tables(spark, data_dir)
    model = fit_default_model(tables)
    if model is None or len(model.assignees) < 2:
        return create_local_df(spark, [], _EXPLANATION_SCHEMA)
    incoming = tables.read("incoming_tickets").select("message_id", "description")
    num_partitions = estimate_text_partitions(incoming, "description")
    # Partition by message_id only, so counting and ranking the words need no further shuffle.
    messages = incoming.dropDuplicates(["message_id"]).repartition(
        num_partitions, "message_id"
    )
    contributions = word_contributions(messages, model, tables.stop_list())
    sort_keys = [F.round("contribution", 6).desc(), "word"]
    is_significant = col("contribution") > _NEGLIGIBLE_CONTRIBUTION
    top_words = top_n_per_group(
        contributions,
        ["message_id"],
        sort_keys,
        NUM_EXPLANATION_WORDS,
        "word_rank",
        among=is_significant,
    )
    return top_words.select(*_EXPLANATION_SCHEMA.names)


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five low-confidence tickets per week and assignee, ranked lowest first."""
    tables = Tables(spark, data_dir)
    latest_messages = get_latest_messages(
        tables.read("incoming_tickets"), "description"
    )
    routed = route(latest_messages, fit_default_model(tables), tables.stop_list())
    weekly = routed.withColumn("week_start", utc_week("received_at"))
    sort_keys = [F.round("probability", 6), "received_at", "id"]
    is_low_confidence = col("probability") < LOW_CONFIDENCE_THRESHOLD
    queue = top_n_per_group(
        weekly,
        ["week_start", "assignee"],
        sort_keys,
        REVIEWS_PER_WEEK,
        "queue_rank",
        among=is_low_confidence,
    )
    return queue.select(
        "week_start", "assignee", "queue_rank", "id", "probability", "description"
    )
