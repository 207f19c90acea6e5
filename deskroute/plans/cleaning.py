"""Cleaned ticket text, and reports for maintaining the cleaning rules and the stop word list."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    size,
    struct,
)

from deskroute.functions.text import or_empty, word_count
from deskroute.functions.times import utc_month
from deskroute.operators.cleaning import (
    RULE_NAMES,
    StopList,
    summarize,
    with_clean_words,
    with_rule_outputs,
)
from deskroute.operators.features import training_rows
from deskroute.operators.ordering import deduplicate_messages
from deskroute.runtime.sizing import repartition_if_small
from deskroute.sources.tables import Tables

# A stop word candidate must occur in at least 1/N of the tickets.
CANDIDATE_FREQUENCY_DIVISOR = 100

# Minimum share of the monthly word count for a word to be reported. At this sketch size the error
# is at most 0.035% of that count, so all words above 0.5% are found and none below 0.4% is reported.
FREQUENT_WORD_MIN_SHARE = 0.0045
_MAX_TRACKED_WORDS = 10_000


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, null-free scoring input for every incoming row."""
    tables = Tables(spark, data_dir)
    summaries = summarize(tables.incoming(), tables.stop_list())
    return summaries.select("message_id", "description", "assignee")


def cleaning_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaning rule's output per labelled description, to trace dropped words."""
    tables = Tables(spark, data_dir)
    texts = repartition_if_small(tables.labeled()).select(
        "id", or_empty("description").alias("description")
    )
    return with_rule_outputs(texts, tables.stop_list())


def cleaning_rule_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many labelled descriptions each rule changes and how much text remains."""

    def sum_or_zero(column: Column) -> Column:
        return coalesce(F.sum(column), lit(0))

    rule_metrics = [
        struct(
            lit(rule_number).alias("rule_number"),
            lit(output_col).alias("rule_name"),
            count_if(col(output_col) != col(input_col)).alias("rows_changed"),
            sum_or_zero(length(output_col)).alias("chars_left"),
            sum_or_zero(word_count(col(output_col))).alias("words_left"),
            count_if(col(output_col) == "").alias("rows_empty"),
        )
        for rule_number, (input_col, output_col) in enumerate(
            pairwise(["description", *RULE_NAMES]), start=1
        )
    ]
    summary = cleaning_trace(spark, data_dir).agg(array(*rule_metrics).alias("effects"))
    return summary.select(inline("effects"))


def stop_word_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count list entries, removed occurrences and affected distinct messages per stop word."""
    tables = Tables(spark, data_dir)
    entry_counts = (
        tables.read("stop_words").groupBy("word").agg(count("*").alias("entries"))
    )
    messages = deduplicate_messages(tables.read("incoming_tickets"), "description")
    # Append each message's distinct words to compute term and document frequency in one pass.
    exploded_words = with_clean_words(messages, StopList()).select(
        size("words").alias("length"),
        posexplode(concat("words", array_distinct("words"))).alias("position", "word"),
    )
    is_occurrence = col("position") < col("length")
    # Aggregate before the join so that each task shuffles only one row for a frequent word.
    usage = exploded_words.groupBy("word").agg(
        count_if(is_occurrence).alias("removals"),
        count_if(~is_occurrence).alias("messages"),
    )
    return entry_counts.join(usage, "word", "left").fillna(0, ["removals", "messages"])


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words in the cleaned text and measure how well each predicts the assignee.

    ``distance`` is the total variation distance between the assignee distribution of tickets with
    the word and that of all tickets. A word near 0 could be added to the stop word list.
    """
    tables = Tables(spark, data_dir)
    labels = training_rows(tables.labeled()).select("assignee")
    corpus_size = labels.count()
    class_priors = labels.groupBy("assignee").agg(
        (count("*") / corpus_size).alias("usual_share")
    )
    word_assignee_counts = (
        with_clean_words(tables.training_rows(), tables.stop_list())
        .select("assignee", explode(array_distinct("words")).alias("word"))
        .groupBy("word", "assignee")
        .agg(count("*").alias("uses"))
        .withColumn("tickets", F.sum("uses").over(Window.partitionBy("word")))
        .filter(col("tickets") * CANDIDATE_FREQUENCY_DIVISOR >= corpus_size)
    )
    # Positive and negative differences cancel out, so summing the positive ones gives the distance
    # without needing rows for assignees whose tickets never contain the word.
    positive_diff = greatest(
        col("uses") / col("tickets") - col("usual_share"), lit(0.0)
    )
    ticket_share = col("tickets") / corpus_size
    return (
        word_assignee_counts.join(class_priors, "assignee")
        .groupBy("word", "tickets", ticket_share.alias("ticket_share"))
        .agg(F.sum(positive_diff).alias("distance"))
    )


def explode_words_by_month(tables: Tables) -> DataFrame:
    """Explode deduplicated messages into a ``month_start`` and cleaned ``word`` per occurrence.

    A message with no words yields one row with a null word, so its month is preserved.
    """
    month = utc_month("received_at").alias("month_start")
    messages = deduplicate_messages(
        tables.read("incoming_tickets"), month, "description"
    )
    cleaned = with_clean_words(messages, tables.stop_list())
    return cleaned.select("month_start", explode_outer("words").alias("word"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's top words with a fixed-size sketch instead of counting every word."""
    top_k = expr(
        f"approx_top_k(word, {int(2 / FREQUENT_WORD_MIN_SHARE)}, {_MAX_TRACKED_WORDS})"
    )
    return (
        explode_words_by_month(Tables(spark, data_dir))
        .dropna(subset="word")
        .groupBy("month_start")
        .agg(top_k.alias("top"), count("*").alias("month_words"))
        .select(
            "month_start", inline("top").alias("word", "occurrences"), "month_words"
        )
        .filter(col("occurrences") >= FREQUENT_WORD_MIN_SHARE * col("month_words"))
    )
