"""Reports that monitor the default model's predictions before ground truth is available."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    struct,
)

from deskroute.functions.arrays import constant_array
from deskroute.functions.times import utc_week
from deskroute.operators.cleaning import with_clean_tokens
from deskroute.operators.ordering import exact_quantiles, deduplicate_messages
from deskroute.operators.routing import predict, route
from deskroute.plans.routing import fit_default_model
from deskroute.runtime.workspace import materialize
from deskroute.sources.tables import Tables


def assignee_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overrides of the sender's assignee and the stale display names they leave."""
    tables = Tables(spark, data_dir)
    prefilled_df = tables.incoming().filter(col("assignee") != "")
    prefilled_df = prefilled_df.withColumnRenamed("assignee", "given_assignee")
    messages_df = deduplicate_messages(
        route(prefilled_df, fit_default_model(tables), tables.stop_list()),
        "given_assignee",
        col("assignee").alias("routed_assignee"),
        (col("assignee") != col("given_assignee")).alias("overridden"),
        col("assignee_name").isNotNull().alias("named"),
        "probability",
    )
    return messages_df.groupBy("given_assignee", "routed_assignee", "overridden").agg(
        count("*").alias("messages"),
        avg("probability").alias("mean_probability"),
        count_if(col("overridden") & col("named")).alias("stale_names"),
    )


def edit_reroutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predicted assignees of the first and latest messages of edited tickets.

    Messages are routed independently, so an edit can reassign a ticket that a team has already
    started working on. Only tickets whose description changed are scored.
    """
    tables = Tables(spark, data_dir)
    model = fit_default_model(tables)
    stop_list = tables.stop_list()
    sort_key = struct("received_at", "message_id")
    edited_df = (
        tables.read("incoming_tickets")
        .filter(col("id").isNotNull() & lit(model is not None))
        .groupBy("id")
        .agg(
            min_by("description", sort_key).alias("first"),
            max_by("description", sort_key).alias("latest"),
        )
        .filter(~col("first").eqNullSafe(col("latest")))
    )
    for column in ("first", "latest"):
        cleaned_df = with_clean_tokens(
            edited_df.withColumnRenamed(column, "description"), stop_list
        )
        edited_df = predict(cleaned_df, model, column).select("first", "latest")
    return edited_df.groupBy(
        col("first.assignee").alias("first_assignee"),
        col("latest.assignee").alias("latest_assignee"),
        (col("first.assignee") != col("latest.assignee")).alias("moved"),
    ).agg(
        count("*").alias("tickets"),
        avg("first.probability").alias("mean_first_probability"),
        avg("latest.probability").alias("mean_latest_probability"),
    )


def routing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each assignee's weekly share of routed messages with its training set share."""
    tables = Tables(spark, data_dir)
    model = fit_default_model(tables)
    class_sizes = model.class_sizes if model else {}
    corpus_size = sum(class_sizes.values())
    training_shares = constant_array(
        [
            {"assignee": name, "training_share": size / corpus_size}
            for name, size in class_sizes.items()
        ],
        "struct<assignee: string, training_share: double>",
    )
    routed_df = route(tables.incoming(), model, tables.stop_list())
    week = utc_week("received_at").alias("week_start")
    weekly_df = materialize(
        deduplicate_messages(routed_df, week, "assignee", "probability")
        .groupBy("week_start", "assignee")
        .agg(
            count("*").alias("messages"), avg("probability").alias("mean_probability")
        ),
        "weekly-load",
    )
    routed_share = col("messages") / F.sum("messages").over(
        Window.partitionBy("week_start")
    )
    return (
        weekly_df.select("week_start")
        .distinct()
        .select("week_start", inline(training_shares))
        .join(weekly_df, ["week_start", "assignee"], "left")
        .fillna(0, "messages")
        .select(
            *("week_start", "assignee", "messages"),
            routed_share.alias("routed_share"),
            "training_share",
            (routed_share / col("training_share")).alias("share_ratio"),
            "mean_probability",
        )
    )


def reporter_routing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize predicted assignees, confidence and empty cleaned descriptions per reporter."""
    tables = Tables(spark, data_dir)
    model = fit_default_model(tables)
    incoming_df = tables.incoming().filter(
        col("reporter").isNotNull() & lit(model is not None)
    )
    scored_df = predict(with_clean_tokens(incoming_df, tables.stop_list()), model)
    is_empty = (col("tokens")[0] == "").alias("wordless")
    messages_df = materialize(
        deduplicate_messages(scored_df, "reporter", "id", is_empty, "choice.*"),
        "routed-messages",
    )
    top_assignee = min_by("assignee", struct(-col("sent"), "assignee"))
    routing_stats_df = (
        messages_df.groupBy("reporter", "assignee")
        .agg(count("*").alias("sent"), count_if("wordless").alias("wordless"))
        .groupBy("reporter")
        .agg(
            F.sum("wordless").alias("wordless"),
            count("*").alias("assignees"),
            top_assignee.alias("main_assignee"),
        )
    )
    ticket_counts_df = messages_df.groupBy("reporter").agg(
        count_distinct("id").alias("tickets")
    )
    quantiles = {"median_probability": Fraction(1, 2)}
    return (
        exact_quantiles(messages_df, ["reporter"], "probability", quantiles)
        .withColumnRenamed("rows", "messages")
        .join(ticket_counts_df, "reporter")
        .join(routing_stats_df, "reporter")
        .select(
            "reporter", "messages", "tickets", *routing_stats_df.columns[1:], *quantiles
        )
    )
