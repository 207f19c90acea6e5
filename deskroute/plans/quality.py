"""Quality metrics for past routing decisions, evaluated against each ticket's actual assignee."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    try_divide,
    unix_micros,
    when,
)

from deskroute.functions.times import HOUR, utc_month
from deskroute.operators.bootstrap import resample
from deskroute.operators.history import (
    get_routing_decisions,
    is_valid_routing,
    outcomes,
)
from deskroute.operators.metrics import (
    METRICS,
    class_counts,
    with_class_metrics,
    count_confusion_pairs,
    measure,
    compute_weighted_metrics,
)
from deskroute.operators.ordering import (
    exact_quantiles,
    deduplicate_messages,
    with_running_totals,
)
from deskroute.runtime.workspace import materialize
from deskroute.sources.tables import Tables

NUM_CALIBRATION_BINS = 10
TARGET_PRECISION = Fraction(9, 10)
PERCENTILES = (5, 25, 50, 75, 95)
BOOTSTRAP_RESAMPLES = 1000
INTERVAL_METRICS = ("accuracy", "weighted_precision", "weighted_f_measure")

# Accuracy for percentile_approx: the relative rank error is at most 1 / this value.
_QUANTILE_ACCURACY = 2000


def _load_outcomes(tables: Tables, *labeled_columns: str) -> DataFrame:
    return outcomes(
        tables.read("past_routings"), tables.read("labeled_tickets"), *labeled_columns
    )


def routing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticket's latest routing to its actual assignee, as input to the quality metrics."""
    return _load_outcomes(Tables(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix as ticket counts by actual and predicted assignee."""
    assignee_total = F.sum("tickets").over(Window.partitionBy("assignee"))
    confusion_df = count_confusion_pairs(routing_outcomes(spark, data_dir))
    return confusion_df.withColumn("share_of_assignee", col("tickets") / assignee_total)


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall, false-positive rate and F-measure per actual or predicted class."""
    return with_class_metrics(
        class_counts(count_confusion_pairs(routing_outcomes(spark, data_dir)))
    )


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the build report metrics for past routing decisions, as a single row."""
    return measure(routing_outcomes(spark, data_dir)).select("tickets", *METRICS)


def monthly_routing_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly quality metrics alongside the majority-class baseline."""
    confusion_df = materialize(
        routing_outcomes(spark, data_dir)
        .groupBy(
            utc_month("sent_at").alias("month_start"), "assignee", "predicted_assignee"
        )
        .agg(count("*").alias("tickets"), F.sum("probability").alias("confidence")),
        "monthly-confusion",
    )
    mean_probability = (F.sum("confidence") / F.sum("tickets")).alias(
        "mean_probability"
    )
    return (
        compute_weighted_metrics(
            class_counts(confusion_df, "month_start"), "month_start"
        )
        .select("month_start", "tickets", *INTERVAL_METRICS, "baseline_accuracy")
        .join(confusion_df.groupBy("month_start").agg(mean_probability), "month_start")
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy in ten probability bins, plus coverage and accuracy at or above each bin."""
    bin_index = least(
        floor(col("probability") * NUM_CALIBRATION_BINS), lit(NUM_CALIBRATION_BINS - 1)
    )
    bin_stats_df = (
        routing_outcomes(spark, data_dir)
        .groupBy(bin_index.cast("int").alias("band"))
        .agg(
            count("*").alias("tickets"),
            count_if("correct").alias("hits"),
            avg("probability").alias("mean_probability"),
        )
    )
    bins_df = spark.range(0, NUM_CALIBRATION_BINS, 1, 1).select(
        col("id").cast("int").alias("band")
    )
    cumulative_window = Window.orderBy(desc("band"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    accepted_count = F.sum("tickets").over(cumulative_window)
    return (
        bins_df.join(bin_stats_df, "band", "left")
        .fillna(0, ["tickets", "hits"])
        .select(
            *("band", "tickets", "mean_probability"),
            try_divide("hits", "tickets").alias("accuracy"),
            try_divide(accepted_count, F.sum("tickets").over(total_window)).alias(
                "coverage_from_here"
            ),
            try_divide(F.sum("hits").over(cumulative_window), accepted_count).alias(
                "accuracy_from_here"
            ),
        )
    )


def assignee_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each predicted assignee's lowest confidence threshold that reaches 90% precision."""
    counts_df = (
        routing_outcomes(spark, data_dir)
        .groupBy("predicted_assignee", "probability")
        .agg(count("*").alias("rows"), count_if("correct").alias("hits"))
        .withColumn("surest_first", -col("probability"))
    )
    scaled_min_hits = col("running_rows") * TARGET_PRECISION.numerator
    meets_target = col("running_hits") * TARGET_PRECISION.denominator >= scaled_min_hits
    return (
        with_running_totals(
            counts_df, ["predicted_assignee"], "surest_first", ["rows", "hits"]
        )
        .groupBy("predicted_assignee")
        .agg(
            F.sum("rows").alias("tickets"),
            F.min(when(meets_target, col("probability"))).alias("threshold"),
            F.max(when(meets_target, col("running_rows")).otherwise(0)).alias(
                "accepted"
            ),
            F.max(when(meets_target, col("running_hits")).otherwise(0)).alias(
                "accepted_correct"
            ),
        )
        .withColumn("coverage", col("accepted") / col("tickets"))
    )


def misrouting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and p90 hours to close for correctly routed and misrouted tickets."""
    duration_micros = unix_micros("closed_at") - unix_micros("created_at")
    closed_df = (
        _load_outcomes(Tables(spark, data_dir), "created_at", "closed_at")
        .filter(col("closed_at") >= col("created_at"))
        .withColumn("hours", duration_micros / HOUR)
    )
    quantiles = {"median_hours": Fraction(1, 2), "p90_hours": Fraction(9, 10)}
    delays_df = exact_quantiles(closed_df, ["assignee", "correct"], "hours", quantiles)
    return delays_df.withColumnsRenamed({"rows": "tickets", "mean": "mean_hours"})


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each of ``INTERVAL_METRICS`` with a 95% bootstrap confidence interval."""
    resampled_df = resample(
        count_confusion_pairs(routing_outcomes(spark, data_dir)), BOOTSTRAP_RESAMPLES
    )
    metrics_df = compute_weighted_metrics(
        class_counts(resampled_df, "resample"), "resample"
    )
    unpivoted_df = metrics_df.unpivot(
        ["resample", "tickets"], list(INTERVAL_METRICS), "metric", "value"
    )
    is_original = col("resample") == 0
    bootstrap_value = when(~is_original, col("value"))
    return unpivoted_df.groupBy("metric").agg(
        F.max(when(is_original, col("tickets"))).alias("tickets"),
        F.max(when(is_original, col("value"))).alias("estimate"),
        F.percentile(bootstrap_value, 0.025).alias("lower_bound"),
        F.percentile(bootstrap_value, 0.975).alias("upper_bound"),
    )


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate percentiles of the published probability per predicted assignee."""
    routings_df = get_routing_decisions(
        Tables(spark, data_dir).read("past_routings")
    ).filter(is_valid_routing())
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    quantiles_df = (
        deduplicate_messages(
            routings_df, col("predicted_assignee").alias("assignee"), "probability"
        )
        .groupBy("assignee")
        .agg(
            count("*").alias("messages"),
            percentile_approx("probability", quantiles, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    percentile_map = map_from_arrays(lit(list(PERCENTILES)), "quantiles")
    return quantiles_df.select(
        "*", explode(percentile_map).alias("percent_level", "probability")
    ).select("assignee", "percent_level", "messages", "probability")
