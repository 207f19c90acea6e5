"""Exact order-dependent operations that stay parallel under key skew."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from deskroute.runtime.workspace import materialize

_FEWEST_SLICES, _MOST_SLICES = 64, 4096


def deduplicate_messages(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per message, with ``message_id`` and the given columns.

    Assumes redelivered messages are identical in all columns. Only the selected columns are
    shuffled, and each task deduplicates locally first.
    """
    return messages.select("message_id", *columns).distinct()


def latest_per_key(
    df: DataFrame, key: str, order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` values per key, plus any ``extra_aggs``.

    Uses an aggregation instead of a window, so at most one row per task and key is shuffled.
    """
    value_cols = [name for name in df.columns if name != key and name not in extra_aggs]
    latest = max_by(struct(*value_cols), struct(*order)).alias("latest")
    aggregates = (aggregate.alias(name) for name, aggregate in extra_aggs.items())
    return df.groupBy(key).agg(latest, *aggregates).select(key, "latest.*", *extra_aggs)


def exclude_keys(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is not in ``other_df``, which may contain duplicate keys.

    Spark would push an anti join below the aggregation that deduplicated ``df``, sending all rows
    of a hot key to one task. An outer join is not pushed down.
    """
    excluded_keys_df = other_df.select(key, lit(True).alias("found")).distinct()
    return (
        df.join(excluded_keys_df, key, "left")
        .filter(col("found").isNull())
        .select(*df.columns)
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
    among: Column | None = None,
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1. Tasks limit rows before the shuffle.

    Only rows matching ``among`` are eligible. Unlike an upstream filter, this predicate is not
    pushed down, so any expensive column it references is computed only once.
    """
    if among is not None:
        return top_n_per_group(df, by, [among.desc(), *order], n, rank_col).filter(
            among
        )
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def with_running_totals(
    counts_df: DataFrame, by: Sequence[str], value_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``running_X`` (inclusive cumulative sum) and ``total_X`` for each X in ``sum_cols``.

    ``counts_df`` must have one row per group and non-null numeric value. A plain window would sort
    a whole group in one task. Instead, values are split into range buckets of roughly equal size;
    each bucket is summed independently and offset by the totals of the preceding buckets. Only the
    bucket boundaries are approximate, and they do not affect the result.
    """
    bucketed_df = _with_range_bucket(materialize(counts_df, "value-counts"), value_col)
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        bucketed_df.groupBy(*by, "slice")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *(col(name).alias(f"of_{name}") for name in (*by, "slice")),
            *(
                F.sum(name).over(preceding_window).alias(f"running_{name}")
                for name in sum_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in sum_cols
            ),
        )
    )
    join_condition = [
        col(name).eqNullSafe(col(f"of_{name}")) for name in (*by, "slice")
    ]
    bucket_window = Window.partitionBy(*by, "slice").orderBy(value_col)
    running_totals = {
        f"running_{name}": coalesce(f"running_{name}", lit(0))
        + F.sum(name).over(bucket_window)
        for name in sum_cols
    }
    return (
        bucketed_df.join(offsets_df, join_condition)
        .withColumns(running_totals)
        .select(
            *counts_df.columns, *running_totals, *(f"total_{name}" for name in sum_cols)
        )
    )


def _with_range_bucket(df: DataFrame, value_col: str) -> DataFrame:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_buckets = min(max(4 * parallelism, _FEWEST_SLICES), _MOST_SLICES)
    quantiles = df.approxQuantile(
        value_col, [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = sorted({float("-inf"), 0.0, *quantiles, float("inf")})
    bucketizer = Bucketizer(
        splits=splits, inputCol=value_col, outputCol="slice", handleInvalid="keep"
    )
    return bucketizer.transform(df).withColumn("slice", col("slice").cast("int"))


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, levels: Mapping[str, Fraction]
) -> DataFrame:
    """Compute the row count (``rows``), ``mean`` and one quantile per named level for each group.

    Uses the nearest-rank method without interpolation: of n values in ascending order, the
    quantile is the one at 1-based position ``ceil(n * level)``.
    """
    counts_df = df.groupBy(*by, value_col).agg(count("*").alias("rows"))

    def compute_quantile(level: Fraction) -> Column:
        rank_reached = (
            col("running_rows") * level.denominator
            >= col("total_rows") * level.numerator
        )
        return F.min(when(rank_reached, col(value_col)))

    return (
        with_running_totals(counts_df, by, value_col, ["rows"])
        .groupBy(*by)
        .agg(
            F.sum("rows").alias("rows"),
            (F.sum(col("rows").cast("double") * col(value_col)) / F.sum("rows")).alias(
                "mean"
            ),
            *(compute_quantile(level).alias(name) for name, level in levels.items()),
        )
    )


def with_next_event(
    df: DataFrame, events_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Add the earliest ``event`` with the same key at or after each row's timestamp, or null.

    Both DataFrames must have the ``key`` and ``time_col`` columns. ``event`` is a struct of the
    event timestamp and the remaining event columns, which break ties in column order.

    This forward as-of join avoids pairing every row with every event, which would be quadratic for
    a hot key. The inputs are unioned, split into time buckets of roughly equal row count and sorted
    within each key and bucket. A row with no match in its bucket takes the earliest event from a
    summary of the later buckets.
    """
    detail_cols = [name for name in events_df.columns if name not in (key, time_col)]
    deduplicated_events_df = (
        events_df.dropna(subset=key)
        .groupBy(key, time_col)
        .agg(F.min(struct(time_col, *detail_cols)).alias("event"))
    )
    timeline_df = df.unionByName(
        deduplicated_events_df, allowMissingColumns=True
    ).withColumns({"is_point": col("event").isNull(), "micros": unix_micros(time_col)})
    timeline_df = _with_range_bucket(materialize(timeline_df, "timeline"), "micros")
    later_buckets_window = (
        Window.partitionBy(key)
        .orderBy(desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summary_df = (
        timeline_df.groupBy(key, "slice")
        .agg(F.min("event").alias("event"))
        .select(
            key,
            "slice",
            F.min("event").over(later_buckets_window).alias("in_later_slice"),
        )
        .dropna(subset="in_later_slice")
    )
    bucket_window = Window.partitionBy(key, "slice").orderBy(desc(time_col))
    return (
        timeline_df.withColumn("event", F.min("event").over(bucket_window))
        .filter("is_point")
        .join(summary_df, [key, "slice"], "left")
        .select(*df.columns, coalesce("event", "in_later_slice").alias("event"))
    )
