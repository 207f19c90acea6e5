"""Exactly-once processing for streams that must handle arbitrarily late or duplicate rows.

A watermark bounds Spark's state by evicting old entries, which these feeds don't allow, and without
one the state is unbounded. The stream therefore runs only stateless transformations and appends its
output to a journal, tagged with the target table's next increment number. A batch step then merges
that increment into the table, reading only the affected weeks of history.

If a run stops before the merge commits, the increment number is unchanged. The next run tags its
rows with the same number and merges the rows of both runs, so none are lost or counted twice.
"""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from deskroute.functions.times import utc_day, utc_week
from deskroute.operators.ordering import exclude_keys, latest_per_key
from deskroute.runtime.sizing import collect_distinct_values
from deskroute.streaming.live import Live


def start_sink(
    stream: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    partition_by: Sequence[str],
    live: Live | None,
) -> StreamingQuery:
    """Start a query that appends the stream to a Parquet sink with exactly-once semantics.

    Uses a processing-time trigger if ``live`` is given, and ``availableNow`` otherwise.
    """
    writer = stream.writeStream.format("parquet").option(
        "checkpointLocation", checkpoint_dir
    )
    trigger = (
        {"processingTime": f"{live.every:f} seconds"}
        if live
        else {"availableNow": True}
    )
    return writer.partitionBy(*partition_by).trigger(**trigger).start(output_dir)


def write_available_now(
    stream: DataFrame, output_dir: str, checkpoint_dir: str, *partition_by: str
) -> None:
    """Append all available rows to a Parquet sink, then stop the query."""
    query = start_sink(stream, output_dir, checkpoint_dir, partition_by, live=None)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_committed(
    spark: SparkSession, output_dir: str, schema: StructType
) -> DataFrame:
    """Read rows committed by :func:`write_available_now`, ignoring files from failed attempts."""
    return spark.read.schema(schema).parquet(output_dir)


def land_stream(stream: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write the available rows to a dedicated directory and return all rows committed there."""
    write_available_now(stream, f"{folder}/rows", f"{folder}/progress", *partition_by)
    return read_committed(stream.sparkSession, f"{folder}/rows", stream.schema)


class Journal:
    """Append-only log of a stream's rows, queried by UTC ``day``.

    ``new`` holds the pending ``increment``'s dated rows, and ``timeless`` its rows with a null day.
    """

    def __init__(self, rows: DataFrame, increment: int):
        self._rows, self.increment = rows, increment
        self.new = self._select(
            (col("increment") == increment) & col("week").isNotNull()
        )
        self.timeless = self._select(
            (col("increment") == increment) & col("week").isNull()
        )
        self.new_days: list[date] = collect_distinct_values(self.new, "day")

    @classmethod
    def catch_up(
        cls, stream: DataFrame, folder: str, increment: int, time_col: str
    ) -> "Journal":
        """Append available rows to the pending increment, partitioned by week of ``time_col``."""
        metadata_cols = {
            "increment": lit(increment),
            "week": utc_week(time_col),
            "day": utc_day(time_col),
        }
        return cls(
            land_stream(stream.withColumns(metadata_cols), folder, "increment", "week"),
            increment,
        )

    def _select(self, condition: Column) -> DataFrame:
        return self._rows.filter(condition).drop("increment", "week")

    def on_days(self, days: Iterable[date]) -> DataFrame:
        """Return the rows for the given days across all increments."""
        return self._select(_day_partition_filter(days))

    def as_first_delivered(self, days: Iterable[date]) -> DataFrame:
        """Return the earliest delivery of each message for the given days.

        A later duplicate may have been routed by a different model.
        """
        rows = self._rows.filter(_day_partition_filter(days)).withColumn(
            "seniority", -col("increment")
        )
        return latest_per_key(rows, "message_id", ["seniority"]).select(
            *self.new.columns
        )

    def first_deliveries(self) -> DataFrame:
        """Return the new rows, deduplicated on ``message_id`` within and across increments.

        Duplicates are identical in all columns, so only the new rows' days need to be scanned.
        """
        new_rows = self.new.dropDuplicates(["message_id"])
        if self.increment == 1:
            return new_rows
        existing_rows = self._select(
            (col("increment") < self.increment) & _day_partition_filter(self.new_days)
        )
        return exclude_keys(new_rows, existing_rows, "message_id")


def _day_partition_filter(days: Iterable[date]) -> Column:
    days = sorted(days)
    weeks = sorted({day - timedelta(days=day.weekday()) for day in days})
    return col("week").isin(weeks) & date_in_filter("day", days)


def date_in_filter(column: str, days: Iterable[date]) -> Column:
    """Build an ``IN`` predicate on a date column that is pushed down to the Parquet scan."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return expr(f"{column} IN ({date_literals})") if date_literals else lit(False)
