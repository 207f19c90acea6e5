"""Size-aware helpers for collecting, broadcasting and repartitioning DataFrames."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskroute.errors import MemoryLimitExceeded
from deskroute.runtime import limits
from deskroute.runtime.files import Location
from deskroute.runtime.limits import Limit

# Spark's default minimum file split size, regardless of how many cores are idle.
_MIN_SPLIT_BYTES = 4 * 2**20

# About a thousand tickets in Parquet; smaller partitions are not worth the task overhead.
_MIN_BYTES_PER_TASK = 100_000


def collect_if_small(df: DataFrame, limit: Limit) -> pa.Table | None:
    """Collect the DataFrame to the driver, or return None if it exceeds the row limit."""
    max_rows = limit.of(df.sparkSession)
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def collect_bounded(
    df: DataFrame, description: str, limit: Limit = limits.MAX_CONTROL_ROWS
) -> pa.Table:
    """Collect the DataFrame, raising an error that includes ``description`` if it exceeds the limit."""
    table = collect_if_small(df, limit)
    if table is None:
        raise MemoryLimitExceeded(
            f"more than {limit.of(df.sparkSession)} {description}; see {limit.setting}"
        )
    return table


def collect_rows(df: DataFrame, description: str) -> list[dict]:
    return collect_bounded(df, description).to_pylist()


def collect_distinct_values(df: DataFrame, column: Column | str) -> list:
    """Return the sorted distinct values of a low-cardinality column, such as a partition column."""
    return sorted(
        collect_bounded(df.select(column).distinct(), "partitions")
        .column(0)
        .to_pylist()
    )


def batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], max_size: int
) -> Iterator[list[T]]:
    """Batch consecutive items up to a total of ``max_size``. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        if batch and batch_size + size_fn(item) > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += size_fn(item)
    if batch:
        yield batch


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that Spark knows its exact size."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Mark a lookup table for broadcast if it is within the row limit; otherwise return it unchanged.

    Spark cannot tell in advance how small an aggregate will be, and would start shuffling the
    large side of the join in the meantime.
    """
    table = collect_if_small(lookup, limits.MAX_BROADCAST_ROWS)
    if table is None:
        return lookup
    return broadcast(lookup.sparkSession.createDataFrame(table, lookup.schema))


def estimate_text_partitions(df: DataFrame, text_col: str) -> int:
    """Estimate the number of partitions needed to explode a text column into words.

    Spark sizes shuffle partitions from the input text, but the exploded rows are many times larger.
    """
    spark = df.sparkSession
    total_bytes = df.agg(F.sum(octet_length(text_col))).first()[0] or 0
    min_tasks = math.ceil(total_bytes / limits.MAX_TASK_TEXT_BYTES.of(spark))
    return max(
        min_tasks,
        min(spark.sparkContext.defaultParallelism, total_bytes // _MIN_BYTES_PER_TASK),
        1,
    )


def repartition_if_small(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a small scan to parallelize expensive text processing. Large scans are not shuffled.

    A streaming DataFrame has no known size, so pass a comparable batch scan as ``like``.
    """
    spark = df.sparkSession
    files = (like or df).inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not 0 < 2 * len(files) <= cores:
        return df
    total_bytes = sum(Location(spark, unquote(path)).size() for path in files)
    num_splits = max(len(files), math.ceil(total_bytes / _MIN_SPLIT_BYTES))
    target_partitions = min(cores, total_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(target_partitions) if 2 * num_splits <= target_partitions else df
    )
