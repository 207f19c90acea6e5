"""Merge into a ticket table partitioned by id range, rewriting only the affected partitions.

Range boundaries are derived from the data, and an oversized range is split on its next rewrite.
Both the rows per range and the number of ranges grow with the square root of the table size: 100
billion tickets span about 20,000 ranges of 5 million rows.
"""

import math
from bisect import bisect_right
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, lit, pmod, when, xxhash64

from deskroute.functions.arrays import constant_array
from deskroute.runtime.sizing import collect_distinct_values, collect_rows
from deskroute.sources.versioned_table import VersionedTable

# Partition column holding the inclusive lower bound of the row's id range.
RANGE_COLUMN = "first_id"

_MIN_ID = -(2**63)
_RANGE_SIZE_FACTOR = 16
_SAMPLES_PER_RANGE = 16


def merge_by_id(
    table: VersionedTable,
    ids_df: DataFrame,
    merge_fn: Callable[[DataFrame | None], DataFrame],
) -> DataFrame:
    """Overwrite the ranges containing any ``id`` in ``ids_df`` and return their rows as written.

    ``merge_fn`` takes the existing rows of those ranges (None for a new table) and returns the new rows.
    """
    starts = table.notes.get("starts", [_MIN_ID])
    range_counts = collect_rows(
        ids_df.groupBy(_range_start(starts).alias(RANGE_COLUMN)).count(), "id ranges"
    )
    affected_ranges = {row[RANGE_COLUMN]: row["count"] for row in range_counts}
    existing_df = (
        table.read(affected_ranges).drop(RANGE_COLUMN) if table.version else None
    )

    sqrt_row_estimate = max(
        math.isqrt(sum(affected_ranges.values())), _RANGE_SIZE_FACTOR * len(starts)
    )
    all_ids_df = (
        ids_df.select("id").union(existing_df.select("id")) if table.version else ids_df
    )
    split_points = _splits(all_ids_df, starts, _RANGE_SIZE_FACTOR * sqrt_row_estimate)
    starts = sorted({*starts, *split_points})
    merged_df = (
        merge_fn(existing_df)
        .withColumn(RANGE_COLUMN, _range_start(starts))
        .hint("rebalance", RANGE_COLUMN)
    )
    table.replace(merged_df, affected_ranges, notes={"starts": starts})
    return table.read([*affected_ranges, *split_points]).drop(RANGE_COLUMN)


def _splits(ids_df: DataFrame, starts: list[int], rows_per_range: int) -> list[int]:
    """Return split points for ranges over twice the target size, estimated from a hash sample of ids."""
    modulus = rows_per_range // _SAMPLES_PER_RANGE
    step = _SAMPLES_PER_RANGE
    sample = collect_distinct_values(
        ids_df.filter(pmod(xxhash64("id"), lit(modulus)) == 0), "id"
    )
    ids_by_range = groupby(sample, lambda ticket_id: bisect_right(starts, ticket_id))
    return [
        start
        for _, range_ids in ids_by_range
        for start in list(range_ids)[step:-step:step]
    ]


def _range_start(starts: list[int]) -> Column:
    """Find the greatest range start at or below each row's ``id`` using binary search."""
    bounds = constant_array(starts, "bigint")
    steps = constant_array(
        [2**bit for bit in reversed(range(len(starts).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step) <= col("id"), index + step).otherwise(
            index
        )

    return bounds[aggregate(steps, lit(0), advance)]
