"""Salted joins for skewed keys, where a single value may account for a third of all rows.

Spark only splits a skewed join automatically if no downstream step relies on its partitioning.
Salting works regardless: it spreads each hot key's rows across several tasks and replicates the
matching lookup rows to each. The choice of hot keys affects only the plan, never the result.
"""

from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    xxhash64,
)

from deskroute.llm.frames import block_indices
from deskroute.runtime.files import Location
from deskroute.runtime.limits import Limit

# Keys above this row count are split into salt buckets of roughly this size.
MAX_ROWS_PER_KEY = Limit("spark.deskroute.maxRowsPerKey", 250_000)

# Maximum number of hot keys to broadcast. Any other key accounts for under 0.01% of the rows.
_MAX_HOT_KEYS = 10_000

_SAMPLES_PER_PART = 64
_STORED_BYTES_PER_ROW = 32


@dataclass(frozen=True)
class SaltedKey:
    """A join key, the columns hashed to salt its rows, and the salt bucket count per hot key."""

    name: str
    spread_by: tuple[str, ...]
    busy: DataFrame | None

    @classmethod
    def measure(
        cls, df: DataFrame, key: str, spread_by: tuple[str, ...] = ("id",)
    ) -> "SaltedKey":
        """Detect hot keys from a hash-based sample, unless the input fits in a single task."""
        bucket_rows = MAX_ROWS_PER_KEY.of(df.sparkSession)
        if _input_files_fit(df, bucket_rows * _STORED_BYTES_PER_ROW):
            return cls(key, spread_by, None)
        stride = max(bucket_rows // _SAMPLES_PER_PART, 1)
        is_sampled = pmod(xxhash64(lit("sample"), key, *spread_by), lit(stride)) == 0
        n_salts = ceil(count("*") * stride / bucket_rows).alias("salt")
        counts = df.filter(is_sampled & col(key).isNotNull()).groupBy(key).agg(n_salts)
        hot_keys = (
            counts.filter("salt > 1")
            .orderBy(desc("salt"))
            .limit(_MAX_HOT_KEYS)
            .toArrow()
        )
        if not hot_keys.num_rows:
            return cls(key, spread_by, None)
        return cls(
            key, spread_by, df.sparkSession.createDataFrame(hot_keys, counts.schema)
        )

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Run a salted ``df.join(lookup, key, how)``: inner, left, left semi or left anti.

        The salt is hash-based, so task retries are deterministic. Neither side may have a column
        named ``salt``.
        """
        if self.busy is None:
            return df.join(lookup, self.name, how)
        n_salts = coalesce("salt", lit(1))
        df, lookup = (
            side.join(broadcast(self.busy), self.name, "left") for side in (df, lookup)
        )
        salted = df.withColumn(
            "salt", pmod(xxhash64(lit("part"), *self.spread_by), n_salts)
        )
        replicated = lookup.withColumn("salt", explode(block_indices(n_salts)))
        return salted.join(replicated, [self.name, "salt"], how).drop("salt")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: tuple[str, ...] = ("id",),
) -> DataFrame:
    """Detect hot keys in ``df`` and run a salted join with ``lookup``."""
    return SaltedKey.measure(df, key, spread_by).join(df, lookup, how)


def _input_files_fit(df: DataFrame, max_bytes: int) -> bool:
    """Return whether ``df`` is file-backed and its input files total at most ``max_bytes``."""
    files = df.inputFiles()
    sizes = (Location(df.sparkSession, unquote(path)).size() for path in files)
    return bool(files) and all(total <= max_bytes for total in accumulate(sizes))
