"""Exact set membership without a join, using a Bloom filter cascade (Larisch et al., 2017).

The first filter contains the member keys. The second contains the first filter's false positives
from a known universe of keys, the third contains the second's false positives among the members,
and so on until a filter has no false positives. A key in the universe is a member if and only if it
matches an odd number of filters before the first miss.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, col, lit, transform, xxhash64

from deskroute.errors import MemoryLimitExceeded
from deskroute.llm.arrays import to_list_array, unpack_list_array, splitmix64
from deskroute.runtime.limits import Limit
from deskroute.runtime.workspace import materialize

# A cascade is shipped to every task and uses two to five bytes per member key. Above this limit,
# the keys are sharded across multiple cascades.
MAX_CASCADE_BYTES = Limit("spark.deskroute.maxCascadeBytes", 256 * 2**20)

# Each filter is sized so that the key count shrinks by roughly this factor at the next level.
_SHRINK_FACTOR = 16


@dataclass(frozen=True)
class _BloomFilter:
    """A single cascade level. Each key is represented by two 64-bit hashes."""

    level: int
    probes: int
    words: np.ndarray

    def places(
        self, high: np.ndarray, low: np.ndarray, probe: int
    ) -> tuple[np.ndarray, ...]:
        """Return each key's word index and bit mask for the given probe."""
        bit = splitmix64(splitmix64(high, self.level) ^ low.view(np.uint64), probe) % (
            64 * len(self.words)
        )
        return (bit >> 6).view(np.int64), (1 << (bit & 63)).view(np.int64)

    def accepted(
        self, high: np.ndarray, low: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        for probe in range(self.probes):
            word_idx, bit_mask = self.places(high[indices], low[indices], probe)
            indices = indices[self.words[word_idx] & bit_mask != 0]
        return indices

    def bits_of(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probe in range(self.probes):
                word_idx, bit_mask = self.places(*map(np.asarray, batch.columns), probe)
                yield pa.record_batch({"word": word_idx, "bit": bit_mask})

    def keep_accepted(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                self.accepted(*map(np.asarray, batch.columns), np.arange(len(batch)))
            )


@dataclass(frozen=True)
class _Share:
    """A shard containing the keys whose low hash modulo ``parts`` equals ``part``."""

    part: int = 0
    parts: int = 1

    def holds[T: (Column, np.ndarray)](self, low: T) -> T:
        return (low % self.parts + self.parts) % self.parts == self.part

    def halves(self) -> list["_Share"]:
        return [
            _Share(self.part + offset, 2 * self.parts) for offset in (0, self.parts)
        ]


@dataclass(frozen=True)
class BloomCascade:
    """The Bloom filters for one shard. Keys from other shards are reported as non-members."""

    filters: tuple[_BloomFilter, ...]
    share: _Share

    @property
    def nbytes(self) -> int:
        return sum(bloom.words.nbytes for bloom in self.filters)

    def contains_each(self, keys: Column) -> Column:
        """Map an array of string keys from the universe to an array of membership flags."""

        def check_membership(highs: pa.Array, lows: pa.Array) -> pa.Array:
            (high, offsets), (low, _) = unpack_list_array(highs), unpack_list_array(
                lows
            )
            indices = np.flatnonzero(self.share.holds(low))
            is_member = np.zeros(len(high), bool)
            for bloom in self.filters:
                indices = bloom.accepted(high, low, indices)
                is_member[indices] = ~is_member[indices]
            return to_list_array(offsets, is_member)

        hashes = transform(keys, _high_hash), transform(keys, _low_hash)
        return arrow_udf(check_membership, "array<boolean>")(*hashes)


def build_cascade(
    listed: DataFrame, universe: DataFrame, shrink: float = _SHRINK_FACTOR
) -> BloomCascade:
    """Build a cascade that tests whether each ``key`` in ``universe`` is in ``listed``.

    Keys are identified by a 128-bit hash. Either DataFrame may be empty or contain duplicates, and
    null keys are ignored. The universe is only scanned: just the few keys that match a filter are
    shuffled.
    """
    cascade = next(build_cascades(listed, universe, shrink))
    if cascade.share != _Share():
        raise MemoryLimitExceeded(
            f"the list outgrows {MAX_CASCADE_BYTES.setting}; use build_cascades"
        )
    return cascade


def build_cascades(
    listed: DataFrame, universe: DataFrame, shrink: float = _SHRINK_FACTOR
) -> Iterator[BloomCascade]:
    """Build sharded cascades, extending :func:`build_cascade` to key sets of any size.

    A key is a member if any cascade contains it. Shards are split in half until each cascade fits
    within ``MAX_CASCADE_BYTES``. Cascades are built lazily, so no process has to hold them all.
    """
    members = materialize(_hash_keys(listed).distinct(), "listed-keys")
    candidates = _hash_keys(universe)
    n_candidates = candidates.count()
    shards = [_Share()]
    while shards:
        shard = shards.pop()
        if cascade := _build_shard_cascade(
            shard, members, candidates, n_candidates // shard.parts, shrink
        ):
            yield cascade
        else:
            shards += shard.halves()


def _build_shard_cascade(
    shard: _Share,
    members: DataFrame,
    candidates: DataFrame,
    n_candidates: int,
    shrink: float,
) -> BloomCascade | None:
    """Build one shard's cascade, or return None if it is too large and the shard can be split."""
    members, candidates = (
        keys.filter(shard.holds(col("low"))) for keys in (members, candidates)
    )
    n_members, filters = members.count(), []
    remaining_bytes = (
        MAX_CASCADE_BYTES.of(members.sparkSession) if n_members > 1 else math.inf
    )
    while n_members:
        n_probes = math.ceil(math.log2(max(2, shrink * n_candidates / n_members)))
        n_words = math.ceil(n_members * n_probes / math.log(2) / 64)
        remaining_bytes -= 8 * n_words
        if remaining_bytes < 0:
            return None
        filters.append(_filled(len(filters), n_probes, n_words, members))
        matches = candidates.mapInArrow(
            filters[-1].keep_accepted, candidates.schema
        ).distinct()
        false_positives = materialize(
            matches.join(members, ["high", "low"], "left_anti"), "false-positives"
        )
        members, candidates = false_positives, members
        n_members, n_candidates = false_positives.count(), n_members
    return BloomCascade(tuple(filters), shard)


def _filled(level: int, n_probes: int, n_words: int, keys: DataFrame) -> _BloomFilter:
    """Build a Bloom filter of ``n_words`` words, aggregating the keys' bits per word in Spark."""
    bloom = _BloomFilter(level, n_probes, np.zeros(n_words, np.int64))
    bits = keys.mapInArrow(bloom.bits_of, "word long, bit long")
    words = bits.groupBy("word").agg(bit_or("bit").alias("bits")).toArrow()
    bloom.words[np.asarray(words["word"])] = np.asarray(words["bits"])
    return bloom


def _hash_keys(keys: DataFrame) -> DataFrame:
    key = col("key")
    return (
        keys.filter(key.isNotNull())
        .select(_high_hash(key), _low_hash(key))
        .toDF("high", "low")
    )


def _high_hash(key: Column) -> Column:
    return xxhash64(lit("high"), key)


def _low_hash(key: Column) -> Column:
    return xxhash64(lit("low"), key)
