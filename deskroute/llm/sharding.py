"""Size-balanced sharding using a fixed number of virtual slots.

A record's virtual slot is a hash of its id and never changes. A small versioned map assigns each
slot to a shard, so rebalancing updates the map and moves only the reassigned slots. All per-record
work uses Spark's built-in functions.
"""

import heapq
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from deskroute.llm.frames import constant_array
from deskroute.runtime.files import CommitLog

VIRTUAL_SLOTS = 4096

# Per-record overhead in bytes, for the 64-bit id.
RECORD_OVERHEAD = 8


def record_size(text: Column | str = "text") -> Column:
    """Return the text's UTF-8 byte length (0 for null) plus the per-record overhead."""
    return coalesce(octet_length(text), lit(0)).cast("long") + RECORD_OVERHEAD


def virtual_slot(n_slots: int, key: Column | str = "doc_id") -> Column:
    """Hash the id to a slot, which spreads duplicate texts and large sources across all slots."""
    return pmod(xxhash64(key), lit(n_slots)).cast("int")


@dataclass(frozen=True)
class SlotLoads:
    """Byte and row counts for each virtual slot."""

    bytes: tuple[int, ...]
    rows: tuple[int, ...]

    @classmethod
    def measure(
        cls, records: DataFrame, size: Column, n_slots: int = VIRTUAL_SLOTS
    ) -> "SlotLoads":
        """Compute slot loads with one partial aggregation, collecting at most one row per slot."""
        totals = records.groupBy(virtual_slot(n_slots)).agg(F.sum(size), F.count("*"))
        load_by_slot = {
            slot: (n_bytes, n_rows) for slot, n_bytes, n_rows in totals.collect()
        }
        return cls(
            *zip(
                *(load_by_slot.get(slot, (0, 0)) for slot in range(n_slots)),
                strict=True,
            )
        )


@dataclass(frozen=True)
class SlotMap:
    """Versioned mapping from virtual slots to shards."""

    version: int
    shards: int
    owners: tuple[int, ...]

    @classmethod
    def balanced(cls, loads: SlotLoads, n_shards: int) -> "SlotMap":
        """Build the initial map by assigning slots, largest first, to the least-loaded shard."""
        return cls(0, n_shards, (n_shards,) * len(loads.bytes)).rebalanced(loads)

    def rebalanced(
        self, loads: SlotLoads, n_shards: int | None = None, tolerance: float = 0.01
    ) -> "SlotMap":
        """Return the next map version, rebalanced for new loads or a different shard count.

        A non-empty slot moves only if its shard was removed or exceeds the least-loaded shard by
        more than ``tolerance`` times the mean load. Ties go to the lower shard number.
        """
        n_shards = self.shards if n_shards is None else n_shards
        if len(loads.bytes) != len(self.owners) or not 0 < n_shards <= len(self.owners):
            raise ValueError(
                f"the map needs loads of {len(self.owners)} slots, and no more shards"
            )
        assigned = [[] for _ in range(n_shards)]
        unassigned = []
        for size, slot in sorted(
            (size, slot) for slot, size in enumerate(loads.bytes) if size
        ):
            owner = self.owners[slot]
            (assigned[owner] if owner < n_shards else unassigned).append((size, slot))
        _rebalance_slots(assigned, unassigned, tolerance * sum(loads.bytes) / n_shards)
        owners = {
            slot: shard for shard, slots in enumerate(assigned) for _, slot in slots
        }
        # Empty slots cost nothing to move, so use them to spread future records evenly.
        slot_counts = sorted(
            (len(slots), shard) for shard, slots in enumerate(assigned)
        )
        for slot in range(len(self.owners)):
            if slot not in owners:
                count, owners[slot] = slot_counts[0]
                heapq.heapreplace(slot_counts, (count + 1, owners[slot]))
        return SlotMap(
            self.version + 1, n_shards, tuple(owners[slot] for slot in sorted(owners))
        )

    def shard(self) -> Column:
        """Look up each record's shard during the scan. A null id hashes like any other value."""
        return _lookup_by_slot(self.owners, "int")

    def position(self, loads: SlotLoads, *tie_breakers: str) -> Column:
        """Return each record's contiguous 0-based position in its shard, ordered by slot and id.

        ``loads`` must be measured on the same records. It provides each slot's start offset, so the
        window is partitioned by slot rather than by shard. Duplicates get consecutive positions.
        """
        shard_rows, offsets = Counter(), []
        for owner, n_rows in zip(self.owners, loads.rows, strict=True):
            offsets.append(shard_rows[owner])
            shard_rows[owner] += n_rows
        window = Window.partitionBy(virtual_slot(len(offsets))).orderBy(
            "doc_id", *tie_breakers
        )
        return _lookup_by_slot(offsets, "long") + row_number().over(window) - 1


class SlotMapStore:
    """Append-only store of slot map versions in a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._log = CommitLog(spark, folder)

    def load(self, version: int | None = None) -> SlotMap | None:
        """Load the given version, or by default the latest (None if the store is empty)."""
        version = version or self._log.latest_number()
        if not version:
            return None
        stored = self._log.read(version)
        return SlotMap(version, stored["shards"], tuple(stored["owners"]))

    def rebalance(self, loads: SlotLoads, n_shards: int) -> SlotMap:
        """Commit and return the next version, derived from the latest if one exists."""
        latest = self.load()
        new = (
            latest.rebalanced(loads, n_shards)
            if latest
            else SlotMap.balanced(loads, n_shards)
        )
        self._log.commit(new.version, {"shards": n_shards, "owners": new.owners})
        return new


def find_moved_records(
    records: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return the records whose shard differs between two map versions."""
    return records.filter(old_map.shard() != new_map.shard())


def write_shards(records: DataFrame, slot_map: SlotMap, folder: str) -> None:
    """Write a new Parquet table partitioned by shard, with multiple tasks writing each shard.

    Any existing ``shard`` column is replaced.
    """
    slot = virtual_slot(len(slot_map.owners))
    sharded = records.withColumn("shard", slot_map.shard()).repartitionByRange(
        "shard", slot
    )
    sharded.sortWithinPartitions("shard", slot, "doc_id").write.partitionBy(
        "shard"
    ).parquet(folder)


def _lookup_by_slot(values: Sequence[int], value_type: str) -> Column:
    return get(constant_array(values, value_type), virtual_slot(len(values)))


def _rebalance_slots(assigned: list[list], unassigned: list, max_gap: float) -> None:
    """Allocate unassigned ``(size, slot)`` pairs, then move slots off overloaded shards."""
    totals = [sum(size for size, _ in slots) for slots in assigned]

    def assign_to_least_loaded(size: int, slot: int) -> None:
        least_loaded = totals.index(min(totals))
        insort(assigned[least_loaded], (size, slot))
        totals[least_loaded] += size

    for size, slot in reversed(unassigned):
        assign_to_least_loaded(size, slot)
    while True:
        gaps = [
            (total - min(totals), shard) for shard, total in enumerate(totals) if total
        ]
        donors = [
            (gap, shard)
            for gap, shard in gaps
            if gap > max(max_gap, assigned[shard][0][0])
        ]
        if not donors:
            return
        (_, donor), mean = max(donors), sum(totals) / len(totals)
        target_size = min(totals[donor] - mean, mean - min(totals))
        size, slot = assigned[donor].pop(
            max(bisect_left(assigned[donor], (target_size,)) - 1, 0)
        )
        totals[donor] -= size
        assign_to_least_loaded(size, slot)
