"""Connected components under a pairwise test, within groups of any size.

Pairs are generated only inside a task, within a tile of bounded weight, and never between rows
already connected in that tile. A tile emits at most one edge per row.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    pmod,
    transform,
    when,
    xxhash64,
)

from deskroute.llm.arrays import (
    chunk_slices,
    min_id_per_label,
    merge_labels,
    owners,
    concat_ranges,
    row_sums,
    run_starts,
)
from deskroute.llm.frames import block_indices
from deskroute.llm.salting import SaltedKey, salted_join
from deskroute.runtime.workspace import materialize

# Takes a batch of payloads and returns a predicate that tests which pairs of row indices match.
type PairTest = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]

# _LEADER and _PEER rows are compared with all later rows in their tile. _STRAY rows (not connected
# to the leader in the first pass) are compared with the tile's _HOST rows (one block's members).
_LEADER, _PEER, _STRAY, _HOST = range(4)

_PAIRS_PER_BATCH = 2**18


def find_spanning_edges(
    members: DataFrame, payloads: DataFrame, pair_test: PairTest, block_weight: int
) -> DataFrame:
    """Return edges ``(id, other)`` with the same components as an all-pairs test of each group.

    ``members`` has ``group``, ``id`` and ``weight``; ``payloads`` has ``id`` and ``payload``. A
    group that exceeds ``block_weight`` is hash-partitioned into blocks, and one member, its leader,
    is replicated to all of them. Members connected to the leader in their block are transitively
    connected, so a group of near-duplicates resolves in linear time. Only the remaining members
    (flagged ``stray``) are compared with the other blocks, again in tiles of bounded weight.
    """
    leader = min_by("id", xxhash64("id", "group")).alias("leader")
    groups = members.groupBy("group").agg(
        count("*").alias("size"), _block_count(block_weight).alias("blocks"), leader
    )
    groups = materialize(groups.filter("size > 1").drop("size"), "groups")
    group_key = SaltedKey.measure(members, "group")
    group_members = materialize(group_key.join(members, groups), "group-members")

    is_leader = col("id") == col("leader")
    block = pmod(xxhash64("id"), "blocks")
    tiles = when(is_leader, block_indices("blocks")).otherwise(array(block))
    assignments = _assign_to_tiles(
        group_members, tiles, when(is_leader, _LEADER).otherwise(_PEER)
    )
    block_edges = materialize(
        _find_tile_edges(assignments, payloads, pair_test, block_weight), "block-links"
    )

    unmatched = block_edges.filter("stray").join(group_members, ["group", "id"])
    if block_edges.filter("stray").isEmpty():
        return block_edges.select("id", "other")
    bucket_counts = unmatched.groupBy("group").agg(
        _block_count(block_weight).alias("parties")
    )
    bucket_counts = materialize(bucket_counts, "stray-parties")
    bucket = pmod(xxhash64("id"), "parties")
    num_blocks = col("blocks")
    unmatched_tiles = transform(
        block_indices("blocks"), lambda block_idx: bucket * num_blocks + block_idx
    )
    member_tiles = transform(
        block_indices("parties"), lambda bucket_idx: bucket_idx * num_blocks + block
    )
    assignments = _assign_to_tiles(
        group_key.join(unmatched, bucket_counts), unmatched_tiles, lit(_STRAY)
    ).unionByName(
        _assign_to_tiles(
            group_key.join(group_members, bucket_counts), member_tiles, lit(_HOST)
        )
    )
    return block_edges.unionByName(
        _find_tile_edges(assignments, payloads, pair_test, block_weight)
    ).select("id", "other")


def _block_count(block_weight: int) -> Column:
    return least(ceil(F.sum("weight") / block_weight), count("*"))


def _assign_to_tiles(members: DataFrame, tiles: Column, role: Column) -> DataFrame:
    is_split = (col("blocks") > 1).alias("split")
    tile = explode(tiles).alias("tile")
    return members.select("group", tile, role.alias("role"), "id", "weight", is_split)


def _find_tile_edges(
    assignments: DataFrame, payloads: DataFrame, pair_test: PairTest, batch_weight: int
) -> DataFrame:
    def emit_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batch_by_tile(batches, batch_weight):
            offsets = _tile_offsets(batch)
            ids = np.asarray(batch["id"])
            labels = _label_components(
                offsets, np.asarray(batch["role"]), pair_test(batch["payload"])
            )
            component_ids = min_id_per_label(labels, ids)
            is_unmatched = np.asarray(batch["split"]) & (
                labels != offsets[owners(offsets)]
            )
            columns = {
                "group": batch["group"],
                "id": ids,
                "other": component_ids,
                "stray": is_unmatched,
            }
            yield pa.record_batch(columns).filter(is_unmatched | (component_ids != ids))

    num_partitions = int(
        assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        salted_join(assignments, payloads, "id", spread_by=("group", "tile"))
        .repartition(num_partitions, "group", "tile")
        .sortWithinPartitions("group", "tile", "role", "id")
        .mapInArrow(emit_edges, "group long, id long, other long, stray boolean")
    )


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    is_start = run_starts(np.asarray(batch["group"])) | run_starts(
        np.asarray(batch["tile"])
    )
    return np.append(np.flatnonzero(is_start), batch.num_rows)


def _batch_by_tile(
    batches: Iterable[pa.RecordBatch], batch_weight: int
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches of about ``batch_weight`` without splitting a tile."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        offsets = _tile_offsets(rows)
        for tiles in chunk_slices(
            row_sums(np.asarray(rows["weight"]), offsets)[:-1], batch_weight
        ):
            yield rows[offsets[tiles.start] : offsets[tiles.stop]]
        pending = [rows[offsets[-2] :]]
    yield from pending


def _label_components(
    offsets: np.ndarray, roles: np.ndarray, is_match: Callable
) -> np.ndarray:
    """Label each row with its component's first row, testing candidates in growing windows."""
    tile_idx = owners(offsets)
    labels = np.arange(len(roles))
    first_host = offsets[1:] - row_sums((roles == _HOST).astype(np.int64), offsets)
    rows = np.flatnonzero(roles != _HOST)
    next_candidate = np.where(
        roles[rows] == _STRAY, first_host[tile_idx[rows]], rows + 1
    )
    stride = 1
    while len(rows):
        remaining = offsets[tile_idx[rows] + 1] - next_candidate
        pair_counts = np.minimum(remaining, stride)
        left = np.repeat(rows, pair_counts)
        right = concat_ranges(next_candidate, pair_counts)
        unconnected = np.flatnonzero(labels[left] != labels[right])
        matches = unconnected[is_match(left[unconnected], right[unconnected])]
        merge_labels(labels, left[matches], right[matches])
        has_multiple_components = (
            np.maximum.reduceat(labels, offsets[:-1]) > offsets[:-1]
        )
        is_active = (remaining > stride) & has_multiple_components[tile_idx[rows]]
        rows = rows[is_active]
        next_candidate = next_candidate[is_active] + stride
        stride = min(2 * stride, 1 + _PAIRS_PER_BATCH // (len(rows) + 1))
    return labels
