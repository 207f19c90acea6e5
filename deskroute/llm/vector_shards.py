"""Partition vectors into overlapping, bounded shards by splitting oversized cells with k-means.

Each vector has one primary shard (``HOME``) and at most one replica in the next nearest shard
(``SPARE``), and is indexed in both graphs. It is also routed as a query only (``VISITOR``) to every
shard whose boundary is close enough that a match could lie beyond it. Centroids stay in a
DataFrame, so no single process holds state that grows with the data.

A large group of near-duplicates would be split across shards, with every member querying all of
them. Such a group becomes a core instead: a ball whose radius is half the threshold angle, so all
its members are guaranteed to match. Its shards are queried only by non-members that are close
enough to match a point in the ball.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from deskroute.llm.arrays import unpack_list_array, splitmix64
from deskroute.llm.frames import block_indices
from deskroute.llm.salting import SaltedKey, salted_join
from deskroute.llm.vector_graph import cluster_centres, unit_vectors
from deskroute.runtime.workspace import materialize

HOME, SPARE, VISITOR = range(3)

# Maximum number of children per split, and number of vectors sampled per child centroid.
_FAN_OUT = 256
_SAMPLE_PER_CENTRE = 48

_ROWS_PER_BLOCK = 4096

# Keeps cosine bounds conservative under floating-point rounding.
_ROUNDING_TOLERANCE = 1e-12

_CENTRES_SCHEMA = "cell long, blocks long, centres array<double>, cores array<double>"


def extract_unit_vectors(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``vector`` column of equal-length lists to a float64 matrix of unit rows."""
    return unit_vectors(
        unpack_list_array(batch["vector"])[0].reshape(batch.num_rows, -1)
    )


@dataclass(frozen=True)
class ClusterShards:
    """Builds shards of at most ``size`` nodes for finding pairs with cosine >= ``threshold``.

    A match at the threshold is offset by some distance along the normal of any given boundary. A
    vector is routed across boundaries within ``margin`` standard deviations of that offset, with
    the budget shared across all split levels.
    """

    size: int
    threshold: float
    margin: float

    def seats(self, points_df: DataFrame) -> DataFrame:
        """Return one row per vector and assigned shard, adding ``cell``, ``role`` and ``core``.

        ``points_df`` must have ``id``, ``vector`` and ``scope``. Scopes never share a shard.
        ``core`` is null unless the shard belongs to a core.
        """
        slack = self.margin**2 * (2 - 2 * self.threshold) / F.size("vector")
        root_cols = {
            "cell": F.col("scope"),
            "role": lit(HOME),
            "core": lit(None).cast("long"),
        }
        pending_df = points_df.withColumns({**root_cols, "slack": slack})
        assigned_dfs = []
        while True:
            cells_df = pending_df.groupBy("cell").agg(
                count_if(F.col("role") == HOME).alias("homes"),
                count_if(F.col("role") != VISITOR).alias("nodes"),
                ceil(count("*") / _ROWS_PER_BLOCK).alias("blocks"),
            )
            oversized_df = materialize(
                cells_df.filter(F.col("nodes") > self.size), "crowded-cells"
            )
            if oversized_df.isEmpty():
                break
            cell_key = SaltedKey.measure(pending_df, "cell")
            routed_df = materialize(
                self._split(pending_df, oversized_df, cell_key), "vector-cells"
            )
            assigned_dfs.append(cell_key.join(pending_df, oversized_df, "left_anti"))
            assigned_dfs.append(self._dealt(routed_df.filter("core IS NOT NULL")))
            pending_df = routed_df.filter("core IS NULL")
        shards_df = reduce(DataFrame.unionByName, assigned_dfs, pending_df).drop(
            "slack"
        )
        return materialize(shards_df, "vector-shards") if assigned_dfs else shards_df

    def _split(
        self, df: DataFrame, oversized_df: DataFrame, cell_key: SaltedKey
    ) -> DataFrame:
        """Route rows of oversized cells to child cells. Cells with no primary rows are dropped."""
        # Aim for children that are half full on average, including replicas.
        fan_out = ceil(4 * F.col("homes") / self.size)
        fan_out = least(greatest(fan_out, lit(4)), lit(_FAN_OUT))
        joined_df = cell_key.join(df, oversized_df).withColumn(
            "draw", xxhash64("cell", "id")
        )
        sampled = (F.col("role") == HOME) & (
            pmod("draw", "homes") < fan_out * _SAMPLE_PER_CENTRE
        )
        samples = (
            joined_df.filter(sampled).withColumn("children", fan_out).groupBy("cell")
        )
        fitted_df = samples.applyInArrow(
            lambda sample: self._fit(sample), _CENTRES_SCHEMA
        )
        centroids_df = fitted_df.withColumn("block", explode(block_indices("blocks")))
        blocks_df = joined_df.select(*df.columns, pmod("draw", "blocks").alias("block"))
        grouped = blocks_df.groupBy("cell", "block").cogroup(
            centroids_df.groupBy("cell", "block")
        )
        return grouped.applyInArrow(
            lambda block, fitted: self._route(block, fitted), df.schema
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Hash-partition each core into half-full shards, copying its query-only rows to each."""
        is_primary = F.col("role") == HOME
        sizes_df = (
            df.filter(is_primary).groupBy("core").agg(ceil(2 * count("*") / self.size))
        )
        df = salted_join(
            df, materialize(sizes_df.toDF("core", "parts"), "cores"), "core"
        )
        parts = when(is_primary, array(pmod(xxhash64("id"), "parts")))
        df = df.withColumn("part", explode(parts.otherwise(block_indices("parts"))))
        return df.withColumn("cell", xxhash64("core", "part")).drop("part", "parts")

    def _cosine(self, multiplier: float) -> float:
        """Return the cosine of a multiple of the threshold angle, capping the angle at pi."""
        return math.cos(min(multiplier * math.acos(self.threshold), math.pi))

    def _fit(self, sample: pa.Table) -> pa.Table:
        """Fit a cell's cores (centroids of dense clusters) and its regular centroids."""
        points = extract_unit_vectors(sample.sort_by("draw"))
        fan_out = sample["children"][0].as_py()
        centroids = cluster_centres(points, fan_out)
        core_indices = []
        inside = points @ centroids.T >= self._cosine(0.5)
        unassigned = np.ones(len(points), bool)
        while (
            member_counts := inside[unassigned].sum(axis=0)
        ).max() >= _SAMPLE_PER_CENTRE // 2:
            core_indices.append(member_counts.argmax())
            unassigned &= ~inside[:, core_indices[-1]]
        cores = centroids[core_indices]
        if core_indices and unassigned.any():
            centroids = cluster_centres(
                points[unassigned], max(math.ceil(fan_out * unassigned.mean()), 4)
            )
        fitted = sample.select(["cell", "blocks"])[:1].append_column(
            "centres", [[centroids.ravel()]]
        )
        return fitted.append_column("cores", [[cores.ravel()]])

    def _route(self, block: pa.Table, fitted: pa.Table) -> pa.Table:
        """Emit each row in a block once per child cell or core it is assigned to."""
        block = block.drop_columns("block")
        if not (block.num_rows and fitted.num_rows):
            return block[:0]
        points = extract_unit_vectors(block)
        is_primary = np.asarray(block["role"]) == HOME
        shape = -1, points.shape[1]
        centroids, cores = (
            unpack_list_array(fitted[col])[0].reshape(shape)
            for col in ("centres", "cores")
        )
        child_ids = splitmix64(
            np.arange(len(centroids) + len(cores)) ^ block["cell"][0].as_py()
        )
        (nearest, second), boundary_dist = _compute_boundary_distances(
            np.asarray(block["id"]), points, centroids, child_ids
        )
        slack = np.pad(
            np.asarray(block["slack"])[:, None] - boundary_dist**2,
            ((0, 0), (0, len(cores))),
        )

        core_similarity = np.hstack(
            [np.full(boundary_dist.shape, -2), points @ cores.T]
        )
        inside = (
            core_similarity >= self._cosine(0.5) + _ROUNDING_TOLERANCE
        ) & is_primary[:, None]
        in_core = inside.any(axis=1)
        role = np.full(slack.shape, VISITOR, np.int32)
        role[
            is_primary, np.where(in_core, inside.argmax(axis=1), nearest)[is_primary]
        ] = HOME
        role[is_primary & ~in_core, second[is_primary & ~in_core]] = SPARE
        should_probe = core_similarity >= self._cosine(1.5) - _ROUNDING_TOLERANCE
        should_probe[~in_core, : len(centroids)] = (
            slack[~in_core, : len(centroids)] >= 0
        )

        row, child = np.nonzero(should_probe | (role != VISITOR))
        routed = block.take(row)
        cell = child_ids[child].view(np.int64)
        updates = {
            "cell": cell,
            "core": pa.array(cell, mask=child < len(centroids)),
            "role": role[row, child],
            "slack": np.maximum(slack[row, child], 0),
        }
        return pa.table(
            {name: updates.get(name, routed[name]) for name in block.column_names}
        )


def _compute_boundary_distances(
    ids: np.ndarray, points: np.ndarray, centroids: np.ndarray, child_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's two nearest centroids and its distance to the boundary with each cell."""
    # Add deterministic jitter to spread out points that are tied between centroids.
    jitter = splitmix64(ids.view(np.uint64)[:, None] ^ child_ids[: len(centroids)]) * (
        1e-9 / 2**64
    )
    cosines = points @ centroids.T
    ranked = np.argsort(jitter - cosines, axis=1)[:, :2]
    centroid_dist = np.sqrt(
        np.maximum(2 - 2 * centroids @ centroids.T, _ROUNDING_TOLERANCE)
    )[ranked[:, 0]]
    return (
        ranked.T,
        (np.take_along_axis(cosines, ranked[:, :1], axis=1) - cosines) / centroid_dist,
    )
