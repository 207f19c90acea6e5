"""Bootstrap resampling of a confusion matrix."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode, xxhash64


def resample(confusion_df: DataFrame, num_resamples: int, seed: int = 0) -> DataFrame:
    """Return the original matrix as ``resample`` 0, plus ``num_resamples`` bootstrap resamples.

    Sampling each ticket Poisson(1) times gives a cell of n tickets a Poisson(n) count. Cells are
    therefore resampled directly, at a cost independent of the number of tickets. Each cell has its
    own seed, so results are deterministic across task retries.
    """

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, seeds = batch["size"].to_numpy(), batch["seed"].to_numpy().view(
                np.uint64
            )
            sampled_counts = [
                np.append(
                    size, np.random.default_rng(cell_seed).poisson(size, num_resamples)
                )
                for size, cell_seed in zip(sizes, seeds, strict=True)
            ]
            yield batch.append_column(
                "drawn", pa.array(sampled_counts, pa.list_(pa.int64()))
            )

    key_cols = ("assignee", "predicted_assignee")
    seeded_df = confusion_df.select(
        *key_cols,
        col("tickets").alias("size"),
        xxhash64(lit(seed), *key_cols).alias("seed")
    )
    schema = seeded_df.withColumn("drawn", lit(None).cast("array<bigint>")).schema
    return (
        seeded_df.mapInArrow(resample_partition, schema)
        .select(*key_cols, posexplode("drawn").alias("resample", "tickets"))
        .filter(col("tickets") > 0)
    )
