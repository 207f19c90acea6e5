"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    sequence,
    try_subtract,
    xxhash64,
)

from deskroute.llm.texts import select_id_and_text


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a lookup array from a single literal, regardless of the number of entries."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def block_indices(num_blocks: Column | str) -> Column:
    """Return the indices 0 to ``num_blocks - 1``. ``num_blocks`` must be at least 1."""
    return sequence(lit(0), try_subtract(num_blocks, lit(1)))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and a binary ``label`` for up to ``max_rows`` documents, sampled by id hash.

    Labels other than 0 and 1 are treated as missing. A document with multiple labels gets the
    highest. The sampled ids are small enough to broadcast, so only the sampled texts are shuffled.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col(label_col).cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col(label_col).cast("int")).alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = select_id_and_text(documents).join(broadcast(sampled_labels), "doc_id")
    return (
        texts.groupBy("doc_id", "label").agg(F.max("text").alias("text")).drop("doc_id")
    )
