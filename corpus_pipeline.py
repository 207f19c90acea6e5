"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the table directory that
holds the classifiers' labelled training documents. Every stage except the last preserves its input
columns, including extra ones. An empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from deskroute.llm import minhash, queries
from deskroute.runtime.sizing import repartition_if_small
from deskroute.runtime.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling.

    Null and blank texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    docs = repartition_if_small(docs)
    return queries.quality_selection(spark, sf_dir, docs).keep(docs)


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that score below the toxicity threshold, including null and empty texts."""
    return queries.toxicity_model(spark, sf_dir).drop_toxic(repartition_if_small(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id.

    Null and blank texts are never clustered.
    """
    return minhash.drop_near_duplicates(repartition_if_small(docs))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks and their positions in the packed sequences.

    A null or empty text becomes a single end-of-document token.
    """
    return queries.piece_layout(repartition_if_small(docs))


STAGES = [
    ("quality", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents in ``sf_dir``, materializing each stage's output."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
