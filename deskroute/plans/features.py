"""Feature extraction stages for the training corpus, and reports for choosing the hash width."""

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import ElementwiseProduct
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode_outer,
    when,
    xxhash64,
)

from deskroute.models.corpus import Corpus
from deskroute.operators.features import (
    Hashing,
    count_tokens,
    explode_terms,
    index_labels,
    training_rows,
    with_tokens,
)
from deskroute.runtime.sizing import broadcast_if_small, create_local_df
from deskroute.runtime.workspace import new_scratch_dir
from deskroute.schemas import INT, make_schema
from deskroute.sources.tables import Tables
from deskroute.sources.versioned_table import replace_table

CANDIDATE_WIDTHS = (1_000, 10_000, 100_000)

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_SKETCH_LG_K = 15


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each training row's raw description."""
    return (
        Tables(spark, data_dir).tokenized().select("id", col("tokens").alias("words"))
    )


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies per training row and hash bucket."""
    hashing = Hashing()
    terms = explode_terms(
        hashing.apply(Tables(spark, data_dir).tokenized()), hashing.column, "id"
    )
    return terms.select("id", "bucket", col("value").cast("long").alias("term_count"))


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document frequency and IDF weight of every bucket, including unused ones."""
    hashing = Hashing()
    counts = Corpus.hashed(Tables(spark, data_dir).tokenized()).counts(hashing)
    columns = {
        "bucket": np.arange(hashing.width, dtype=np.int32),
        "doc_freq": counts.doc_freq(),
        "idf": counts.idf(),
    }
    return spark.createDataFrame(pa.table(columns))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label index and class size of each assignee."""
    return index_labels(training_rows(Tables(spark, data_dir).labeled()))


def write_features(
    df: DataFrame, output_dir: str, hashing: Hashing = Hashing()
) -> DataFrame:
    """Write training rows as ``id``, ``assignee``, ``label`` and sparse TF-IDF ``features``.

    The output schema is compatible with any Spark ML classifier.
    """
    with Corpus.hashed(with_tokens(df), [hashing], keep=["id"]).cached() as corpus:
        idf_scaler = ElementwiseProduct(
            scalingVec=corpus.counts(hashing).idf(),
            inputCol=hashing.column,
            outputCol="features",
        )
        labels = broadcast_if_small(index_labels(corpus.rows))
        features = idf_scaler.transform(corpus.rows).join(labels, "assignee")
        return replace_table(
            features.select("id", "assignee", "label", "features"), output_dir
        )


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and return it as one row per ticket and used bucket."""
    features = write_features(
        Tables(spark, data_dir).training_rows(), new_scratch_dir(spark, "features")
    )
    terms = explode_terms(features, "features", "id", "label")
    return terms.select("id", "bucket", "label", col("value").alias("weight"))


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hash collisions and the token occurrences they affect at each candidate width.

    ``masked_occurrences`` counts the occurrences of all but each bucket's most frequent token.
    """
    vocabulary = count_tokens(Tables(spark, data_dir).tokenized())
    for width in CANDIDATE_WIDTHS:
        vocabulary = Hashing(width).with_bucket(vocabulary, "token", str(width))
    bucket_stats = (
        vocabulary.unpivot(
            "occurrences", [str(w) for w in CANDIDATE_WIDTHS], "width", "bucket"
        )
        .groupBy(col("width").cast("int").alias("width"), "bucket")
        .agg(
            count("*").alias("tokens"),
            (F.sum("occurrences") - F.max("occurrences")).alias("masked"),
        )
    )
    width_stats = bucket_stats.groupBy("width").agg(
        F.sum("tokens").alias("distinct_tokens"),
        count("*").alias("used_buckets"),
        count_if(col("tokens") > 1).alias("shared_buckets"),
        F.max("tokens").alias("largest_bucket"),
        F.sum("masked").alias("masked_occurrences"),
    )
    widths = create_local_df(spark, zip(CANDIDATE_WIDTHS), make_schema(width=INT))
    return widths.join(width_stats, "width", "left").fillna(0)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tokens per assignee; the row with a null assignee covers all of them."""
    tokens = (
        Tables(spark, data_dir)
        .tokenized()
        .select("assignee", posexplode_outer("tokens").alias("position", "token"))
    )
    # Hash the tokens first, because the HLL sketch ignores empty strings.
    token_hash = when(col("token").isNotNull(), xxhash64("token"))
    assignee_stats = tokens.groupBy("assignee").agg(
        count_if(coalesce("position", lit(0)) == 0).alias("tickets"),
        count("token").alias("tokens"),
        hll_sketch_agg(token_hash, _SKETCH_LG_K).alias("sketch"),
    )
    return assignee_stats.rollup("assignee").agg(
        F.sum("tickets").alias("tickets"),
        F.sum("tokens").alias("tokens"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_tokens"),
    )
