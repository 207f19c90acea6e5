"""Queries that run each corpus operator on a full table with its default settings.

The data directory holds ``documents``, ``embeddings``, ``pages`` and ``labels`` as
``NAME.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    size,
)
from pyspark.sql.types import StructType

from deskroute.llm import packing, quality, sentence_pieces, sharding, toxicity
from deskroute.llm.embedding_dedup import near_duplicate_vectors
from deskroute.llm.frames import labelled_sample
from deskroute.llm.license_markup import compile_template
from deskroute.llm.license_texts import common_licenses
from deskroute.llm.licenses import scan_licenses
from deskroute.llm.minhash import near_duplicates
from deskroute.llm.piece_lattice import Vocabulary
from deskroute.llm.tokenizing import tokenize
from deskroute.llm.toxicity_training import train_toxicity
from deskroute.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from deskroute.runtime.sizing import create_local_df, repartition_if_small
from deskroute.runtime.workspace import materialize, new_scratch_dir

SHARDS = 24

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Maximum number of labelled documents used to train each classifier.
TOXICITY_SAMPLE = 16_000
QUALITY_SAMPLE = 50_000

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

# Phrases that suggest a license anywhere in a document, mapped to their labels.
LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine threshold 0.93), cluster and keep flag."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 size-balanced shards; ``slot`` is the position within the shard."""
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id", sharding.record_size().alias("size"), checksum.alias("text_crc32")
    )
    records = materialize(records, "record-sizes")
    loads = sharding.SlotLoads.measure(records, col("size"))
    slot_map = sharding.SlotMapStore(
        spark, new_scratch_dir(spark, "slot-map")
    ).rebalance(loads, SHARDS)
    return records.withColumns(
        {
            "law": lit("bytes"),
            "shard": slot_map.shard(),
            "slot": slot_map.position(loads, "size", "text_crc32"),
            "grown_shard": lit(None).cast("int"),
            "virtual_slot": sharding.virtual_slot(len(slot_map.owners)),
            "map_version": lit(slot_map.version),
        }
    )


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out from toxicity training."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    documents = read_table(spark, data_dir, "documents")
    return train_toxicity(labelled_sample(documents, labels, "toxic", TOXICITY_SAMPLE))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    score = toxicity_model(spark, data_dir).score().alias("score")
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    scored = documents.select("doc_id", held_out().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching URL rule and verdict for each page. Unmatched pages are allowed."""
    schema = StructType.fromDDL("host string, path string, verdict string")
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), create_local_df(spark, URL_RULES, schema)
    )


def quality_selection(
    spark: SparkSession, data_dir: str, raw: DataFrame
) -> quality.Selection:
    """Resample ``raw`` to resemble the documents in ``data_dir`` labelled as high quality."""
    positive_labels = read_table(spark, data_dir, "labels").filter("quality = 1")
    documents = read_table(spark, data_dir, "documents")
    target = labelled_sample(documents, positive_labels, "quality", QUALITY_SAMPLE)
    return quality.resample(raw, quality.fit_importance(target, raw))


def quality_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log importance weight, sampling key and keep flag."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    return quality_selection(spark, data_dir, documents).decisions()


def best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best SentencePiece segmentations and a round-trip flag."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    return sentence_pieces.encode(
        documents, Vocabulary.load(resolve_tokenizer_path(PIECE_MODEL))
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize license phrase and template matches per document; ``score`` is their coverage."""
    phrases = [
        compile_template(text, label, text) for text, label in LICENSE_PHRASES.items()
    ]
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    scanned = scan_licenses(documents, phrases + common_licenses())
    phrase_matches = F.filter(
        "matches", lambda match: match.template.isin(*LICENSE_PHRASES)
    )

    def format_labels(column: str) -> Column:
        return array_join(array_sort(array_distinct(column)), ",")

    return scanned.withColumn("base", phrase_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        col("coverage").alias("score"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (Jaccard threshold 0.75) and keep flag."""
    return near_duplicates(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )


def piece_layout(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the packed sequences and a checksum of its ids."""
    tokens = tokenize(
        documents,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    pieces = packing.split_into_pieces(tokens, SEQUENCE_TOKENS).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_pieces_to_sequences(pieces, SEQUENCE_TOKENS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens, returning one row per piece."""
    return piece_layout(repartition_if_small(read_table(spark, data_dir, "documents")))
