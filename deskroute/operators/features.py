"""Feature extraction from labelled text: tokenization, feature hashing and label indexing."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, HashingTF, Tokenizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode_outer,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    struct,
    transform,
    unwrap_udt,
)
from pyspark.sql.types import StringType

from deskroute.errors import InvalidCorpus
from deskroute.functions.arrays import sparse_indices
from deskroute.functions.text import or_empty

DEFAULT_WIDTH = 10_000

# Sentinel bucket outside the feature space, emitted once per ticket so that tickets (including
# those without tokens) can be counted in the same aggregation as their terms.
TICKET_BUCKET = -1


def check_corpus_columns(labeled_df: DataFrame) -> None:
    """Raise :class:`InvalidCorpus` unless ``description`` and ``assignee`` are string columns."""
    column_types = {field.name.lower(): field.dataType for field in labeled_df.schema}
    for name in ("description", "assignee"):
        if name not in column_types:
            raise InvalidCorpus(f"the labelled table has no column '{name}'")
        if not isinstance(column_types[name], StringType):
            raise InvalidCorpus(
                f"column '{name}' must be text, not {column_types[name].simpleString()}"
            )


def training_rows(labeled_df: DataFrame) -> DataFrame:
    """Return rows with an assignee. Null descriptions become empty; others are unchanged."""
    check_corpus_columns(labeled_df)
    assigned_df = labeled_df.filter(col("assignee").isNotNull())
    return assigned_df.withColumn("description", or_empty("description"))


def with_tokens(frame: DataFrame) -> DataFrame:
    """Add ``tokens`` by lowercasing the description and splitting on each ASCII whitespace character.

    Only trailing empty tokens are dropped. Empty text produces one empty token.
    """
    return Tokenizer(inputCol="description", outputCol="tokens").transform(
        frame.drop("tokens")
    )


@dataclass(frozen=True)
class Hashing:
    """Feature hashing of tokens into ``width`` buckets with MurmurHash3; needs no vocabulary.

    ``legacy`` selects the hash variant that Spark ML used before version 3. Models trained on
    those versions require it.
    """

    width: int = DEFAULT_WIDTH
    legacy: bool = False

    @property
    def column(self) -> str:
        """The term frequency column name, unique per configuration so several can coexist."""
        return f"{'legacy_' if self.legacy else ''}terms_{self.width}"

    def apply(self, frame: DataFrame) -> DataFrame:
        """Add the sparse term frequency vector for ``tokens``, unless it already exists."""
        if self.column in frame.columns:
            return frame
        return self._count(frame, "tokens", self.column)

    def with_bucket(
        self, frame: DataFrame, token_col: str, output_col: str = "bucket"
    ) -> DataFrame:
        """Add the hash bucket index for a column with one token per row."""
        hashed_df = self._count(
            frame.withColumn("alone", array(token_col)), "alone", output_col
        )
        return hashed_df.withColumn(output_col, sparse_indices(output_col)[0]).drop(
            "alone"
        )

    def _count(self, frame: DataFrame, tokens_col: str, output_col: str) -> DataFrame:
        if not self.legacy:
            hasher = HashingTF(
                numFeatures=self.width, inputCol=tokens_col, outputCol=output_col
            )
            return hasher.transform(frame)
        # Spark SQL's hash() still uses the legacy variant, so derive bucket ids from it and count them.
        bucket_ids = transform(
            tokens_col, lambda t: pmod(F.hash(t), lit(self.width)).cast("string")
        )
        vectorizer = _build_index_vectorizer(frame.sparkSession, self.width)
        vectorizer.setInputCol("bucket_numbers").setOutputCol(output_col)
        return vectorizer.transform(
            frame.withColumn("bucket_numbers", bucket_ids)
        ).drop("bucket_numbers")


def _build_index_vectorizer(spark: SparkSession, size: int) -> CountVectorizerModel:
    """Build a vectorizer for "0", "1", etc., avoiding ``from_vocabulary``'s JVM call per term."""
    vocabulary = spark._jvm.java.util.regex.Pattern.compile(" ").split(
        " ".join(map(str, range(size)))
    )
    return CountVectorizerModel(
        spark._jvm.org.apache.spark.ml.feature.CountVectorizerModel(vocabulary)
    )


def explode_terms(
    frame: DataFrame,
    vector_col: str,
    *keep_cols: str,
    extra_buckets: tuple[int, ...] = (),
) -> DataFrame:
    """Explode a sparse vector into ``bucket`` and ``value`` rows, retaining ``keep_cols``.

    Each input row also produces one row with value 1 for each of ``extra_buckets``.
    """
    buckets_expr = (
        f"concat(entries.indices, array({', '.join(map(str, extra_buckets))}))"
    )
    return (
        frame.select(*keep_cols, unwrap_udt(vector_col).alias("entries"))
        .selectExpr(
            *keep_cols,
            "entries.values",
            f"posexplode({buckets_expr}) AS (position, bucket)",
        )
        .selectExpr(
            *keep_cols, "bucket", "coalesce(get(values, position), 1D) AS value"
        )
    )


def count_terms(frame: DataFrame, hashing: Hashing, *by: str) -> DataFrame:
    """Compute ``term_count`` and ``doc_freq`` per group and bucket, including :data:`TICKET_BUCKET`.

    The counts are additive across batches and corpus splits. Output size does not grow with the
    ticket count, and partial aggregation prevents a dominant assignee from causing skew.
    """
    return _count_entries(hashing.apply(frame), hashing.column, *by)


def count_terms_per_hashing(
    frame: DataFrame, hashings: Sequence[Hashing], *by: str
) -> DataFrame:
    """Compute :func:`count_terms` for all ``hashings`` in one pass; ``hashing`` holds the index."""
    for hashing in hashings:
        frame = hashing.apply(frame)
    vectors = posexplode(array(*(hashing.column for hashing in hashings)))
    stacked_df = frame.select(*by, vectors.alias("hashing", "terms"))
    return _count_entries(stacked_df, "terms", "hashing", *by)


def _count_entries(frame: DataFrame, vector_col: str, *by: str) -> DataFrame:
    terms_df = explode_terms(frame, vector_col, *by, extra_buckets=(TICKET_BUCKET,))
    return terms_df.groupBy(*by, "bucket").agg(
        F.sum("value").cast("long").alias("term_count"), count("*").alias("doc_freq")
    )


def roll_up_counts(counts_df: DataFrame, *by: str) -> DataFrame:
    """Sum the output of :func:`count_terms` into coarser groups."""
    return counts_df.groupBy(*by, "bucket").agg(
        F.sum("term_count").alias("term_count"), F.sum("doc_freq").alias("doc_freq")
    )


def count_tokens(frame: DataFrame, *by: str) -> DataFrame:
    """Count the ``occurrences`` of each ``token`` per group."""
    tokens_df = frame.select(*by, explode_outer("tokens").alias("token")).dropna(
        subset="token"
    )
    return tokens_df.groupBy(*by, "token").agg(count("*").alias("occurrences"))


def top_token_per_bucket(frame: DataFrame, hashing: Hashing, *by: str) -> DataFrame:
    """Return the most frequent ``token`` and its count per group and bucket.

    Ties are broken by token in ascending order.
    """
    counts_df = hashing.with_bucket(count_tokens(frame, *by), "token")
    sort_key = struct(-col("occurrences"), "token")
    return counts_df.groupBy(*by, "bucket").agg(
        min_by("token", sort_key).alias("token"),
        F.max("occurrences").alias("occurrences"),
    )


def index_labels(frame: DataFrame) -> DataFrame:
    """Return a zero-based label per assignee, ordered by ``tickets`` descending, then by name."""
    counts_df = frame.groupBy("assignee").agg(count("*").alias("tickets"))
    window = Window.orderBy(desc("tickets"), "assignee")
    return counts_df.select(
        "assignee", (row_number().over(window) - 1).alias("label"), "tickets"
    )
