"""Learning curve and label conflict reports for prioritizing labelling effort."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    conv,
    count,
    left,
    length,
    lit,
    md5,
    min_by,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from deskroute.models.corpus import Corpus, Split
from deskroute.models.naive_bayes import NaiveBayes
from deskroute.models.validation import fold_by_id, held_out_counts
from deskroute.operators.cleaning import with_clean_words
from deskroute.operators.metrics import compute_weighted_metrics
from deskroute.runtime.sizing import create_local_df
from deskroute.schemas import DOUBLE, INT, LONG, make_schema
from deskroute.sources.tables import Tables

# Number of times the training set is halved to get the learning curve's smallest subset.
NUM_HALVINGS = 5

_TEST_FOLD = 0


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out metrics as the training set doubles, to show whether more labels would help.

    The first cross-validation fold is held out, and the default model is trained on 1/32, 1/16 and
    so on up to all remaining rows. The subsets are nested, so one counting pass fits every model.
    A ``share`` with no training rows is omitted. The result is empty if the test fold is empty.
    """
    part = when(fold_by_id() == _TEST_FOLD, _TEST_FOLD).otherwise(
        _first_training_step()
    )
    corpus = Corpus.hashed(Tables(spark, data_dir).tokenized(), part=part).written()
    splits_by_share = {
        2.0
        ** (step - NUM_HALVINGS): Split(
            frozenset(range(1, step + 2)), ties_by_corpus=True
        )
        for step in range(NUM_HALVINGS + 1)
    }
    models = NaiveBayes().fit_each(corpus, splits_by_share)
    training_sizes = [
        (candidate, share, sum(model.class_sizes.values()))
        for candidate, (share, model) in enumerate(models.items())
    ]
    candidates = [{_TEST_FOLD: model} for model in models.values()] or [{}]
    steps_df = create_local_df(
        spark,
        training_sizes,
        make_schema(candidate=INT, share=DOUBLE, training_rows=LONG),
    )
    return (
        compute_weighted_metrics(held_out_counts(corpus.rows, candidates), "candidate")
        .join(steps_df, "candidate")
        .withColumnRenamed("tickets", "test_rows")
        .select("share", "training_rows", "test_rows", "accuracy", "weighted_f_measure")
    )


def _first_training_step() -> Column:
    """Return the first learning curve step (1-based) that includes a row, from a hash of its id."""
    hash_prefix = left(md5(col("id").cast("string")), lit(8))
    sample_bucket = conv(hash_prefix, 16, 10).cast("long") % 2**NUM_HALVINGS
    return when(sample_bucket == 0, 1).otherwise(1 + length(F.bin(sample_bucket)))


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned descriptions with multiple assignees, which no model can always route correctly.

    Returns one row per text, identified by ``first_id``. Majority ties are broken by ascending
    assignee name. ``words`` is 0 for tickets that are empty after cleaning. Only hashes of the
    texts are shuffled, after map-side partial aggregation.
    """
    tables = Tables(spark, data_dir)
    hashed_df = with_clean_words(tables.training_rows(), tables.stop_list()).select(
        "id",
        "assignee",
        unhex(sha2(array_join("words", " "), 256)).alias("digest"),
        size("words").alias("words"),
    )
    label_counts_df = hashed_df.groupBy("digest", "words", "assignee").agg(
        count("*").alias("votes"), F.min("id").alias("id")
    )
    return (
        label_counts_df.groupBy("digest", "words")
        .agg(
            F.min("id").alias("first_id"),
            F.sum("votes").alias("tickets"),
            count("*").alias("assignees"),
            min_by("assignee", struct(-col("votes"), "assignee")).alias(
                "majority_assignee"
            ),
            F.max("votes").alias("majority_tickets"),
        )
        .filter(col("assignees") > 1)
        .select(
            "first_id",
            "words",
            "tickets",
            "assignees",
            "majority_assignee",
            "majority_tickets",
        )
    )
