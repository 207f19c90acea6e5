"""Imported Spark ML pipelines must produce the same predictions as in Spark ML."""

import json

import pytest
from pyspark.ml import Pipeline, PipelineModel, classification
from pyspark.ml.feature import IDF, HashingTF, StringIndexer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col

from deskroute.errors import DeskrouteError, ModelNotFound
from deskroute.schemas import TICKET_SCHEMA
from deskroute.sources.legacy_models import import_model
from tests.awkward import make_simple_corpus
from tests.support import make_df, rows_of

CLASSIFIERS = {
    "naive-bayes": lambda: classification.NaiveBayes(),
    "decision-tree": lambda: classification.DecisionTreeClassifier(seed=1),
    "random-forest": lambda: classification.RandomForestClassifier(numTrees=3, seed=1),
    "one-vs-rest": lambda: classification.OneVsRest(
        classifier=classification.LogisticRegression(maxIter=3)
    ),
}


def mark_stage_as_spark_2_0(stage_dir) -> None:
    """Mark a saved stage as written by Spark 2.0, which makes Spark ML use that version's hash."""
    (part_file,) = (stage_dir / "metadata").glob("part-*")
    part_file.write_text(
        json.dumps({**json.loads(part_file.read_text()), "sparkVersion": "2.0.0"})
    )
    part_file.with_name(f".{part_file.name}.crc").unlink()


@pytest.mark.parametrize(
    ("algorithm", "from_spark_2"),
    [
        ("naive-bayes", True),
        ("decision-tree", True),
        ("random-forest", False),
        ("one-vs-rest", False),
    ],
)
def test_imported_model_matches_spark_ml(spark, tmp_path, algorithm, from_spark_2):
    hasher = training_hasher = HashingTF(
        numFeatures=97, inputCol="tokens", outputCol="terms"
    )
    if from_spark_2:
        hasher.save(str(tmp_path / "hasher"))
        mark_stage_as_spark_2_0(tmp_path / "hasher")
        training_hasher = HashingTF.load(str(tmp_path / "hasher"))
    stages = [
        StringIndexer(inputCol="assignee", outputCol="label"),
        Tokenizer(inputCol="description", outputCol="tokens"),
        training_hasher,
        IDF(inputCol="terms", outputCol="features"),
        CLASSIFIERS[algorithm](),
    ]
    spark_ml_model = Pipeline(stages=stages).fit(
        make_df(spark, make_simple_corpus(), TICKET_SCHEMA).coalesce(1)
    )
    model_dir = tmp_path / "model"
    PipelineModel(
        [*spark_ml_model.stages[:2], hasher, *spark_ml_model.stages[3:]]
    ).save(str(model_dir / "bestModel"))
    if from_spark_2:
        mark_stage_as_spark_2_0(model_dir / "bestModel" / "stages" / f"2_{hasher.uid}")

    imported_model = import_model(spark, str(model_dir))
    assert (imported_model.algorithm, imported_model.hashing.legacy) == (
        algorithm,
        from_spark_2,
    )
    predictions_df = imported_model.predict(
        spark_ml_model.transform(
            make_df(spark, make_simple_corpus(seed=2), TICKET_SCHEMA)
        ),
        "ours",
    )
    for row in rows_of(predictions_df.select("prediction", "ours")):
        assert (
            row["ours"]["assignee"]
            == spark_ml_model.stages[0].labels[int(row["prediction"])]
        )
    if "probability" in predictions_df.columns:
        probability_diff = F.abs(
            array_max(vector_to_array("probability")) - col("ours.probability")
        )
        assert predictions_df.agg(F.max(probability_diff)).first()[0] < 1e-9


def test_import_rejects_missing_and_unsupported_models(spark, tmp_path):
    with pytest.raises(ModelNotFound):
        import_model(spark, str(tmp_path))
    PipelineModel([Tokenizer(inputCol="a", outputCol="b")]).save(
        str(tmp_path / "other")
    )
    with pytest.raises(DeskrouteError, match="not a pipeline over hashed TF-IDF"):
        import_model(spark, str(tmp_path / "other"))
