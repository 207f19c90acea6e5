"""Tests for the operators on the sample tables and for the four-stage corpus pipeline."""

import duckdb
import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from deskroute.llm import queries, queries_sql
from deskroute.llm.frames import labelled_sample
from deskroute.runtime.workspace import materialize
from tests.llm.corpus import documents, table, with_clashing_columns
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.document_near_duplicates, queries_sql.DOCUMENT_NEAR_DUPLICATES),
        (queries.license_labels, queries_sql.LICENSE_PHRASE_POSITIONS),
    ],
    ids=["urls", "near_duplicates", "licenses"],
)
def test_results_match_sql(spark, sample, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = query(spark, sample).select(*expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_held_out_labels_are_predicted_without_leakage(spark, sample, tmp_path):
    labels = queries.read_table(spark, sample, "labels")
    scored = materialize(queries.toxicity_scores(spark, sample), "scores")
    held_out = scored.where("held_out").join(labels, "doc_id").toPandas()
    assert (held_out["predicted"] == held_out["toxic"]).mean() >= 0.94

    flipped_label = when(queries.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    text_df = queries.read_table(spark, sample, "documents").select("doc_id", "text")
    text_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scored)


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    input_df = with_clashing_columns(documents(spark, [None, "b", "c", "d", "e"]))
    rows = [(0, 0), (1, 0), (1, 1), (2, None), (3, 7), (None, 1)]
    labels = table(spark, rows, "doc_id long, toxic int")
    sampled_df = labelled_sample(input_df.union(input_df), labels, "toxic", 10)
    assert sorted(sampled_df.select("text", "label").collect()) == [("", 0), ("b", 1)]
    assert labelled_sample(input_df, labels, "toxic", 1).count() == 1


def test_pipeline_stages_filter_bad_documents_and_retain_clean_ones(spark, sample):
    docs = queries.read_table(spark, sample, "documents")
    labels = queries.read_table(spark, sample, "labels").toPandas().set_index("doc_id")
    invalid_df = table(
        spark, [(-1, None), (-2, ""), (None, None)], "doc_id long, text string"
    )
    docs = with_clashing_columns(
        docs.union(docs).unionByName(invalid_df, allowMissingColumns=True)
    )
    columns, retained_ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, sample), name)
        retained_ids[name] = [row.doc_id for row in docs.select("doc_id").collect()]

    def get_retention_rate(stage: str, label_subset) -> float:
        return label_subset.index.isin(retained_ids[stage]).mean()

    assert get_retention_rate("quality", labels.query("quality == 1")) >= 0.99
    assert get_retention_rate("quality", labels.query("quality == 0")) <= 0.05
    assert not {-1, -2, None} & set(retained_ids["quality"])
    assert (
        get_retention_rate("toxicity", labels.query("quality == 1 and toxic == 0"))
        >= 0.98
    )
    assert get_retention_rate("toxicity", labels.query("toxic == 1")) <= 0.08
    assert len(set(retained_ids["near_duplicates"])) == len(
        retained_ids["near_duplicates"]
    )
    assert (
        0.8
        < len(retained_ids["near_duplicates"]) / len(set(retained_ids["toxicity"]))
        < 0.95
    )
    assert set(retained_ids["packing"]) == set(retained_ids["near_duplicates"])


def test_pipeline_runs_on_empty_tables(spark, sample, tmp_path):
    for name in ("documents", "labels"):
        queries.read_table(spark, sample, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.collect() == [] and "sequence_id" in packed.columns
