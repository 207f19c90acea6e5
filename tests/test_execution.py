"""Tests for job execution: scans, shuffles and recovery from task failures."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, pmod

from deskroute.models.corpus import Corpus, Split
from deskroute.models.naive_bayes import NaiveBayes
from deskroute.models.tree_growth import RandomForest
from deskroute.operators.features import Hashing
from deskroute.operators.history import get_latest_messages
from deskroute.operators.ordering import exclude_keys
from deskroute.operators.routing import route
from deskroute.plans import (
    cleaning,
    dispatch,
    dispatch_sql,
    monitoring,
    quality,
    releases,
)
from deskroute.plans.routing import fit_default_model
from deskroute.runtime import limits
from deskroute.runtime.sizing import repartition_if_small
from deskroute.runtime.workspace import materialize
from deskroute.sources.tables import Tables
from tests.awkward import make_message, make_simple_corpus
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_formatted_plan,
    rows_of,
    sample_dir,
    session_settings,
    write_tables,
)


def scanned_columns(df) -> list[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_formatted_plan(df))
    return [re.sub(r":\w+", "", schema) for schema in schemas]


def test_routing_uses_single_scan_without_shuffle_or_python_udfs(spark, awkward):
    tables = Tables(spark, awkward)
    routed_df = route(
        tables.read("incoming_tickets"), fit_default_model(tables), tables.stop_list()
    )
    filtered_df = routed_df.filter("reporter = 'desk'").select("id", "probability")
    assert not re.search("Exchange|Python", get_formatted_plan(filtered_df))
    assert "EqualTo(reporter,desk)" in get_formatted_plan(filtered_df)
    assert scanned_columns(filtered_df) == ["id,reporter,description"]


@pytest.mark.parametrize(
    "job",
    [
        dispatch.explain_routing,
        dispatch.review_queue,
        dispatch.top_assignee_candidates,
        monitoring.assignee_overrides,
        releases.model_release_diff,
        releases.release_scorecard,
    ],
)
def test_description_is_cleaned_only_once(spark, awkward, job):
    assert get_formatted_plan(job(spark, awkward)).count("split(") == 1


def test_explain_routing_scales_partitions_with_text_size_and_matches_sql(
    spark, tmp_path
):
    messages = [
        make_message(n % 60, n % 60, "leak pipe pressure".ljust(100)) for n in range(64)
    ]
    data_dir = write_tables(
        tmp_path, labeled_tickets=make_simple_corpus(), incoming_tickets=messages
    )
    with session_settings(spark, {"spark.deskroute.maxTaskTextBytes": 500}):
        explanations_df = dispatch.explain_routing(spark, data_dir)
    assert explanations_df.rdd.getNumPartitions() == 13
    assert_matches_sql(explanations_df, dispatch_sql.EXPLAIN_ROUTING, data_dir)


def test_quality_reports_prune_ticket_text_columns(spark, awkward):
    assert scanned_columns(quality.weighted_metrics(spark, awkward)) == [
        "message_id,sent_at,ticket_id,ticket<assignee>,probability",
        "id,assignee",
    ]


def test_ticket_rows_are_pre_aggregated_before_every_shuffle(spark, awkward):
    tables = Tables(spark, awkward)
    updates_df = tables.read("ticket_updates").withColumnRenamed("ticket_id", "id")
    unmatched_df = exclude_keys(
        get_latest_messages(tables.read("incoming_tickets")), updates_df, "id"
    )
    shuffle_inputs = re.findall(
        r"- Exchange \(\d+\)\s+[ :]*\+- (\w+)", get_formatted_plan(unmatched_df)
    )
    assert shuffle_inputs and all(node.endswith("Aggregate") for node in shuffle_inputs)


def test_word_counts_are_pre_aggregated_before_every_shuffle(spark, awkward):
    plan = get_formatted_plan(cleaning.stop_word_usage(spark, awkward))
    shuffle_inputs = re.findall(r"- Exchange \(\d+\)\s+[ :]*\+- (\w+)", plan)
    assert shuffle_inputs and all(node.endswith("Aggregate") for node in shuffle_inputs)


def test_join_based_scoring_of_oversized_model_matches_in_memory_scoring(
    spark, awkward
):
    tables = Tables(spark, awkward)
    learner = NaiveBayes(Hashing(64))
    with session_settings(spark, {limits.MAX_TASK_WEIGHTS.setting: 100}):
        large_model = learner.fit(tables.training_rows())
    assert large_model.weights_per_task == 0
    scored_df = large_model.in_memory().scores(
        large_model.scores(tables.tokenized(), "joined"), "direct"
    )
    for row in rows_of(scored_df.select("joined", "direct")):
        assert row["joined"] == pytest.approx(row["direct"], rel=1e-12)


def test_distributed_counts_support_any_number_of_parts(spark, awkward):
    def compute_counts():
        corpus = Corpus.hashed(
            Tables(spark, awkward).tokenized(), part=pmod("id", lit(40))
        )
        return corpus.counts(Hashing())

    def get_marginals(term_counts):
        split = Split(frozenset(range(25)))
        return (
            term_counts.parts(split),
            term_counts.class_sizes(split),
            term_counts.idf(split).tolist(),
        )

    with session_settings(
        spark, {limits.MAX_COUNT_CELLS.setting: 5, limits.MAX_CONTROL_ROWS.setting: 5}
    ):
        distributed_marginals = get_marginals(compute_counts())
    assert distributed_marginals == get_marginals(compute_counts())


def test_single_pass_counts_match_separate_passes_for_all_hashings(spark, awkward):
    hashings = [Hashing(7), Hashing(64), Hashing(64, legacy=True)]
    tokens_df = (
        Tables(spark, awkward)
        .tokenized()
        .selectExpr("assignee", "tokens", "int(id % 2) part")
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    single_pass_corpus = Corpus(tokens_df.mapInArrow(count_rows, tokens_df.schema))
    single_pass_corpus.count_together(hashings)
    for hashing in hashings:
        assert_same_rows(
            single_pass_corpus.counts(hashing).table,
            Corpus(tokens_df).counts(hashing).table,
        )
    assert rows_read.value == tokens_df.count()


def test_new_assignee_during_training_raises(spark, awkward):
    full_corpus = Corpus.hashed(Tables(spark, awkward).tokenized())
    corpus = Corpus(full_corpus.rows.filter("assignee <> 'parks'"))
    corpus.counts(Hashing())
    corpus.rows = full_corpus.rows
    with pytest.raises(Exception, match="changed during training"):
        corpus.numbered(Hashing()).collect()


def test_repartitions_only_scans_that_underutilize_cores(spark, awkward):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = materialize(spark.range(0, 100_000 * cores, 1, cores), "wide")
    tiny_df = Tables(spark, awkward).labeled()
    assert (
        repartition_if_small(partitioned_df) is partitioned_df
        and repartition_if_small(tiny_df) is tiny_df
    )
    assert Tables(spark, sample_dir("sf0.01")).incoming().rdd.getNumPartitions() == min(
        cores, 3
    )


@pytest.mark.parametrize(
    "learner",
    [NaiveBayes(Hashing(64)), RandomForest(Hashing(64), max_depth=2, trees=3)],
    ids=repr,
)
def test_task_retries_do_not_change_model(spark, awkward, learner):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this task is failed on purpose")

    train_df = (
        Tables(spark, awkward).training_rows().select("id", "description", "assignee")
    )
    flaky_df = train_df.repartition(3).mapInArrow(
        fail_on_first_attempt, train_df.schema
    )
    retried_model = learner.fit(flaky_df)
    baseline_model = learner.fit(train_df)
    assert rows_of(retried_model.parameters(spark)) == rows_of(
        baseline_model.parameters(spark)
    )
