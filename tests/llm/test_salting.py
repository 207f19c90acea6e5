from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from deskroute.llm.salting import MAX_ROWS_PER_KEY, SaltedKey, salted_join
from deskroute.runtime.workspace import materialize
from tests.support import session_settings

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame where a third of the rows have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 <> 1 THEN id END AS key"
    return spark.range(num_rows).selectExpr("id", key_expr)


def max_partition_size(df) -> int:
    partition_sizes = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    return partition_sizes.agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "least_key", [0, 2], ids=["busy_key_listed", "busy_key_missing"]
)
def test_salted_join_matches_unsalted_join(spark, how, least_key):
    skewed_df = make_skewed_df(spark, 600)
    lookup_df = spark.range(2 * least_key, 400).selectExpr(
        "id DIV 2 AS key", "id AS value"
    )
    with session_settings(spark, {MAX_ROWS_PER_KEY.setting: 20}):
        salted_df = salted_join(skewed_df, lookup_df, "key", how)
    unsalted_df = skewed_df.join(lookup_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert Counter(salted_df.collect()) == Counter(unsalted_df.collect())


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = make_skewed_df(spark, 60_000)
    lookup_df = spark.range(60_000).toDF("key")
    with session_settings(spark, {**SHUFFLE_JOIN_CONF, MAX_ROWS_PER_KEY.setting: 256}):
        assert max_partition_size(skewed_df.join(lookup_df, "key")) > 20_000
        assert max_partition_size(salted_join(skewed_df, lookup_df, "key")) < 10_000


def test_small_uniform_and_empty_tables_have_no_hot_keys(spark):
    small_df = materialize(make_skewed_df(spark, 600), "rows")
    assert SaltedKey.measure(small_df, "key").busy is None
    with session_settings(spark, {MAX_ROWS_PER_KEY.setting: 20}):
        assert SaltedKey.measure(small_df, "key").busy.collect() == [(0, 10)]
        assert SaltedKey.measure(small_df, "id").busy is None
        assert SaltedKey.measure(small_df.limit(0), "key").busy is None
