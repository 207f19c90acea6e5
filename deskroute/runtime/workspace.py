"""Scratch directories on the cluster's shared storage."""

import re

from pyspark.sql import DataFrame, SparkSession

from deskroute.errors import DeskrouteError
from deskroute.runtime.files import unique_name

SHARED_DIR_CONF = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    It may be unset only in local mode, where it defaults to Spark's warehouse directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise DeskrouteError(
            f"set {SHARED_DIR_CONF} to a folder that all executors share"
        )
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/deskroute/{unique_name(prefix)}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the shared directory as Parquet and read it back.

    Use this for results that are read more than once. Unlike a cache, it survives executor loss,
    and downstream steps get column pruning and accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
