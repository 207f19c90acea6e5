"""Readers for the ticket tables and feeds."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deskroute import schemas
from deskroute.operators.cleaning import StopList
from deskroute.operators.features import training_rows, with_tokens
from deskroute.runtime.files import Location
from deskroute.runtime.sizing import repartition_if_small

_BATCH_BYTES_PER_CORE = 2**30


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    return spark.read.format(file_format).schema(schema).load(path)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a directory or a single file as a streaming DataFrame.

    A large backlog is split into micro-batches so that a restart does not reprocess all of it.
    ``options`` are passed to Spark's file source.
    """
    max_batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    if "maxFilesPerTrigger" not in options:
        options = {"maxBytesPerTrigger": str(max_batch_bytes), **options}
    source_path = _single_file_glob(path) if Location(spark, path).is_file() else path
    stream_df = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(source_path)
    )
    return repartition_if_small(
        stream_df, like=read_files(spark, path, schema, file_format)
    )


def read_stop_list(spark: SparkSession, path: str) -> StopList:
    """Read stop words from a Parquet table's ``word`` column or a ``.txt`` file (one per line)."""
    file_format = "text" if path.endswith(".txt") else "parquet"
    return StopList.from_table(
        read_files(spark, path, schemas.STOP_WORD_SCHEMA, file_format)
    )


def _single_file_glob(file_path: str) -> str:
    """Return a glob matching only this file, as the file source requires a directory or glob."""
    return re.sub(r"[^/]+$", r"{\g<0>}", file_path)


class Tables:
    """Reader for a directory of tables, each stored as a ``NAME.parquet`` file or directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_files(self.spark, self.path(name), schemas.TABLE_SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        return stream_files(self.spark, self.path(name), schemas.TABLE_SCHEMAS[name])

    def labeled(self) -> DataFrame:
        """Read the labeled table with its stored schema so that its columns can be validated."""
        return self.spark.read.parquet(self.path("labeled_tickets"))

    def labeled_version(self) -> frozenset[tuple[str, int, int]]:
        """Return a fingerprint of the labeled table that detects added, removed or rewritten files."""
        paths = self.read("labeled_tickets").inputFiles()
        files = (Location(self.spark, unquote(path)) for path in paths)
        return frozenset((file.path, file.size(), file.modified()) for file in files)

    def training_rows(self) -> DataFrame:
        return training_rows(repartition_if_small(self.labeled()))

    def tokenized(self) -> DataFrame:
        """Return the training rows with a ``tokens`` column."""
        return with_tokens(self.training_rows())

    def incoming(self) -> DataFrame:
        """Read the incoming tickets, repartitioning small inputs for text processing."""
        return repartition_if_small(self.read("incoming_tickets"))

    def stop_list(self) -> StopList:
        return read_stop_list(self.spark, self.path("stop_words"))
