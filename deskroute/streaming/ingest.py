"""Ingest the ticket stream into a table partitioned by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, trim, when
from pyspark.sql.types import StructField, StructType

from deskroute.operators.ordering import exclude_keys
from deskroute.runtime.files import Location
from deskroute.schemas import INCOMING_TICKET_SCHEMA, TEXT, TICKET_SCHEMA, make_schema
from deskroute.sources.tables import stream_files
from deskroute.sources.versioned_table import VersionedTable
from deskroute.streaming.journal import Journal

_UNREADABLE = "unreadable_line"
_ROWS_PER_TASK = 1_000_000


def read_json_ticket_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read a directory of JSON Lines files as a stream of incoming tickets.

    A line is corrupt if a field has the wrong type or ``message_id`` or ``received_at`` is missing.
    Its ticket columns are null and the raw text is kept in ``unreadable_line``.
    """
    schema = StructType([*INCOMING_TICKET_SCHEMA, StructField(_UNREADABLE, TEXT)])
    lines = stream_files(spark, source_dir, make_schema(line=TEXT), "text").filter(
        trim("line") != ""
    )
    parsed = from_json("line", schema, {"columnNameOfCorruptRecord": _UNREADABLE})
    row = col("row")
    is_valid = (
        row[_UNREADABLE].isNull()
        & row.message_id.isNotNull()
        & row.received_at.isNotNull()
    )
    columns = (
        when(is_valid, row[name]).alias(name) for name in INCOMING_TICKET_SCHEMA.names
    )
    corrupt_record = when(~is_valid, col("line")).alias(_UNREADABLE)
    return lines.withColumn("row", parsed).select(*columns, corrupt_record)


def ingest(tickets: DataFrame, folder: str) -> DataFrame:
    """Append the available tickets to the table at ``folder/tickets`` and return the full table.

    The table is partitioned by ``received_day`` and deduplicated on ``message_id``, however late or
    often a message is delivered. Deduplication scans only the partitions that receive new rows.
    Corrupt records go to ``folder/quarantine`` first, so a valid copy of one is still ingested.
    """
    spark = tickets.sparkSession
    table = VersionedTable(spark, f"{folder}/tickets", "received_day")
    journal = Journal.catch_up(
        tickets, f"{folder}/journal", table.next_increment, "received_at"
    )
    has_corrupt_records = _quarantine_corrupt_records(journal, folder)
    if journal.new_days or has_corrupt_records or not table.version:
        new_rows = journal.new.withColumnRenamed("day", "received_day").dropDuplicates(
            ["message_id"]
        )
        new_rows = new_rows.select(
            "message_id", "received_at", "received_day", *TICKET_SCHEMA.names
        )
        if table.version:
            new_rows = exclude_keys(
                new_rows, table.read(journal.new_days), "message_id"
            )
        parallelism = spark.sparkContext.defaultParallelism
        num_tasks = max(
            min(parallelism, len(journal.new_days)),
            journal.new.count() // _ROWS_PER_TASK + 1,
        )
        # Range partitioning keeps a low-volume day in one file but splits a large one across tasks.
        table.append(
            new_rows.repartitionByRange(num_tasks, "received_day", "message_id"),
            journal.increment,
        )
    return table.read()


def list_merged_increments(spark: SparkSession, folder: str) -> list[str]:
    """List the journal directories already merged into the table, which are never read again."""
    merged_increments = range(
        1, VersionedTable(spark, f"{folder}/tickets").next_increment
    )
    paths = (
        f"{folder}/journal/rows/increment={increment}"
        for increment in merged_increments
    )
    return [path for path in paths if Location(spark, path).exists()]


def _quarantine_corrupt_records(journal: Journal, folder: str) -> bool:
    """Quarantine the increment's corrupt records and return whether there were any.

    A retry overwrites the increment's partition, so the write is idempotent.
    """
    if journal.timeless.isEmpty():
        return False
    corrupt_records = journal.timeless.withColumn("increment", lit(journal.increment))
    quarantine = VersionedTable(
        corrupt_records.sparkSession, f"{folder}/quarantine", "increment"
    )
    quarantine.replace(corrupt_records, [journal.increment])
    return True
