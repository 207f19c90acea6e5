"""Ingestion of raw broker messages into a typed ticket table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from deskroute.operators.messages import parse_ticket_messages
from deskroute.runtime.sizing import repartition_if_small
from deskroute.runtime.workspace import new_scratch_dir
from deskroute.schemas import TICKET_SCHEMA
from deskroute.sources.tables import Tables
from deskroute.sources.versioned_table import VersionedTable

_TICKETS, _QUARANTINE = "tickets", "quarantine"


class IntakeTable:
    """Stores parsed tickets and quarantined messages as two partitions of one table.

    A single write populates both, so each payload is parsed once and they stay consistent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder, "area")

    def load(self, messages_df: DataFrame) -> None:
        """Overwrite the table with the new-ticket messages in ``messages_df``."""
        is_valid = col("problem").isNull()
        derived_columns = {
            "area": when(is_valid, _TICKETS).otherwise(_QUARANTINE),
            "payload": when(~is_valid, col("payload")),
        }
        self._table.replace(
            parse_ticket_messages(messages_df).withColumns(derived_columns).drop("kind")
        )

    def tickets(self) -> DataFrame:
        return self._table.read([_TICKETS]).select(
            "message_id", "received_at", *TICKET_SCHEMA.names
        )

    def quarantine(self) -> DataFrame:
        quarantined_df = self._table.read([_QUARANTINE])
        return quarantined_df.select("message_id", "received_at", "payload", "problem")


def conform_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each new-ticket message into a typed row, reporting parse errors in ``problem``."""
    intake = IntakeTable(spark, new_scratch_dir(spark, "intake"))
    intake.load(repartition_if_small(Tables(spark, data_dir).read("ticket_messages")))
    combined_df = intake.tickets().unionByName(
        intake.quarantine(), allowMissingColumns=True
    )
    return combined_df.select("message_id", *TICKET_SCHEMA.names, "problem")
