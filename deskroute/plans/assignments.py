"""Incrementally maintained table of current ticket assignments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from deskroute.models.base import Model
from deskroute.operators.cleaning import StopList
from deskroute.operators.history import get_latest_messages
from deskroute.operators.ordering import exclude_keys
from deskroute.operators.routing import nest_ticket_columns, route
from deskroute.sources.id_ranges import RANGE_COLUMN, merge_by_id
from deskroute.sources.versioned_table import VersionedTable

_CONTENT_COLUMNS = ("reporter", "description", "assignee", "probability")


class AssignmentTable:
    """A table stored in ``folder`` with one row per ticket id, taken from its latest message.

    Merges use only max and min aggregates per ticket, so they are idempotent and independent of
    batch boundaries and arrival order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._current = VersionedTable(spark, f"{folder}/current", RANGE_COLUMN)
        self._without_id = VersionedTable(spark, f"{folder}/without_id")

    def merge(
        self, batch_df: DataFrame, model: Model | None, stop_list: StopList
    ) -> None:
        """Route and upsert a batch of incoming tickets, rewriting only the affected id ranges.

        Messages superseded within the same batch are not scored.
        """
        self._set_aside(batch_df.filter(col("id").isNull()), model, stop_list)
        first_received_at = F.min("received_at")
        latest_df = get_latest_messages(
            batch_df, "reporter", "description", first_received_at=first_received_at
        )
        updates_df = route(latest_df, model, stop_list)

        def merge_updates(existing_df: DataFrame | None) -> DataFrame:
            combined_df = (
                updates_df
                if existing_df is None
                else existing_df.unionByName(updates_df)
            )
            first_received_at = F.min("first_received_at")
            return get_latest_messages(
                combined_df,
                "first_received_at",
                *_CONTENT_COLUMNS,
                first_received_at=first_received_at,
            )

        merge_by_id(self._current, batch_df.select("id").dropna(), merge_updates)

    def _set_aside(
        self, missing_id_df: DataFrame, model: Model | None, stop_list: StopList
    ) -> None:
        existing_df = self._without_id.read(default_schema=missing_id_df.schema)
        new_df = exclude_keys(
            missing_id_df.dropDuplicates(["message_id"]), existing_df, "message_id"
        )
        self._without_id.append(nest_ticket_columns(route(new_df, model, stop_list)))

    def current(self) -> DataFrame:
        timestamp_cols = ("received_at", "first_received_at")
        return self._current.read().select(
            "id", "message_id", *timestamp_cols, *_CONTENT_COLUMNS
        )

    def without_id(self) -> DataFrame:
        """Return the deduplicated routed messages that have no ticket id."""
        return self._without_id.read()
