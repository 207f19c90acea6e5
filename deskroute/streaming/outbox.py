"""Exactly-once publishing of streaming results to multiple topics.

A single streaming query writes all topics and restarts from its checkpoint whenever the schedule
changes. Work that cannot run in a stream, such as scoring with a model too large for one task, runs
as a batch step between restarts and is staged for the same query. All results therefore go to the
same sink, regardless of model size.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from itertools import pairwise
from typing import ClassVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, exists, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructType

from deskroute.functions.arrays import constant_array
from deskroute.runtime.files import CommitLog, Location, unique_name
from deskroute.runtime.sizing import create_local_df
from deskroute.schemas import INSTANT, INT, TEXT, make_schema
from deskroute.streaming.journal import read_committed, start_sink
from deskroute.streaming.live import Live
from deskroute.streaming.router import DEFERRED, ScheduledRouter

# ``increment`` counts the batch steps preceding a row; ``from_feed`` marks a ticket's original row.
_PUBLISH_METADATA_SCHEMA = make_schema(
    published_at=INSTANT, from_feed=BooleanType(), topic=TEXT, increment=INT
)

_MAX_TIMESTAMP_MICROS = 2**63 - 1

type Route = Callable[[DataFrame, Column], DataFrame]


@dataclass
class _OutboxState:
    """State committed by the batch steps.

    ``staged`` maps each staging directory awaiting publication to its increment. ``schedule`` lists
    the timestamp and model of each release applied to the rows. ``superseded`` lists the
    ``received_at`` intervals whose rows, up to a given increment, have been rerouted.
    """

    staged: dict[str, int] = field(default_factory=dict)
    schedule: list[list] = field(default_factory=list)
    superseded: list[dict] = field(default_factory=list)


class Outbox(ABC):
    """Sink that writes to ``output/live``, partitioned by topic and checkpointed in ``progress``.

    Every input row ends up in exactly one topic, even across restarts, and published files are
    never rewritten. Only the publisher needs ``progress``, which defaults to a subdirectory of
    ``output``.
    """

    ROW: ClassVar[StructType]

    def __init__(self, spark: SparkSession, output: str, progress: str | None = None):
        self._spark = spark
        self._progress = progress or f"{output}/progress"
        self._live = f"{output}/live"
        self._staged = f"{output}/staged"
        self._steps = CommitLog(spark, f"{output}/_steps")

    @abstractmethod
    def _respond(self, inputs: DataFrame, route: Route) -> DataFrame:
        """Map each input row to the :attr:`ROW` columns and a ``topic``."""

    @abstractmethod
    def _inputs_of(self, rows: DataFrame) -> DataFrame:
        """Reconstruct the input rows from published or deferred rows."""

    def publish(
        self,
        feed: DataFrame,
        router: ScheduledRouter,
        live: Live | None,
        backfill: bool = False,
    ) -> None:
        """Publish the available rows and return, or keep publishing new rows if ``live`` is given.

        With ``backfill``, a retroactive schedule change reroutes the tickets in the affected
        intervals, and their new rows supersede the old ones in :meth:`read`.
        """
        if live:
            while not live.stop.is_set():
                self._run(feed, router, live, backfill)
            return
        # The second pass publishes any tickets deferred by the first.
        for _ in range(2):
            while not self._run(feed, router, None, backfill):
                continue
            if not self._has_deferred():
                break

    def read(self, topic: str, *columns: str) -> DataFrame:
        """Read a topic's rows with their ``published_at``, excluding superseded rows."""
        rows = self._read_live().filter(col("topic") == topic)
        if superseded := self._state().superseded:
            rows = rows.filter(~_in_intervals(superseded))
        return rows.select(*(columns or self.ROW.names), "published_at")

    def follow(self, topic: str) -> DataFrame:
        """Read a topic as a stream for downstream jobs. Corrections arrive as additional rows."""
        rows = self._spark.readStream.schema(self._stamped).parquet(self._live)
        return rows.filter(col("topic") == topic).select(*self.ROW.names)

    @property
    def _stamped(self) -> StructType:
        return StructType([*self.ROW, *_PUBLISH_METADATA_SCHEMA])

    @property
    def _increment(self) -> int:
        return self._steps.latest_number() + 1

    def _state(self) -> _OutboxState:
        return _OutboxState(**self._steps.latest()[1])

    def _read_live(self) -> DataFrame:
        if not Location(self._spark, self._live).exists():
            return create_local_df(self._spark, [], self._stamped)
        return read_committed(self._spark, self._live, self._stamped)

    def _is_deferred(self) -> Column:
        return (col("topic") == DEFERRED) & (col("increment") == self._increment)

    def _has_deferred(self) -> bool:
        partition_dir = Location(
            self._spark, f"{self._live}/topic={DEFERRED}/increment={self._increment}"
        )
        return (
            partition_dir.exists()
            and not self._read_live().filter(self._is_deferred()).isEmpty()
        )

    def _run(
        self,
        feed: DataFrame,
        router: ScheduledRouter,
        live: Live | None,
        backfill: bool,
    ) -> bool:
        """Run one batch step, then the query. Return False if it failed on a stale schedule."""
        router.refresh()
        self._batch_step(router, backfill)
        query = self._start(feed, router, live)
        try:
            if not live:
                query.awaitTermination()
            while live and not query.awaitTermination(live.every):
                if live.stop.is_set() or router.is_stale() or self._has_deferred():
                    break
        except StreamingQueryException:
            if not router.is_stale():
                raise
            return False
        finally:
            query.stop()
        return True

    def _start(
        self, feed: DataFrame, router: ScheduledRouter, live: Live | None
    ) -> StreamingQuery:
        metadata_cols = {"from_feed": lit(True), "increment": lit(self._increment)}
        staging_dirs = ",".join(self._state().staged or ["none"])
        reader = self._spark.readStream.schema(self._stamped)
        staged = reader.parquet(f"{self._staged}/{{{staging_dirs}}}")
        rows = self._respond(feed, router.route_live).withColumns(metadata_cols)
        for stream in (staged, router.fence()):
            rows = rows.unionByName(stream, allowMissingColumns=True)
        rows = rows.withColumn("published_at", current_timestamp())
        return start_sink(
            rows, self._live, self._progress, ["topic", "increment"], live
        )

    def _batch_step(self, router: ScheduledRouter, backfill: bool) -> None:
        """Route the deferred tickets and those whose model has changed, and stage their rows."""
        state = self._state()
        increment = self._increment
        published = self._read_live()
        schedule, intervals = state.schedule, []
        if backfill:
            schedule = [
                [r.released_at, [r.model_version, vars(r.saved)]]
                for r in router.releases
            ]
            intervals = _changed_intervals(state.schedule, schedule, increment)
        rows_to_route = published.filter(self._is_deferred())
        if intervals:
            rows_to_route = published.filter(
                col("from_feed") & (self._is_deferred() | _in_intervals(intervals))
            )
        new_state = _OutboxState(state.staged, schedule, state.superseded)
        if self._has_deferred() or (intervals and not rows_to_route.isEmpty()):
            staging_dir = unique_name("rows")
            metadata_cols = {"from_feed": lit(False), "increment": lit(increment + 1)}
            rows = self._respond(
                self._inputs_of(rows_to_route), router.route_batch
            ).withColumns(metadata_cols)
            rows.write.parquet(f"{self._staged}/{staging_dir}")
            unpublished = {
                name: staged_increment
                for name, staged_increment in state.staged.items()
                if published.filter(
                    ~col("from_feed") & (col("increment") == staged_increment)
                ).isEmpty()
            }
            new_state = _OutboxState(
                unpublished | {staging_dir: increment + 1},
                schedule,
                state.superseded + intervals,
            )
        if new_state != state:
            self._steps.commit(increment, asdict(new_state))


def _changed_intervals(
    old_schedule: list[list], new_schedule: list[list], increment: int
) -> list[dict]:
    """Return the time intervals in which the two schedules serve different models."""
    schedules, active_models, intervals = (
        (dict(old_schedule), dict(new_schedule)),
        [None, None],
        [],
    )
    for start, end in pairwise(
        [*sorted(schedules[0] | schedules[1]), _MAX_TIMESTAMP_MICROS]
    ):
        active_models = [
            schedule.get(start, model)
            for schedule, model in zip(schedules, active_models, strict=True)
        ]
        if active_models[0] != active_models[1]:
            intervals.append({"start": start, "end": end, "increment": increment})
    return intervals


def _in_intervals(intervals: list[dict]) -> Column:
    received_micros = unix_micros("received_at")

    def contains_row(interval: Column) -> Column:
        return received_micros.between(interval.start, interval.end - 1) & (
            col("increment") <= interval.increment
        )

    return exists(
        constant_array(intervals, "struct<start long, end long, increment int>"),
        contains_row,
    )
