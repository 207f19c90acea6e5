"""Select the stored model that serves each ticket according to a release schedule."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, col, get, when

from deskroute.functions.arrays import constant_array
from deskroute.functions.times import value_as_of
from deskroute.models.base import Model
from deskroute.operators.cleaning import StopList
from deskroute.operators.routing import route_by_selector
from deskroute.runtime import limits
from deskroute.runtime.sizing import collect_distinct_values, batch_by_size
from deskroute.runtime.workspace import materialize
from deskroute.sources.model_store import ModelStore, Release, SavedModelRef

ROUTED = "routed"
UNROUTED = "unrouted"
DEFERRED = "deferred"

BEGINNING_OF_TIME = -(2**63)

# Maximum number of models in one query plan, regardless of their size.
_MODELS_PER_PLAN = 16

# Returns the releases a job uses. With ``ModelStore.releases``, each ticket is routed by the model
# that was active when it was received.
type Schedule = Callable[[ModelStore], Sequence[Release]]


def served_now(store: ModelStore) -> list[Release]:
    """Schedule the currently active release for all tickets, regardless of their age."""
    release = store.release_in_force()
    return [replace(release, released_at=BEGINNING_OF_TIME)] if release else []


def single_model_schedule(saved: SavedModelRef) -> Schedule:
    """Return a schedule that routes every ticket with the given stored model."""
    return lambda _: [Release(BEGINNING_OF_TIME, 0, saved.number, saved)]


class ScheduledRouter:
    """Routes each ticket with the latest release as of its timestamp ``at``.

    Sets ``assignee``, ``probability``, ``model_version``, ``algorithm`` and ``topic``. Recent
    models are embedded in the streaming query and stay cached across schedule changes. Tickets that
    need an older model, or one that requires a join for scoring, are deferred to a batch step.
    """

    def __init__(self, store: ModelStore, stop_list: StopList, schedule: Schedule):
        self._store = store
        self._stop_list = stop_list
        self._schedule = schedule
        self._loaded: dict[SavedModelRef, Model] = {}
        self.refresh()

    def refresh(self) -> None:
        self._version, self.releases = self._read_schedule()

    def is_stale(self) -> bool:
        return self._read_schedule() != (self._version, self.releases)

    def fence(self) -> DataFrame:
        """Return an empty stream that fails any micro-batch started after a schedule change.

        Spark polls this source after the feed, so a ticket delivered after a release cannot be
        committed under the previous schedule. The restarted query replays the failed micro-batch.
        """
        version_check = assert_true(
            col("version") <= self._version, "the schedule has changed"
        )
        return (
            self._store.schedule_versions().filter(version_check.isNotNull()).select()
        )

    def route_live(self, tickets: DataFrame, at: Column) -> DataFrame:
        newest_first = reversed(
            range(len(self.releases) if self._stop_list.row_wise else 0)
        )
        row_wise_indices = (
            index for index in newest_first if self._about(index)["row_wise"]
        )
        models = self._models(next(self._in_plans(row_wise_indices), []))
        self._loaded = {
            self.releases[index].saved: model for index, model in models.items()
        }
        return self._route(tickets, at, models)

    def route_batch(self, tickets: DataFrame, at: Column) -> DataFrame:
        """Route tickets without deferring any, in one pass if the required models fit in a task."""
        release_index = self._serving(at)
        required_indices = collect_distinct_values(
            tickets.filter(release_index.isNotNull()), release_index
        )
        first_group, *other_groups = [*self._in_plans(required_indices)] or [[]]
        routed_groups = []
        for group in other_groups:
            group_tickets = tickets.filter(release_index.isin(group))
            routed_groups.append(
                materialize(
                    self._route(group_tickets, at, self._models(group)), "routed"
                )
            )
        remaining = tickets.filter(
            release_index.isNull() | release_index.isin(first_group)
        )
        return reduce(
            DataFrame.unionByName,
            routed_groups,
            self._route(remaining, at, self._models(first_group)),
        )

    def _read_schedule(self) -> tuple[int, list[Release]]:
        return self._store.schedule_version(), sorted(self._schedule(self._store))

    def _about(self, index: int) -> dict:
        return self._store.describe(self.releases[index].saved)

    def _in_plans(self, indices: Iterable[int]) -> Iterator[list[int]]:
        """Split release indices into groups whose models fit in a single task."""
        max_weights = limits.MAX_TASK_WEIGHTS.of(self._store.spark)
        min_model_size = max(max_weights // _MODELS_PER_PLAN, 1)
        return batch_by_size(
            indices,
            lambda i: max(self._about(i)["weights_per_task"], min_model_size),
            max_weights,
        )

    def _models(self, indices: Sequence[int]) -> dict[int, Model]:
        model_refs = {self.releases[index].saved for index in indices}
        loaded = {
            ref: self._loaded.get(ref) or self._store.load(ref) for ref in model_refs
        }
        return {index: loaded[self.releases[index].saved] for index in indices}

    def _serving(self, at: Column) -> Column:
        """Return the index of the release active as of ``at``, or null if there is none."""
        changes = [
            (release.released_at, index) for index, release in enumerate(self.releases)
        ]
        return value_as_of(at, changes).cast("int")

    def _route(
        self, tickets: DataFrame, at: Column, models: dict[int, Model]
    ) -> DataFrame:
        versions = [release.model_version for release in self.releases]
        algorithms = [
            models[i].algorithm if i in models else None for i in range(len(versions))
        ]
        release_index = col("release")
        routed_or_deferred = when(release_index.isin(list(models)), ROUTED).otherwise(
            DEFERRED
        )
        metadata_cols = {
            "model_version": get(constant_array(versions, "bigint"), release_index),
            "algorithm": get(constant_array(algorithms, "string"), release_index),
            "topic": when(release_index.isNull(), UNROUTED).otherwise(
                routed_or_deferred
            ),
        }
        tickets = tickets.withColumn("release", self._serving(at))
        routed = route_by_selector(
            tickets, "release", models, self._stop_list if models else StopList()
        )
        return routed.withColumns(metadata_cols)
