"""Model build service driven by a stream of control commands.

``Algorithm`` selects the algorithm for later builds, ``Build`` and ``ManualBuildModel`` train, save
and serve a model, and ``Load`` serves a saved one. A failed command has no effect. A build that
fails with a potentially transient error, such as an unreachable source, is retried later.
"""

import logging
import re
import time
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import asdict
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from deskroute.errors import (
    DeskrouteError,
    EmptyCorpus,
    ModelNotFound,
    UnknownAlgorithm,
)
from deskroute.models.algorithms import DEFAULT_ALGORITHM, get_learner
from deskroute.plans.builds import SharedCorpus, SourceReader, build
from deskroute.runtime.files import CommitLog
from deskroute.runtime.sizing import collect_rows, create_local_df
from deskroute.runtime.workspace import new_scratch_dir
from deskroute.schemas import LONG, TEXT, make_schema
from deskroute.sources.build_log import BuildLog, SessionLog
from deskroute.sources.model_store import ModelStore, Release, SavedModelRef
from deskroute.sources.tables import Tables
from deskroute.sources.versioned_table import VersionedTable
from deskroute.streaming.journal import land_stream, read_committed, start_sink
from deskroute.streaming.live import Live

logger = logging.getLogger(__name__)

COMMAND_OUTCOME_SCHEMA = make_schema(
    command_id=LONG, outcome=TEXT, algorithm=TEXT, serving_build=LONG, session_id=LONG
)

_SESSION_ID_PATTERN = re.compile("[0-9]{1,18}")
_RETRY_SECONDS = 60


class InvalidSessionId(DeskrouteError):
    """Raised when a manual build's session id is missing or malformed."""


class BuildService:
    """Applies commands in ``sent_at`` order and checkpoints progress in ``folder``.

    A late-arriving command can change the effect of later ones, so a run that finds new commands
    replays the full history. Replay is cheap because completed builds are never rerun.

    If ``source_version`` is provided to fingerprint the labeled table, builds in the same run read
    and hash an unchanged table only once. Each build still trains its own models.
    """

    def __init__(
        self,
        source: SourceReader,
        store: ModelStore,
        folder: str,
        log_folder: str,
        source_version: Callable[[], object] | None = None,
    ):
        self._shared = SharedCorpus(source_version) if source_version else None
        self._source = source
        self._store = store
        self._spark = store.spark
        self._folder = folder
        self._log_folder = log_folder
        self._results_log = CommitLog(self._spark, f"{folder}/results")
        self._results_number, self._results = self._results_log.latest()
        self._retry_at: float | None = None

    def run(self, commands_df: DataFrame) -> DataFrame:
        """Apply all available commands and return the outcome of every command so far."""
        return self._report(land_stream(commands_df, f"{self._folder}/commands"))

    def follow(self, commands_df: DataFrame, trigger: Live) -> None:
        """Apply commands as they arrive until stopped, letting any in-progress build finish."""
        sink_dir, checkpoint_dir = (
            f"{self._folder}/commands/{name}" for name in ("rows", "progress")
        )
        query = start_sink(commands_df, sink_dir, checkpoint_dir, [], trigger)
        last_file_count = None
        try:
            while not trigger.stop.is_set() and not query.awaitTermination(
                trigger.every
            ):
                landed_df = read_committed(self._spark, sink_dir, commands_df.schema)
                retry_is_due = (
                    self._retry_at is not None and self._retry_at <= time.monotonic()
                )
                if len(landed_df.inputFiles()) != last_file_count or retry_is_due:
                    last_file_count = len(landed_df.inputFiles())
                    self._report(landed_df)
        finally:
            query.stop()

    def applied(self) -> int:
        """Return the number of processed commands, including failed ones."""
        return VersionedTable(self._spark, f"{self._folder}/outcomes").notes.get(
            "commands", 0
        )

    def finished_builds(self) -> dict[str, dict]:
        """Return each build's ``saved`` model reference and ``started`` and ``ended`` timestamps."""
        return {
            key: result
            for key, result in self._results.items()
            if key.startswith("build")
        }

    def _report(self, landed_df: DataFrame) -> DataFrame:
        deduped_df = landed_df.withColumn("sent_at", unix_micros("sent_at")).distinct()
        history = collect_rows(deduped_df, "build commands")
        history.sort(key=lambda command: (command["sent_at"], command["command_id"]))
        outcomes_table = VersionedTable(self._spark, f"{self._folder}/outcomes")
        if outcomes_table.notes != {"commands": len(history), "settled": True}:
            self._retry_at = None
            with self._shared or nullcontext():
                outcomes_df = create_local_df(
                    self._spark, self._apply(history), COMMAND_OUTCOME_SCHEMA
                ).coalesce(1)
            notes = {"commands": len(history), "settled": self._retry_at is None}
            outcomes_table.replace(outcomes_df, notes=notes)
        return outcomes_table.read()

    def _apply(self, history: list[dict]) -> list[tuple]:
        algorithm, serving_build = DEFAULT_ALGORITHM, None
        latest_builds: dict[str, tuple[int, SavedModelRef]] = {}
        releases, outcomes = [], []
        for command in history:
            command_id = command["command_id"]
            kind = command["kind"]
            body = command["body"]
            outcome = "ignored"
            to_release = None
            session_id = None
            if kind == "Algorithm":
                outcome, algorithm = "selected", body
            elif kind in ("Build", "ManualBuildModel"):
                is_manual = kind == "ManualBuildModel"
                model_ref = self._build_once(command_id, algorithm, is_manual, body)
                outcome = "built" if model_ref else "failed"
                if model_ref:
                    to_release = latest_builds[algorithm] = command_id, model_ref
                    session_id = int(body) if is_manual else None
            elif kind == "Load":
                external_ref = self._stored_by_others(command_id, body)
                to_release = (
                    (command_id, external_ref)
                    if external_ref
                    else latest_builds.get(body)
                )
                outcome = "loaded" if to_release else "failed"
            if to_release:
                serving_build = to_release[0]
                releases.append(Release(command["sent_at"], command_id, *to_release))
            outcomes.append((command_id, outcome, algorithm, serving_build, session_id))
        self._store.reschedule(
            releases, withdraw=[command["command_id"] for command in history]
        )
        return outcomes

    def _build_once(
        self, command_id: int, algorithm: str | None, is_manual: bool, body: str | None
    ) -> SavedModelRef | None:
        def try_build() -> SavedModelRef | None:
            try:
                learner = get_learner(algorithm)
                log = self._session_log(body) if is_manual else BuildLog()
                return build(
                    self._source, self._store, [learner], log, shared=self._shared
                ).saved
            except (UnknownAlgorithm, InvalidSessionId, EmptyCorpus) as error:
                logger.warning("command %d failed: %s", command_id, error)
                return None

        try:
            return self._once(f"build {command_id} {algorithm!r}", try_build)
        except (DeskrouteError, PySparkException, Py4JJavaError, OSError) as error:
            logger.error(
                "command %d failed and will be tried again: %s", command_id, error
            )
            self._retry_at = time.monotonic() + _RETRY_SECONDS
            return None

    def _session_log(self, body: str | None) -> SessionLog:
        if not _SESSION_ID_PATTERN.fullmatch(body or ""):
            raise InvalidSessionId(f"{body!r} is not a session id")
        return SessionLog(self._spark, self._log_folder, int(body))

    def _stored_by_others(
        self, command_id: int, name: str | None
    ) -> SavedModelRef | None:
        """Return the named model's latest version if it was saved outside this service."""

        def find_external_model() -> SavedModelRef | None:
            try:
                latest_ref = self._store.find(name)
            except ModelNotFound as error:
                logger.warning("command %d failed: %s", command_id, error)
                return None
            built_refs = (result["saved"] for result in self.finished_builds().values())
            return None if asdict(latest_ref) in built_refs else latest_ref

        return self._once(f"load {command_id}", find_external_model)

    def _once(
        self, key: str, action: Callable[[], SavedModelRef | None]
    ) -> SavedModelRef | None:
        """Return the persisted result for ``key``, running ``action`` only if none exists yet."""
        if key not in self._results:
            started_at = datetime.now(UTC).isoformat()
            model_ref = action()
            timestamps = {"started": started_at, "ended": datetime.now(UTC).isoformat()}
            results = {
                **self._results,
                key: {"saved": asdict(model_ref) if model_ref else None, **timestamps},
            }
            self._results_log.commit(self._results_number + 1, results)
            self._results_number, self._results = self._results_number + 1, results
        model_ref = self._results[key]["saved"]
        return SavedModelRef(**model_ref) if model_ref else None


def stream_build_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the command stream against an empty model store and return each command's outcome."""
    tables = Tables(spark, data_dir)
    scratch_dir = new_scratch_dir(spark, "build-service")
    store = ModelStore(spark, f"{scratch_dir}/models")
    service = BuildService(
        tables.labeled,
        store,
        f"{scratch_dir}/progress",
        f"{scratch_dir}/build_log",
        tables.labeled_version,
    )
    return service.run(tables.stream("build_commands"))
