"""Progress logging for model builds."""

import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from deskroute.runtime.files import Location
from deskroute.runtime.sizing import create_local_df
from deskroute.schemas import BUILD_LOG_SCHEMA

logger = logging.getLogger(__name__)

STAGES = {
    "initialize": "Checking the build's settings",
    "read": "Opening the labelled table",
    "collect": "Selecting the rows that have an assignee",
    "load": "Loading the training rows",
    "extract_features": "Tokenizing, hashing and counting terms",
    "build": "Fitting the models",
    "cross_validate": "Scoring the held-out folds",
    "store": "Storing the model",
    "analyze": "Measuring the model on its training rows",
}

# Maps each metric to its log entry name.
METRIC_ENTRIES = {
    "weighted_false_positive_rate": "weightedFalsePositiveRate",
    "weighted_true_positive_rate": "weightedTruePositiveRate",
    "weighted_f_measure": "weightedFMeasure",
    "weighted_precision": "weightedPrecision",
    "weighted_recall": "weightedRecall",
    "accuracy": "accuracy",
}

LogEntry = tuple[str, float | None, str]


class BuildLog:
    """Log for an automatic build. Writes only to the application logger."""

    def stage(self, name: str) -> None:
        """Log the start of a stage."""
        self._write(list(STAGES).index(name) + 1, [(name, None, STAGES[name])])

    def results(self, metrics: Mapping[str, float | None]) -> None:
        """Log the six evaluation metrics, followed by a summary with the accuracy percentage."""
        entries = [
            (
                entry,
                metrics[name],
                f"{name.replace('_', ' ').capitalize()}: {metrics[name]}",
            )
            for name, entry in METRIC_ENTRIES.items()
        ]
        self._write(len(STAGES) + 1, entries)
        percent = metrics["accuracy_percent"]
        summary = f"Finished with {percent:.2f}% of the training rows routed rightly"
        self._write(len(STAGES) + 2, [("accuracy_percent", percent, summary)])

    def _write(self, seq: int, entries: list[LogEntry]) -> None:
        for _, _, message in entries:
            logger.info("step %d: %s", seq, message)


class SessionLog(BuildLog):
    """Log for a manual build. Also appends to a JSON Lines table under the session id.

    Each step is written as one small file, so it is visible immediately and needs no Spark job. A
    rerun writes a new attempt of the session, which supersedes earlier ones in :func:`read_build_log`.
    """

    def __init__(self, spark: SparkSession, folder: str, session_id: int):
        self._session_id = session_id
        session_dir = Location(spark, f"{folder}/session-{session_id}")
        self._attempt = (
            session_dir / f"attempt-{len(_list_attempts(session_dir)) + 1:06d}"
        )

    def _write(self, seq: int, entries: list[LogEntry]) -> None:
        super()._write(seq, entries)
        rows = ((self._session_id, seq, *entry) for entry in entries)
        lines = (
            json.dumps(dict(zip(BUILD_LOG_SCHEMA.names, row, strict=True))) + "\n"
            for row in rows
        )
        (self._attempt / f"{seq:02d}.json").create_text("".join(lines))


def read_build_log(
    spark: SparkSession, folder: str, session_id: int | None = None
) -> DataFrame:
    """Read the log records from the latest attempt of each session, or of the given session."""
    root = Location(spark, folder)
    sessions = root.names() if session_id is None else [f"session-{session_id}"]
    paths = [
        f"{folder}/{session}/{attempts[-1]}"
        for session in sessions
        if (attempts := _list_attempts(root / session))
    ]
    return (
        spark.read.schema(BUILD_LOG_SCHEMA).json(paths)
        if paths
        else create_local_df(spark, [], BUILD_LOG_SCHEMA)
    )


def _list_attempts(session_dir: Location) -> list[str]:
    return sorted(name for name in session_dir.names() if name.startswith("attempt-"))
