"""Versioned model storage and the release schedule that determines which model is served."""

import logging
import re
import time
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from deskroute.errors import ModelNotFound
from deskroute.models.base import Model
from deskroute.models.linear import LinearModel, TableModel
from deskroute.models.trees import TreeModel
from deskroute.operators.features import Hashing
from deskroute.runtime.files import CommitLog, unique_name

logger = logging.getLogger(__name__)

_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]{0,127}")
_CLASS_BY_FORMAT = {
    "linear": LinearModel,
    "linear-table": TableModel,
    "trees": TreeModel,
}
_FORMAT_BY_CLASS = {model_class: name for name, model_class in _CLASS_BY_FORMAT.items()}


@dataclass(frozen=True)
class SavedModelRef:
    """Reference to a saved model by name and sequential version number."""

    name: str
    number: int


@dataclass(frozen=True, order=True)
class Release:
    """Schedule entry that serves ``saved`` as ``model_version`` from ``released_at`` (epoch microseconds).

    If timestamps tie, the release with the highest ``release_id`` takes precedence.
    """

    released_at: int
    release_id: int
    model_version: int
    saved: SavedModelRef


class ModelStore:
    """Model registry backed by a directory on any file system the cluster can read.

    A new version becomes visible only once fully written, and supersedes earlier versions with
    the same name. Earlier versions stay on disk so that past releases can still be served.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._schedule = CommitLog(spark, f"{folder}/_releases")

    def save(self, name: str, model: Model, notes: dict | None = None) -> SavedModelRef:
        """Save a model's parameters and metadata, with optional ``notes`` on how it was built."""
        if not _NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a model name is made of letters, digits, '.', '_' and '-': {name!r}"
            )
        params_df = model.parameters(self.spark)
        folder = unique_name("parameters")
        params_df.write.parquet(f"{self.folder}/{name}/{folder}")
        metadata = {
            "format": _FORMAT_BY_CLASS[type(model)],
            "algorithm": model.algorithm,
            "hashing": asdict(model.hashing),
            "class_sizes": list(model.class_sizes.items()),
            "row_wise": model.row_wise,
            "weights_per_task": model.weights_per_task,
            "parameters": {"folder": folder, "schema": params_df.schema.jsonValue()},
            "notes": notes or {},
        }
        version_log = self._saves(name)
        model_ref = SavedModelRef(name, version_log.latest_number() + 1)
        version_log.commit(model_ref.number, metadata)
        return model_ref

    def find(self, name: str | None) -> SavedModelRef:
        """Return a reference to the latest committed version of the named model."""
        version = (
            self._saves(name).latest_number()
            if _NAME_PATTERN.fullmatch(name or "")
            else 0
        )
        if not version:
            raise ModelNotFound(f"no model named {name!r} in {self.folder}")
        return SavedModelRef(name, version)

    def describe(self, model_ref: SavedModelRef) -> dict:
        """Return a saved model's metadata without loading its parameters."""
        return self._saves(model_ref.name).read(model_ref.number)

    def file_report(self, model_ref: SavedModelRef, report: dict) -> None:
        """Save a build's metrics report alongside its model."""
        self._reports(model_ref.name).commit(model_ref.number, report)

    def report(self, model_ref: SavedModelRef) -> dict:
        return self._reports(model_ref.name).read(model_ref.number)

    def load(self, ref_or_name: SavedModelRef | str) -> Model:
        """Load a specific model version, or the latest version if given a name."""
        model_ref = (
            ref_or_name
            if isinstance(ref_or_name, SavedModelRef)
            else self.find(ref_or_name)
        )
        metadata = self.describe(model_ref)
        params_info = metadata["parameters"]
        reader = self.spark.read.schema(StructType.fromJson(params_info["schema"]))
        return _CLASS_BY_FORMAT[metadata["format"]].restore(
            metadata["algorithm"],
            Hashing(**metadata["hashing"]),
            dict(metadata["class_sizes"]),
            reader.parquet(f"{self.folder}/{model_ref.name}/{params_info['folder']}"),
        )

    def releases(self) -> list[Release]:
        """Return the scheduled releases in chronological order."""
        return _parse_releases(self._schedule.latest()[1])

    def schedule_version(self) -> int:
        """Return the schedule version, which increases with every change."""
        return self._schedule.latest_number()

    def schedule_versions(self) -> DataFrame:
        """Return a streaming DataFrame with one ``version`` row per schedule change."""
        commits_df = self.spark.readStream.text(f"{self.folder}/_releases/[0-9]*.json")
        version = substring_index("_metadata.file_name", ".", 1)
        return commits_df.select(version.cast("long").alias("version"))

    def reschedule(
        self, add: Iterable[Release] = (), withdraw: Iterable[int] = ()
    ) -> None:
        """Atomically upsert the releases in ``add`` by id and remove the ids in ``withdraw``."""
        version, commit = self._schedule.latest()
        current = _parse_releases(commit)
        upserts = {release.release_id: release for release in add}
        ids_to_remove = {*withdraw, *upserts}
        updated = sorted(
            [
                *(r for r in current if r.release_id not in ids_to_remove),
                *upserts.values(),
            ]
        )
        if updated != current:
            self._schedule.commit(
                version + 1, {"releases": [asdict(release) for release in updated]}
            )

    def publish(self, model_ref: SavedModelRef) -> Release:
        """Release a saved model for serving, effective immediately."""
        now = _now_micros()
        version = max((r.model_version for r in self.releases()), default=0) + 1
        release = Release(
            released_at=now, release_id=now, model_version=version, saved=model_ref
        )
        self.reschedule(add=[release])
        return release

    def serve(self, name: str) -> bool:
        """Publish a model's latest version. If it is not found, log a warning and return False."""
        try:
            self.publish(self.find(name))
        except ModelNotFound as error:
            logger.warning("%s; the served model stays in place", error)
            return False
        return True

    def release_in_force(self) -> Release | None:
        return max(
            (r for r in self.releases() if r.released_at <= _now_micros()), default=None
        )

    def served(self) -> SavedModelRef | None:
        """Return a reference to the currently served model, if any."""
        release = self.release_in_force()
        return release.saved if release else None

    def load_served(self) -> Model | None:
        model_ref = self.served()
        return self.load(model_ref) if model_ref else None

    def _saves(self, name: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.folder}/{name}/_saves")

    def _reports(self, name: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.folder}/{name}/_reports")


def _parse_releases(commit: dict) -> list[Release]:
    return [
        Release(**r | {"saved": SavedModelRef(**r["saved"])})
        for r in commit.get("releases", [])
    ]


def _now_micros() -> int:
    return time.time_ns() // 1000
