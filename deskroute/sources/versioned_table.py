"""A versioned Parquet table with atomic commits."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deskroute.errors import DeskrouteError
from deskroute.runtime.files import CommitLog, Location, unique_name
from deskroute.runtime.sizing import create_local_df

_UNPARTITIONED = ""

# Each task writes one file per partition, so rebalance by the partition column above this count.
_FEW_PARTITIONS = 12


class VersionedTable:
    """Parquet directories under ``folder/data``, with a commit log that tracks the active ones.

    An instance reads the snapshot that was current when it was opened, plus its own later writes.
    An interrupted write leaves the previous version readable, and a write that conflicts with
    another writer's commit is rejected. ``partition_by`` must name a non-null column of integers,
    dates or strings without special characters.
    """

    def __init__(
        self, spark: SparkSession, folder: str, partition_by: str | None = None
    ):
        self._spark = spark
        self._data = f"{folder}/data"
        self._log = CommitLog(spark, f"{folder}/_commits")
        self.version, self._commit = self._log.latest()
        self._partition_by = self._commit.get("partition_by", partition_by)

    def read(
        self,
        partitions: Iterable | None = None,
        default_schema: StructType | None = None,
    ) -> DataFrame:
        """Read the table or the given partitions. Requires ``default_schema`` if it has no commits."""
        if not self.version and default_schema is None:
            raise DeskrouteError(f"no table has been written to {self._data}")
        schema = (
            StructType.fromJson(self._commit["schema"])
            if self.version
            else default_schema
        )
        folders = self._folders
        selected = (
            folders if partitions is None else {str(value) for value in partitions}
        )
        paths = [
            f"{self._data}/{path}"
            for value in selected
            for path in folders.get(value, [])
        ]
        if not paths:
            return create_local_df(self._spark, [], schema)
        reader = self._spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(*paths).select(*schema.names)

    @property
    def partitions(self) -> list[str]:
        return sorted(self._folders)

    @property
    def notes(self) -> dict:
        return self._commit.get("notes", {})

    @property
    def next_increment(self) -> int:
        """The last committed ``increment`` plus one."""
        return self._commit.get("increment", 0) + 1

    def replace(
        self,
        df: DataFrame,
        partitions: Collection | None = None,
        increment: int | None = None,
        notes: dict | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``.

        A stream's ``increment`` is committed atomically with the rows for exactly-once merges.
        ``notes`` is custom metadata stored in the same commit and carried forward until replaced.
        """
        if partitions is not None and len(partitions) > _FEW_PARTITIONS:
            df = df.hint("rebalance", self._partition_by)
        overwritten = (
            self._folders
            if partitions is None
            else {str(value) for value in partitions}
        )
        retained_folders = {
            value: paths
            for value, paths in self._folders.items()
            if value not in overwritten
        }
        self._write(
            df, retained_folders, increment, self.notes if notes is None else notes
        )

    def append(self, df: DataFrame, increment: int | None = None) -> None:
        self._write(df, self._folders, increment, self.notes)

    def unused_folders(self) -> list[str]:
        """List directories this version does not reference: superseded, failed or in-progress writes.

        They are never deleted here, since only the table's owner knows whether readers still use them.
        """
        referenced = {
            path.partition("/")[0] for paths in self._folders.values() for path in paths
        }
        names = Location(self._spark, self._data).names()
        return sorted(
            f"{self._data}/{name}" for name in names if name not in referenced
        )

    @property
    def _folders(self) -> dict[str, list[str]]:
        return self._commit.get("folders", {})

    def _write(
        self,
        df: DataFrame,
        retained_folders: dict[str, list[str]],
        increment: int | None,
        notes: dict,
    ) -> None:
        folders = dict(retained_folders)
        for value, path in self._write_files(df).items():
            folders[value] = [*retained_folders.get(value, []), path]
        commit = {
            "schema": df.schema.jsonValue(),
            "partition_by": self._partition_by,
            "increment": increment or self.next_increment - 1,
            "folders": folders,
            "notes": notes,
        }
        self._log.commit(self.version + 1, commit)
        self.version, self._commit = self.version + 1, commit

    def _write_files(self, df: DataFrame) -> dict[str, str]:
        """Write to a new directory and return each partition's path relative to ``data``."""
        name = f"write={unique_name(f'v{self.version + 1}')}"
        target = Location(self._spark, f"{self._data}/{name}")
        if self._partition_by is None:
            df.write.parquet(target.path)
            return {_UNPARTITIONED: name}
        df.write.partitionBy(self._partition_by).parquet(target.path)
        prefix = f"{self._partition_by}="
        return {
            entry.removeprefix(prefix): f"{name}/{entry}"
            for entry in target.names()
            if entry.startswith(prefix)
        }


def replace_table(
    df: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table in ``folder`` with ``df`` and read it back."""
    table = VersionedTable(df.sparkSession, folder, partition_by)
    table.replace(df)
    return table.read()
