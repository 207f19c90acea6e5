"""Small-file I/O on Hadoop-compatible file systems, and an atomic commit log."""

import json
import os
import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from deskroute.errors import ConcurrentWrite


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


class Location:
    """A Hadoop path whose file system is resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path)

    def size(self) -> int:
        return self._fs.getFileStatus(self._hadoop_path).getLen()

    def modified(self) -> int:
        """Return the file's modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._hadoop_path).getModificationTime()

    def names(self) -> list[str]:
        """List the directory's entry names, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._hadoop_path)
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_new(self, data: bytes) -> None:
        """Write a new file, creating parent directories. Fails if the file already exists."""
        stream = self._fs.create(self._hadoop_path, False)
        try:
            stream.write(data)
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically, without overwriting an existing one.

        On HDFS and mounted disks, exactly one concurrent writer succeeds. Object stores lack an
        atomic rename, so each table and model store on them must have one writer at a time.
        """
        folder, _, _ = self.path.rpartition("/")
        temp_file = Location(self.spark, f"{folder}/{unique_name('.draft')}")
        temp_file.write_new(text.encode())
        try:
            if not self._link_from(temp_file):
                self._rename_from(temp_file)
        except (FileExistsError, Py4JJavaError) as error:
            if not self.exists():
                raise
            raise ConcurrentWrite(f"{self.path} was written by someone else") from error
        finally:
            self._fs.delete(temp_file._hadoop_path, False)

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        target._fs.mkdirs(target._hadoop_path.getParent())
        target._rename_from(self)

    def _link_from(self, source: "Location") -> bool:
        """Try to hard-link ``source``, returning True on success. Unlike a local rename, never overwrites."""
        if self._fs.getUri().getScheme() != "file":
            return False
        try:
            os.link(
                *(
                    self._fs.pathToFile(location._hadoop_path).getPath()
                    for location in (source, self)
                )
            )
        except FileExistsError:
            raise
        except OSError:
            return False
        return True

    def _rename_from(self, source: "Location") -> None:
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        no_overwrite = self.spark.sparkContext._gateway.new_array(
            hadoop.Options.Rename, 0
        )
        context.rename(source._hadoop_path, self._hadoop_path, no_overwrite)


class CommitLog:
    """A directory of numbered JSON commits, where the highest number is the current version.

    Data is always written to a new path first and then referenced in a commit. Partial writes from
    a failed job are therefore invisible to readers, and nothing ever has to be overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Location(spark, folder)

    def latest_number(self) -> int:
        """Return the latest commit number, or 0 if the log is empty."""
        matches = (re.fullmatch(r"(\d+)\.json", name) for name in self._folder.names())
        return max((int(match[1]) for match in matches if match), default=0)

    def latest(self) -> tuple[int, dict]:
        """Return the latest commit's number and content, or ``(0, {})`` if the log is empty."""
        number = self.latest_number()
        return number, self.read(number) if number else {}

    def read(self, number: int) -> dict:
        return json.loads(self._file(number).read_text())

    def commit(self, number: int, content: dict) -> None:
        """Write commit ``number``; fails if another writer has already committed that number."""
        self._file(number).create_text(json.dumps(content))

    def _file(self, number: int) -> Location:
        return self._folder / f"{number:010d}.json"
