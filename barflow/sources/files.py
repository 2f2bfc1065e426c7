"""File utilities built on the Hadoop FileSystem API, so they support any path that Spark can read."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from barflow.errors import MissingInputError, StorageError

# Spark's `_SUCCESS` marker is not enough: clusters can disable it, and it does not cover files written after the data.
_COMPLETION_MARKER = "_COMPLETE"


class Location:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._as_hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop_path = self._as_hadoop_path(path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def require(self, description: str) -> str:
        """Return the path, which may contain wildcards, or raise `MissingInputError` if nothing matches it."""
        if not self._file_system.globStatus(self._hadoop_path):
            raise MissingInputError(f"{description} not found at {self.path}")
        return self.path

    def has_match(self, pattern: str) -> bool:
        return bool(self._matches(pattern))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match the pattern."""
        return sorted(status.getPath().toString() for status in self._matches(pattern))

    def mark_complete(self) -> None:
        """Create the completion marker to signal that this folder is fully written."""
        self._file_system.createNewFile(
            self._as_hadoop_path(f"{self.path}/{_COMPLETION_MARKER}")
        )

    def complete_folders(self, pattern: str) -> list[str]:
        """Like `glob`, but return only folders that have a completion marker."""
        return [
            path.removesuffix(f"/{_COMPLETION_MARKER}")
            for path in self.glob(f"{pattern}/{_COMPLETION_MARKER}")
        ]

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def total_bytes(self) -> int:
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def modified_millis(self) -> int:
        return self._file_system.globStatus(self._hadoop_path)[0].getModificationTime()

    def read_json(self) -> Any:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def _matches(self, pattern: str) -> Any:
        return (
            self._file_system.globStatus(self._as_hadoop_path(f"{self.path}/{pattern}"))
            or []
        )


class ManagedFolder(Location):
    """A new folder whose name ends in a random suffix. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        super().__init__(spark, f"{prefix}-{uuid.uuid4().hex}")

    def hand_over(self, target: str, subfolder: str) -> None:
        """Move a subfolder to `target` with a single rename."""
        if not self._file_system.rename(
            self._as_hadoop_path(f"{self.path}/{subfolder}"),
            self._as_hadoop_path(target),
        ):
            raise StorageError(f"cannot move {self.path}/{subfolder} to {target}")

    def delete(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def delete_on_exit(self) -> None:
        """Register the folder for deletion when the application exits. The folder must already exist."""
        self._file_system.deleteOnExit(self._hadoop_path)
