"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(name: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", name)


class Location:
    """A path on a Hadoop file system, which is resolved from the path's scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, as required by non-Hadoop libraries."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def matching_names(self) -> list[str]:
        """Expand this path as a glob pattern and return the base names of the matches."""
        return [status.getPath().getName() for status in self._glob()]

    def last_match(self) -> str | None:
        """Return the path of the last glob match in sort order, or None if nothing matches."""
        statuses = self._glob()
        return (
            statuses[len(statuses) - 1].getPath().toString() if len(statuses) else None
        )

    def stamps(self) -> list[tuple[str, int, int]]:
        """Return the name, size and modification time of each glob match."""
        return [
            (
                status.getPath().getName(),
                self._system.getContentSummary(status.getPath()).getLength(),
                status.getModificationTime(),
            )
            for status in self._glob()
        ]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/.draft-{uuid4().hex}"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self.path} was written by another run")

    def _glob(self):
        return self._system.globStatus(self._path) or []


class TemporaryFolder(Location):
    """A uniquely named temporary directory, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/ratingflow-{uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove_child(self, name: str) -> None:
        self._system.delete(Location(self._spark, f"{self.path}/{name}")._path, True)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
