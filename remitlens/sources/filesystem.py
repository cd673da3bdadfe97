"""Hadoop file system operations that Spark's readers and writers don't provide."""

import re
from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Non-data entries left by writers: markers, checksums, and temporary or superseded output.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|_superseded|_temporary(-\w+)?|\..*\.crc")

# Randomly named directories created by this run. `remove_if_own` never deletes outside them.
_owned_folders: set[str] = set()


class FileStatus(NamedTuple):
    """A file's relative path, size in bytes and modification time in milliseconds."""

    name: str
    size: int
    modified: int


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the percent-encoded URI, for use with libraries other than Spark."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def files(self) -> list[FileStatus]:
        """List data files recursively, sorted by name. A file lists itself with an empty name."""
        return sorted(self._walk(self._system.getFileStatus(self._path), ""))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Raise FileExistsError if it already exists."""
        temp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/.draft-{uuid4().hex}"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_file._path, self._path):
            raise FileExistsError(str(self))

    def move_to(self, target: "Location") -> None:
        """Move this file to `target`, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"can't move {self} to {target}")

    def claim_new_name(self, prefix: str) -> str:
        """Generate a random name for a new subdirectory and register it as owned by this run."""
        name = f"{prefix}-{uuid4().hex[:12]}"
        _owned_folders.add(f"{self}/{name}")
        return name

    def remove_if_own(self) -> None:
        """Delete this path only if it or its immediate parent is a directory owned by this run."""
        if {str(self), str(self).rpartition("/")[0]} & _owned_folders:
            self._system.delete(self._path, True)
            _owned_folders.discard(str(self))

    def _walk(self, status: JavaObject, name: str) -> Iterator[FileStatus]:
        if status.isFile():
            yield FileStatus(name, status.getLen(), status.getModificationTime())
            return
        for entry in self._system.listStatus(status.getPath()):
            if not _METADATA_FILE_PATTERN.fullmatch(
                entry_name := entry.getPath().getName()
            ):
                yield from self._walk(entry, f"{name}/{entry_name}".removeprefix("/"))


class TemporaryFolder(Location):
    """A randomly named temporary directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory now rather than when the application exits."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
