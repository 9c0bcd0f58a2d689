"""Directory operations on any file system accessible to Spark."""

import re
from typing import NamedTuple

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path for use in Python tasks."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


class File(NamedTuple):
    """File metadata: the unencoded ``path``, percent-encoded ``uri`` and ``size`` in bytes."""

    path: str
    uri: str
    size: int


class Folder:
    """A directory accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._system.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The path as a percent-encoded URI."""
        return self._location.toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._location)
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._location)

    def matching_files(self) -> list[File]:
        """List the files at or directly under this path. A nonexistent path is treated as a glob."""
        matches = () if self.exists() else self._system.globStatus(self._location) or ()
        search_paths = (
            [self._location]
            if self.exists()
            else [match.getPath() for match in matches]
        )
        entries = (
            entry
            for path in search_paths
            for entry in self._system.listStatus(path)
            if entry.isFile()
        )
        return [
            File(
                e.getPath().toString(), e.getPath().toUri().toASCIIString(), e.getLen()
            )
            for e in entries
        ]

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._location)

    def rename_to(self, target: "Folder") -> None:
        """Rename the directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)
