"""File system helpers for any storage that Spark can read, using Spark's credentials."""

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        location = self._hadoop.Path(str(path))
        self._files = location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._location = self._files.makeQualified(location)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self}/{name}")

    def __str__(self) -> str:
        return self._location.toString()

    @property
    def depth(self) -> int:
        """The number of path components below the file system root."""
        return self._location.depth()

    def is_file(self) -> bool:
        """Return whether the path points to a file."""
        return self._files.isFile(self._location)

    def names(self) -> list[str]:
        """Return the names of direct children, or an empty list if the directory is missing."""
        if not self._files.exists(self._location):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files, including subdirectories."""
        return self._files.getContentSummary(self._location).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._hadoop.Path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The target must not already exist."""
        temp_path = self._hadoop.Path(self._location, f".draft-{uuid.uuid4().hex}")
        target_path = self._hadoop.Path(self._location, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self}/{name}")


def escape_glob(path: str) -> str:
    """Return a glob pattern that matches only the literal ``path``."""
    parent, _, name = re.sub(r"([\\*?\[\]{},])", r"\\\1", path).rpartition("/")
    return f"{parent}/{{{name}}}"
