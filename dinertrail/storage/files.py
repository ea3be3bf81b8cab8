"""Folder operations using the Hadoop FileSystem API, so that they work wherever Spark can write."""

from __future__ import annotations

import posixpath
import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on a file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self.path}/{name}"

    def _entry(self, name: str = ""):
        return self._hadoop_path(self.child(name))

    def qualified(self) -> str:
        """Return the folder's fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._entry()).toString().rstrip("/")

    def has(self, name: str = "") -> bool:
        """Return whether the entry exists, or whether the folder itself does if no name is given."""
        return self._fs.exists(self._entry(name))

    def is_file(self) -> bool:
        """Return whether the path points to a file."""
        return self._fs.isFile(self._entry())

    def pattern(self, glob: str) -> str | None:
        """Return a Spark-readable glob path for the entries matching ``glob``, or None if nothing matches."""
        path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path) + f"/{glob}"
        return path if self._fs.globStatus(self._hadoop_path(path)) else None

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder does not exist."""
        if not self.has(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._entry(subfolder))
        )

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._entry())

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the destination already exists."""
        if self.has(new_name) or not self._fs.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise FileExistsError(f"cannot rename {self.child(name)} to {new_name}")
        # If a concurrent writer creates the destination after the check, Hadoop moves the entry into that folder.
        if self.has(f"{new_name}/{posixpath.basename(name)}"):
            raise FileExistsError(
                f"another writer created {self.child(new_name)} first"
            )

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class TemporaryFolder(Folder):
    """A folder created on initialization and deleted when the application exits, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/intermediate_{uuid.uuid4().hex}")
        if self.has():
            raise FileExistsError(self.path)
        self.create()
        self._fs.deleteOnExit(self._entry())

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._entry(), True)
        self._fs.cancelDeleteOnExit(self._entry())
