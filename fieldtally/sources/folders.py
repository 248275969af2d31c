"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import os
import uuid
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# URI schemes of object stores, where a file becomes visible atomically on close but a rename is a copy.
_OBJECT_STORES = ("s3", "s3a", "gs", "wasb", "wasbs", "oss")


class Folder:
    """A folder on any Hadoop-compatible file system, accessed with the Spark session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._java = spark.sparkContext._jvm
        self._hadoop_path = getattr(self._java, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self / name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._hadoop_path(self / name))
        )

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of all files in a subfolder."""
        return self._files.getContentSummary(self._hadoop_path(self / name)).getLength()

    def delete_on_exit(self) -> None:
        """Mark this folder for deletion on application exit. Intended for folders the caller has just created."""
        self._files.deleteOnExit(self._hadoop_path(self.path))

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._hadoop_path(self / name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if it already exists.

        The file system resolves races between writers. Object stores must have conditional writes enabled to do so.
        """
        target_path = self._hadoop_path(self / name)
        scheme = self._files.getUri().getScheme()
        if scheme in _OBJECT_STORES:
            return self._create(name, text)
        temp_name = f".draft-{uuid.uuid4().hex}"
        temp_path = self._hadoop_path(self / temp_name)
        self._create(temp_name, text)
        self._files.mkdirs(target_path.getParent())
        try:
            if (
                scheme == "file"
            ):  # A POSIX rename would overwrite an existing target, whereas a hard link fails.
                os.link(
                    *(
                        self._files.makeQualified(path).toUri().getPath()
                        for path in (temp_path, target_path)
                    )
                )
            elif not self._files.rename(temp_path, target_path):
                raise FileExistsError(self / name)
        finally:
            self._files.delete(temp_path, False)

    def _create(self, name: str, text: str) -> None:
        try:
            with closing(
                self._files.create(self._hadoop_path(self / name), False)
            ) as stream:
                stream.write(text.encode())
        except Py4JJavaError as error:
            if self.has(name):
                raise FileExistsError(self / name) from error
            raise
