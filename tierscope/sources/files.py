"""File system utilities that use the same Hadoop connector as Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `location`: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        if not self._system.exists(self._path(directory)):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(
                self._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream)
            ).decode()
        finally:
            stream.close()

    def publish_text(self, directory: str, name: str, text: str) -> None:
        """Atomically create a text file. An existing file is never overwritten."""
        temp_path = self._path(f"{directory}/_{uuid.uuid4().hex}")
        target_path = self._path(f"{directory}/{name}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{directory}/{name} was written by another job")

    def remove_scratch(self, directory: str, *, at_exit: bool = False) -> None:
        """Delete a scratch directory created by this application, either immediately or on exit."""
        if at_exit:
            self._system.deleteOnExit(self._path(directory))
        else:
            self._system.delete(self._path(directory), True)
