"""Hadoop file system operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FilePath:
    """A file or directory at a path or URI that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> FilePath:
        return FilePath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._handle)
        )

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_file = FilePath(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_file._handle)
        stream.write(text.encode())
        stream.close()
        temp_file.rename(self)

    def set_modified(self, epoch_millis: int) -> None:
        self._system.setTimes(self._handle, epoch_millis, -1)

    def make_folder(self) -> None:
        if not self._system.mkdirs(self._handle):
            raise OSError(f"could not create {self.path}")

    def rename(self, target: FilePath) -> None:
        # Hadoop would move a directory into an existing target instead of failing.
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._handle, target._handle):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Recursively delete a directory. Use only on directories that the caller created."""
        self._system.delete(self._handle, True)
