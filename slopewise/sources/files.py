"""Read and write small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


class VersionedJsonStore:
    """Versioned JSON documents in a folder. Each is immutable and published atomically."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._files = _file_system(spark, folder)
        stems = (name.removesuffix(".json") for name in list_folder(spark, folder))
        self._latest = max((int(stem) for stem in stems if stem.isdigit()), default=0)

    def latest(self) -> int:
        """Return the latest version number, or 0 if there is none."""
        while self._files.exists(self._path(self._latest + 1)):
            self._latest += 1
        return self._latest

    def read(self, version: int) -> str:
        if not self._files.exists(self._path(version)):
            raise FileNotFoundError(f"{self._folder} has no version {version}")
        stream = self._files.open(self._path(version))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, version: int, text: str) -> None:
        """Write a document to a temporary file, then rename it. Never overwrite a version.

        Object stores implement rename as a copy, so concurrent writers may both appear to succeed.
        """
        temp_path = self._path(f"_draft-{uuid.uuid4().hex}")
        target = self._path(version)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(
                f"another writer published version {version} of {self._folder}"
            )

    def _path(self, stem: int | str):
        return _hadoop_path(self._spark, f"{self._folder}/{stem}.json")


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs = _file_system(spark, folder)
    path = _hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by `DataFrame.inputFiles`."""
    path = unquote(uri)
    return _file_system(spark, path).getFileStatus(_hadoop_path(spark, path)).getLen()


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _file_system(spark: SparkSession, path: str):
    return _hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())
