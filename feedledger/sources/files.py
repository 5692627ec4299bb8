"""Small-file I/O on the file system that a path resolves to."""

from __future__ import annotations

import uuid
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed with the session's Hadoop configuration. `url` includes the scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.url = self._fs.makeQualified(root).toString()

    def _path(self, name: str) -> JavaObject:
        return self._path_class(f"{self.url}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._fs.exists(self._path(name))

    def make(self, name: str = "") -> None:
        """Create a subfolder, or the folder itself, with any missing parents."""
        self._fs.mkdirs(self._path(name))

    def children(self, name: str) -> list[str]:
        """List the entry names in a subfolder, or return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            entry.getPath().getName() for entry in self._fs.listStatus(self._path(name))
        ]

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> bool:
        """Write a file atomically via a temp file. Return False if the target already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists(name) and self._fs.rename(temp_path, self._path(name)):
            return True
        self._fs.delete(temp_path, False)
        return False


class TempFolder(Folder):
    """A new, uniquely named folder under `parent`. The caller is responsible for cleanup."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        super().__init__(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._path(""), True)


class TaskFolder:
    """PyArrow access to a `Folder.url` for Python tasks, which have no Hadoop client."""

    def __init__(self, url: str):
        parts = urlsplit(url)
        if parts.scheme == "file":
            self._fs = arrow_fs.LocalFileSystem()
            self._root = url.removeprefix("file:")
        else:
            scheme = "s3" if parts.scheme == "s3a" else parts.scheme
            uri = parts._replace(scheme=scheme).geturl()
            self._fs, self._root = arrow_fs.FileSystem.from_uri(uri)

    def children(self, name: str) -> list[str]:
        """List the entry names in a subfolder, creating it if it does not exist."""
        self._fs.create_dir(f"{self._root}/{name}")
        entries = self._fs.get_file_info(arrow_fs.FileSelector(f"{self._root}/{name}"))
        return [entry.base_name for entry in entries]

    def put(self, name: str, content: bytes) -> None:
        """Write a file atomically via a dot-prefixed temp file, which Spark's readers ignore."""
        temp_path = f"{self._root}/.{uuid.uuid4().hex}"
        with self._fs.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        self._fs.move(temp_path, f"{self._root}/{name}")
