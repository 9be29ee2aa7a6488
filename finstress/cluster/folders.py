"""Access to small metadata files on any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import json
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def _open(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        fs, path = self._open()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def modified_at(self) -> float:
        """Return the modification time in seconds since the epoch."""
        fs, path = self._open()
        return fs.getFileStatus(path).getModificationTime() / 1000

    def read_bytes(self) -> bytes:
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def write_bytes(self, content: bytes) -> None:
        """Write a new file under a hidden temporary name, then rename it so readers never see a partial write."""
        parent_dir, name = self.path.rsplit("/", 1)
        temp_path = HadoopPath(self.spark, f"{parent_dir}/_{name}.pending")
        temp_path._write(content, overwrite=True)
        temp_path.move_to(self)

    def write_json(self, value: Any) -> None:
        self.write_bytes(json.dumps(value).encode())

    def claim(self) -> bool:
        """Create an empty file, returning False if it already exists."""
        try:
            self._write(b"", overwrite=False)
        except Py4JJavaError:
            if self.exists():
                return False
            raise
        return True

    def touch(self) -> None:
        """Update an empty file's modification time by rewriting it, which also works on object stores."""
        self._write(b"", overwrite=True)

    def _write(self, content: bytes, overwrite: bool) -> None:
        fs, path = self._open()
        stream = fs.create(path, overwrite)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to ``target``, which must not exist."""
        fs, path = self._open()
        _, destination = target._open()
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(path, destination):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def make_temporary(self) -> None:
        """Create this directory, which must not exist, and register it for deletion on application exit."""
        fs, path = self._open()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def remove(self) -> None:
        """Delete this path recursively. Use only for lock files or scratch directories created by the calling job."""
        fs, path = self._open()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)

    def numbered(self, number: int) -> HadoopPath:
        """Return the zero-padded child path for a 1-based sequence number."""
        return self / f"{number:010d}"

    def last_number(self) -> int:
        """Return the highest sequence number in this directory, or 0 if there is none."""
        entries = self._matching("[0-9]*")
        return int(entries[len(entries) - 1].getPath().getName()) if entries else 0

    def children(self, pattern: str = "*") -> list[str]:
        """List the names of directory entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._matching(pattern) or ()]

    def _matching(self, pattern: str) -> Any:
        fs, path = (self / pattern)._open()
        return fs.globStatus(path)
