"""File utilities for any Hadoop-compatible file system."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

_MAX_CONCURRENT_OPERATIONS = 8


@dataclass(frozen=True)
class SharedPath:
    """A path resolved with the session's Hadoop configuration, so HDFS and object stores work like local disks."""

    spark: SparkSession
    url: str

    def __str__(self) -> str:
        return self.url

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.url.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.url)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._system.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def holds(self, other: "SharedPath") -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return f"{other.qualified()}/".startswith(f"{self.qualified().rstrip('/')}/")

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: "SharedPath") -> None:
        """Rename this file or directory within its file system. Raises ``OSError`` if the target exists."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file. Raises ``FileExistsError`` if the path exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            self._system.delete(temp_path, False)
            raise FileExistsError(self.url)


class TemporaryFolder:
    """A uniquely named temporary directory, deleted by :meth:`remove` or on application exit."""

    def __init__(self, parent: SharedPath, label: str):
        self.path = parent / f"boltgrid-{label}-{uuid4().hex}"
        self.path._system.mkdirs(self.path._path)
        self.path._system.deleteOnExit(self.path._path)

    def remove(self) -> None:
        """Delete the directory and its contents."""
        self.path._system.delete(self.path._path, True)
        self.path._system.cancelDeleteOnExit(self.path._path)


def for_each_file(operation: Callable[[str], None], names: Iterable[str]) -> None:
    """Run independent file operations concurrently, since they are I/O-bound. Raises the first failure."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_OPERATIONS) as pool:
        list(pool.map(operation, names))
