"""Directory operations on any Hadoop-compatible file system."""

from collections.abc import Iterable
from contextlib import closing
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory on cluster storage. Used only for metadata operations and marker files, never for table data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return type(self)(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _locate(self) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified URI, so code outside Spark cannot mistake it for a local path."""
        file_system, path = self._locate()
        return file_system.makeQualified(path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        file_system, path = self._locate()
        if not file_system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def has(self, name: str) -> bool:
        file_system, path = (self / name)._locate()
        return file_system.exists(path)

    def create(self) -> None:
        file_system, path = self._locate()
        file_system.mkdirs(path)

    def mark(self, name: str, lines: Iterable[str] = ()) -> None:
        """Write `lines` (none by default) to the marker file `name`; fail if it already exists."""
        file_system, path = (self / name)._locate()
        with closing(file_system.create(path, False)) as stream:
            stream.write("".join(f"{line}\n" for line in lines).encode())

    def lines_of(self, name: str) -> list[str]:
        file_system, path = (self / name)._locate()
        with closing(file_system.open(path)) as stream:
            return stream.readAllBytes().decode().splitlines()

    def create_child(self, name: str) -> "OwnFolder":
        """Create the subdirectory `name`; fail if it already exists."""
        child = self / name
        if self.has(name):
            raise FileExistsError(child.path)
        child.create()
        return OwnFolder(self.spark, child.path)


class OwnFolder(Folder):
    """A directory this process created with `Folder.create_child`, or a descendant. Only these can be deleted."""

    def remove(self) -> None:
        file_system, path = self._locate()
        file_system.delete(path, True)

    def remove_on_exit(self) -> None:
        file_system, path = self._locate()
        file_system.deleteOnExit(path)
