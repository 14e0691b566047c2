"""Directory operations on any Spark-supported file system, using the Hadoop FileSystem API."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A minimal Hadoop path wrapper for listing directories and managing small marker files."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def is_file(self) -> bool:
        return self._system.isFile(self._location)

    def modified(self) -> float:
        """Return the last modification time in seconds since the epoch."""
        return self._system.getFileStatus(self._location).getModificationTime() / 1000

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._system.getContentSummary(self._location).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names that match a glob pattern, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        statuses = self._system.listStatus(self._location, glob_filter)
        return sorted(statuses[i].getPath().getName() for i in range(len(statuses)))

    def create(self, temporary: bool = False) -> None:
        """Create the directory if needed. With ``temporary``, a newly created directory is deleted on JVM exit."""
        if not self.exists():
            self._system.mkdirs(self._location)
            if temporary:
                self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory recursively. Only use this on directories that the caller created in the current run."""
        self._system.delete(self._location, True)

    def read_text(self, name: str) -> str:
        stream = self._system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file atomically by writing to a temporary file and renaming it."""
        temp_path = (self / f"_{name}.draft")._location
        target_path = (self / name)._location
        stream = self._system.create(temp_path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._system.rename(temp_path, target_path):
            raise OSError(f"could not write {self / name}")
