"""File and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Skip the _SUCCESS marker for directories that are only read after the write has returned.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class HadoopPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(
        self, spark: SparkSession, path: str, file_system: JavaObject | None = None
    ) -> None:
        self.path = path
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = file_system or self._path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> HadoopPath:
        """Return the path of `name` under this directory."""
        return HadoopPath(self._spark, f"{self.path}/{name}", self._fs)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        if not statuses:
            return []
        # Fetch all paths as one string to avoid several JVM round trips per path.
        paths = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined_paths = getattr(
            self._spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(
            f",{joined_paths[1:-1]}".split(
                f",{paths[0].getParent().toString().rstrip('/')}/"
            )[1:]
        )

    def absolute(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def modified_ms(self) -> int:
        """Return the file's modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def set_modified_ms(self, millis: int) -> None:
        """Set the file's modification time in epoch milliseconds."""
        self._fs.setTimes(self._path, millis, -1)

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._fs.mkdirs(self._path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename to `target`, which must not exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file, which must not exist."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Like `write_text`, but atomic: write a temporary file and rename it into place."""
        temp_file = HadoopPath(self._spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        temp_file.write_text(text)
        temp_file.move_to(self)


class TemporaryFolder(HadoopPath):
    """A uniquely named directory that this object creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def rename(self, target: HadoopPath) -> None:
        """Like `move_to`, but track the new path so that this object can still delete the directory."""
        self.move_to(target)
        self.path, self._path = target.path, target._path

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._fs.deleteOnExit(self._path)
