"""Directory listings and small metadata files on any Hadoop file system configured in Spark."""

import re
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path, resolved the same way as in Spark's readers and writers."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def is_local(self) -> bool:
        """Return whether the path is on the local file system, which other nodes cannot access."""
        return self.uri().startswith("file:")

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return [entry.getPath().getName() for entry in file_system.listStatus(path)]

    def partition_values(self, column: str) -> list[int]:
        """Return the values of ``<column>=<number>`` partition directories in ascending order."""
        matches = (re.fullmatch(rf"{column}=(-?[0-9]+)", name) for name in self.names())
        return sorted(int(match[1]) for match in matches if match)

    def any_data_file(self) -> "Location | None":
        """Return the first data file found, if any, without listing the whole directory."""
        file_system, path = self._resolve()
        entries = file_system.listStatusIterator(path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return self / name
        return None

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file using :meth:`write_bytes`."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file and any missing parent directories. Fails if the file exists."""
        file_system, path = self._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. Fails if the path exists."""
        file_system, path = self._resolve()
        if file_system.exists(path):
            raise FileExistsError(self.path)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
