"""Directories and small JSON metadata files on any Hadoop file system configured in Spark."""

import io
import json
import uuid
from functools import cached_property

from pyspark.sql import SparkSession

_READ_BUFFER_BYTES = 1 << 20


class _HadoopFileReader(io.RawIOBase):
    """Adapter that exposes a Hadoop input stream as a Python raw binary stream."""

    def __init__(self, spark: SparkSession, stream):
        self._stream = stream
        self._bounded = getattr(
            spark._jvm, "org.apache.commons.io.input.BoundedInputStream"
        )
        self._as_text = getattr(spark._jvm, "org.apache.commons.io.IOUtils").toString

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        # Py4J converts bytes individually but strings in bulk. Latin-1 maps bytes to characters 1:1.
        text = self._as_text(self._bounded(self._stream, len(buffer)), "ISO-8859-1")
        chunk = text.encode("latin-1")
        buffer[: len(chunk)] = chunk
        return len(chunk)

    def close(self) -> None:
        if not self.closed:
            super().close()
            self._stream.close()


class Location:
    """A file or directory path, resolved using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI. A path with no scheme uses the default file system."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._file_system.getFileStatus(self._hadoop_path).getLen()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        statuses = self._file_system.listStatus(self._hadoop_path)
        return sorted(status.getPath().getName() for status in statuses)

    def make_folder(self) -> "Location":
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, raising FileExistsError if it already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def open(self) -> io.BufferedReader:
        """Open the file for buffered binary reads without loading it all into memory."""
        stream = self._file_system.open(self._hadoop_path)
        return io.BufferedReader(
            _HadoopFileReader(self.spark, stream), _READ_BUFFER_BYTES
        )

    def read_json(self) -> dict:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, record: dict) -> None:
        self.write_bytes(json.dumps(record).encode())

    def write_bytes(self, content: bytes) -> None:
        """Create the file atomically by writing a hidden temporary file and renaming it."""
        parent_dir = self.path.rpartition("/")[0]
        temp_file = Location(self.spark, f"{parent_dir}/_draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)


class ManagedDirectory(Location):
    """A subdirectory with a generated unique name. This library deletes no other kind of path."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)


class Journal:
    """An append-only log of immutable JSON records, indexed from 0."""

    def __init__(self, folder: Location):
        self.folder = folder
        self._known_length = 0

    def _file(self, index: int) -> Location:
        return self.folder / f"{index:012d}.json"

    def length(self) -> int:
        """Return the record count, using exponential search to avoid listing a large directory."""
        step = 1
        while step:
            if self._file(self._known_length + step - 1).exists():
                self._known_length += step
                step *= 2
            else:
                step //= 2
        return self._known_length

    def read(self, index: int) -> dict:
        return self._file(index).read_json()

    def last(self) -> dict | None:
        length = self.length()
        return self.read(length - 1) if length else None

    def write(self, index: int, record: dict) -> None:
        """Write a record at `index`. Raises FileExistsError if another writer already has."""
        self._file(index).write_json(record)

    def append(self, record: dict) -> int:
        """Append a record and return its index."""
        index = self.length()
        self.write(index, record)
        return index
