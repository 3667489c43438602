"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def mounted_path(self) -> str | None:
        """Return the local OS path, or None if the path is on a remote file system."""
        uri = self._system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def child_names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish_bytes(self, content: bytes) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_path = SharedPath(self._spark, f"{self._text}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.publish(temp_path)

    def publish(self, source: "SharedPath") -> None:
        """Rename a fully written file or directory to this path, which must not already exist."""
        if self.exists() or not self._system.rename(source._path, self._path):
            raise FileExistsError(f"{self._text} was written by someone else")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths the caller created in the current run."""
        self._system.delete(self._path, True)
