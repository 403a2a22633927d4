"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder, identified by a path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted names of the files and folders directly in this folder."""
        return sorted(
            child.getPath().getName() for child in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically; raise FileExistsError if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.tmp")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.uri)


def plain_uri(reported: str) -> str:
    """Normalize a percent-encoded file URI reported by Spark to the format of `Location.uri`."""
    return unquote(reported).replace(":///", ":/", 1)


class ManagedFolder(Location):
    """A uniquely named folder under `parent`. The library deletes no other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits. It must already exist."""
        self._fs.deleteOnExit(self._path)
