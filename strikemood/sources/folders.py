"""Directory listing and small text file I/O on any Hadoop-compatible file system. Never deletes files."""

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        """Return the absolute path without the scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def children(self) -> list[str]:
        """List the names of the directory's immediate children."""
        if not self._files.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read_note(self, file_name: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        path = self._path_type(self._path, file_name)
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_note(self, file_name: str, text: str) -> None:
        """Atomically create a small text file by writing to a temporary path and renaming it."""
        temp_path = self._path_type(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path_type(self._path, file_name)):
            raise OSError(f"could not publish {file_name} in {self.absolute_path()}")
