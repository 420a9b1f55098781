"""Folder operations on any Hadoop-compatible file system configured for the cluster."""

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """Wrapper for Hadoop FileSystem operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self._path, name))

    def names(self) -> list[str]:
        """List the names of all entries in the folder, fetching them from the JVM in one call."""
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def filled_files(self, pattern: str) -> list[str]:
        """List the names of non-empty files matching a glob pattern. Only matches are fetched from the JVM."""
        statuses = self._fs.listStatus(
            self._path, getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        )
        return [
            status.getPath().getName()
            for status in statuses
            if status.isFile() and status.getLen()
        ]

    def total_size(self, name: str) -> int:
        """Return the total size of a file or subfolder in bytes, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._new_path(self._path, name)).getLength()
            if self.has(name)
            else 0
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically by renaming a temporary file; return False if it already exists."""
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.has(name) and self._fs.rename(
            temp_path, self._new_path(self._path, name)
        ):
            return True
        if not self.has(name):
            raise OSError(f"Could not create {self._path}/{name}")
        return False

    def temporary_child(self) -> str:
        """Create a temporary subfolder that is deleted when the application exits, and return its URI."""
        temp_path = self._new_path(self._path, f"scratch-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_path)
        self._fs.deleteOnExit(temp_path)
        return self._fs.makeQualified(temp_path).toString()
