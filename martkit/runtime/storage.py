"""Driver-side file operations on any Hadoop-compatible file system. None of them runs a Spark job."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def full_path(self) -> str:
        """Return the fully qualified path, including the scheme, in the format Spark uses for file paths."""
        return self._files.makeQualified(self._path).toString()

    def modified_millis(self) -> int:
        return self._files.getFileStatus(self._path).getModificationTime()

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern, in alphabetical order."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._child(pattern)) or []
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f"{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def _child(self, name: str):
        return self._hadoop_path(self._path, name)


class TemporaryFolder(Folder):
    """A uniquely named folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/martkit-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
