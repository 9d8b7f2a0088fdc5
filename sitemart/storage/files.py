"""File operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any path that Spark can access.
"""

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(location).getFileSystem(hadoop_conf)

    def qualify(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def list_names(self, folder: str) -> list[str]:
        """Return the entry names directly under ``folder``, or an empty list if it is missing."""
        if not self.exists(folder):
            return []
        return [
            entry.getPath().getName()
            for entry in self._hadoop.listStatus(self._path(folder))
        ]

    def holds_data(self, path: str) -> bool:
        """Return whether ``path`` is or contains a file that Spark would not skip as hidden."""
        files = self._hadoop.listFiles(self._path(path), True)
        while files.hasNext():
            if not files.next().getPath().getName().startswith(("_", ".")):
                return True
        return False

    def make_folder(self, folder: str) -> None:
        self._hadoop.mkdirs(self._path(folder))

    def move(self, source: str, destination: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        if self.exists(destination):
            raise FileExistsError(destination)
        if not self._hadoop.rename(self._path(source), self._path(destination)):
            raise OSError(f"Could not move {source} to {destination}")

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def make_temporary_folder(self, parent: str) -> "TemporaryFolder":
        """Create a unique folder in ``parent`` that is deleted on release or application exit."""
        return TemporaryFolder(self, parent)


class TemporaryFolder:
    """A temporary folder created by this object. The library deletes no other kind of path."""

    def __init__(self, fs: FileSystem, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/stage-{uuid4().hex}"
        self._hadoop, self._folder = fs._hadoop, fs._path(self.path)
        self._hadoop.mkdirs(self._folder)
        self._hadoop.deleteOnExit(self._folder)

    def release(self) -> None:
        """Delete the folder immediately."""
        self._hadoop.delete(self._folder, True)
        self._hadoop.cancelDeleteOnExit(self._folder)
