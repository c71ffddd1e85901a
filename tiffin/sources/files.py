"""File operations that the DataFrame API lacks, for any file system that Spark can access."""

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for a location, using the session's settings and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the path as a normalized, fully qualified URI."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def partitions(self, folder: str, column: str) -> dict[str, str]:
        """Return the partition folders for a column, keyed by partition value."""
        prefix = f"{column}="
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )
        return {
            name.removeprefix(prefix): f"{folder}/{name}"
            for name in names
            if name.startswith(prefix)
        }

    def has_visible_file(self, folder: str) -> bool:
        """Return whether a folder or any subfolder contains a non-hidden file that Spark would read."""
        if not self.exists(folder):
            return False
        files = self._fs.listFiles(self._path(folder), True)
        while files.hasNext():
            if not files.next().getPath().getName().startswith(("_", ".")):
                return True
        return False

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically. Fails if the path already exists."""
        temp_path = f"{path.rpartition('/')[0]}/_{uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Fails if the target already exists."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            error_type = FileExistsError if self.exists(target) else OSError
            raise error_type(f"cannot move {source} to {target}")


class UniqueFolder(FileSystem):
    """A new, randomly named folder. The library never deletes anything outside these folders."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/{uuid4().hex}"

    def child(self, prefix: str) -> str:
        """Return a new, unique path inside this folder."""
        return f"{self.path}/{prefix}-{uuid4().hex[:12]}"

    def discard(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._path(self.path), True)

    def discard_on_exit(self) -> None:
        """Delete the folder when the application exits."""
        self.make_folder(self.path)
        self._fs.deleteOnExit(self._path(self.path))
