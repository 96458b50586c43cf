"""Basic file operations on any Hadoop-compatible file system that Spark is configured for."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. Paths are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def is_folder(self, name: str) -> bool:
        return self._fs.getFileStatus(self._resolve(name)).isDirectory()

    def names(self, subdir: str) -> list[str]:
        """Return the sorted non-hidden names in a subdirectory, or [] if it doesn't exist."""
        if not self.exists(subdir):
            return []
        entries = self._fs.listStatus(self._resolve(subdir))
        names = [entry.getPath().getName() for entry in entries]
        return sorted(name for name in names if not name.startswith("."))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file or directory tree, or 0 if it doesn't exist."""
        if not self.exists(name):
            return 0
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file; fail if it already exists."""
        stream = self._fs.create(self._resolve(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, staging_path: str, name: str) -> None:
        """Rename a staged file or directory to its final path; fail if the target exists."""
        target = self._resolve(name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._resolve(staging_path), target
        ):
            raise FileExistsError(
                f"could not publish {self / name}; is another job writing it?"
            )

    def remove_at_exit(self) -> None:
        """Mark a scratch directory created by this application for deletion on exit."""
        self._fs.deleteOnExit(self._path_class(self.path))

    def _resolve(self, name: str):
        return self._path_class(self / name)
