"""Listing, renaming and small-file I/O under a root path on any Spark-supported file system."""

from pyspark.sql import SparkSession


class FileTree:
    """File system operations relative to ``root``. No operation deletes or overwrites data."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def locate(self, relative_path: str) -> str:
        """Resolve a relative path against the root."""
        return f"{self.root}/{relative_path}"

    def exists(self, relative_path: str = "") -> bool:
        """Return whether the path exists. Defaults to the root."""
        return self._fs.exists(self._path(relative_path))

    def names(self, folder: str = "") -> list[str]:
        """List a directory's entries visible to Spark readers. Returns ``[]`` if it is missing."""
        entries = self._fs.listStatus(self._path(folder)) if self.exists(folder) else ()
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_of(self, folder: str) -> int:
        """Return the total size of a directory's files in bytes."""
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, folder: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(folder))

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory. ``target`` must not exist, but its parent directory must."""
        path = self._path(target)
        if self._fs.exists(path):
            raise FileExistsError(f"{self.locate(target)} already exists")
        if not self._fs.rename(self._path(source), path):
            raise OSError(
                f"cannot rename {self.locate(source)} to {self.locate(target)}"
            )

    def read_text(self, file: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._path(file))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, file: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._path(file), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _path(self, relative_path: str):
        return self._new_path(self.locate(relative_path))
