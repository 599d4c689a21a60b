"""Directory operations used by the stores, on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark writes this marker as the last step of a job commit; the option ensures it is enabled.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


class Folder:
    """A directory that may not exist yet. Only deletes the temporary subdirectories it creates."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(self.path)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._committed: set[str] = set()

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._file_system.exists(self._root)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._root)

    @contextmanager
    def temporary_subfolder(self, name: str) -> Iterator[None]:
        """Create the subdirectory `name`, which must not exist yet, and delete it on exit."""
        subdir = self._to_path(self._root, name)
        if self._file_system.exists(subdir):
            raise FileExistsError(f"{self.path}/{name} is not new")
        self._file_system.mkdirs(subdir)
        try:
            yield
        finally:
            self._file_system.delete(subdir, True)

    def mark(self, name: str) -> None:
        """Create the empty marker file `name` in the directory if it does not exist."""
        self._file_system.createNewFile(self._to_path(self._root, name))

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._file_system.makeQualified(self._root).toString()

    def uri(self) -> str:
        """Return the absolute URI with an Arrow-compatible scheme."""
        uri = self._file_system.makeQualified(self._root).toUri().toASCIIString()
        return uri.replace("s3a://", "s3://", 1)

    def names(self) -> list[str]:
        """List the names of direct children, excluding hidden entries that Spark's readers skip."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._root)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Join the paths in the JVM to avoid two Py4J calls per entry.
        path_seq = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(paths)
        names = (
            path.rpartition("/")[2] for path in path_seq.mkString("\n").splitlines()
        )
        return [name for name in names if not name.startswith(("_", "."))]

    def has_committed(self, name: str, marker: str = SUCCESS_MARKER) -> bool:
        """Return whether the subdirectory `name` has a commit marker."""
        if name not in self._committed and self._has(f"{name}/{marker}"):
            self._committed.add(name)
        return name in self._committed

    def unused_path(self, prefix: str, number: str) -> str:
        """Return the child path `<prefix><number>`, zero-padding `number` until it is unused."""
        while self._has(prefix + number):
            number = f"0{number}"
        return f"{self.path}/{prefix}{number}"

    def _has(self, name: str) -> bool:
        return self._file_system.exists(self._to_path(self._root, name))
