"""File system operations missing from the DataFrame API, for any storage that Spark supports."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

from marketbars.runtime import make_unique_name


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = self._jvm_class("org.apache.hadoop.fs.Path")(path)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._store.makeQualified(self._path).toString()

    def child(self, name: str) -> "Folder":
        """Return the subdirectory with the given name."""
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._store.exists(self._path)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._store.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Fetch all paths from the JVM as one string; a Py4J call per path would be much slower.
        paths = self._jvm_class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._store.listStatus(self._path)
        )
        listing = self._jvm_class("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f"/{make_unique_name('_draft')}")
        stream = self._store.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._store.rename(temp_path, self._path.suffix(f"/{name}")):
            raise OSError(f"could not write {self.path}/{name}")

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._store.open(self._path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_files(self, files: Iterable[str], target: "Folder") -> None:
        """Move files to the same relative paths in ``target``, skipping any that already exist."""
        for file in files:
            source, destination = (
                folder._path.suffix(f"/{file}") for folder in (self, target)
            )
            self._store.mkdirs(destination.getParent())
            if not (
                self._store.exists(destination)
                or self._store.rename(source, destination)
            ):
                raise OSError(f"could not move {self.path}/{file} to {target.path}")

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["Folder"]:
        """Create a uniquely named temporary subdirectory and delete it when the block succeeds.

        If the block raises, the directory is kept because a retry may need its contents.
        """
        temp_dir = self.child(make_unique_name(prefix))
        temp_dir.create()
        yield temp_dir
        self._store.delete(temp_dir._path, True)

    def _jvm_class(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, name)
