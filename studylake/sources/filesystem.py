"""Directory operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Folder:
    """A path on a file system accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = self._java_class("org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for APIs that default to the local file system."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether a directory or file exists at this path."""
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._location)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def add_file(self, name: str, content: bytes) -> None:
        """Write a small file to the directory, unless the file already exists."""
        file = self / name
        if not file.exists():
            with closing(self._files.create(file._location, False)) as stream:
                stream.write(content)

    def read_file(self, name: str) -> bytes:
        """Read the contents of a small file in the directory."""
        with closing(self._files.open((self / name)._location)) as stream:
            return bytes(stream.readAllBytes())

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the paths from the JVM as one string, since a Py4J call per entry would be slow.
        entries = self._files.listStatus(self._location)
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        joined = self._java_class("scala.Predef").genericWrapArray(paths).mkString("\0")
        return [path.rpartition("/")[2] for path in joined.split("\0") if path]

    def move_to(self, target: "Folder") -> None:
        """Move with a single rename, or raise FileExistsError if the target already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}")
        # If a concurrent writer created the target first, Hadoop moved this directory inside it.
        nested = target / self._location.getName()
        if nested.exists():
            self._files.rename(nested._location, self._location)
            raise FileExistsError(target.path)

    def reserve(self, prefix: str) -> tuple["Folder", Callable[[], None]]:
        """Return a unique child path and a callback that deletes it recursively."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        return folder, lambda: folder._files.delete(folder._location, True)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator["Folder"]:
        """Yield a unique child path and delete it recursively when the context exits."""
        folder, cleanup = self.reserve(prefix)
        try:
            yield folder
        finally:
            cleanup()

    def until_exit(self, prefix: str) -> "Folder":
        """Create a unique subdirectory that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.create()
        folder._files.deleteOnExit(folder._location)
        return folder

    def _java_class(self, name: str) -> JavaClass:
        # Resolve the full name at once to avoid a failed classpath lookup per package segment.
        return getattr(self.spark._jvm, name)
