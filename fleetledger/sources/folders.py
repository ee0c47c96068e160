"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Folder:
    """A path resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = _java_class(spark, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every node."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """List the names of the directory's entries, or return an empty list if it does not exist."""
        statuses = self._files.listStatus(self._location) if self.exists() else []
        if not statuses:
            return []
        paths = _java_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        # One Py4J call per entry is slow for a long listing, so fetch it as a single string: {path,path,...}.
        listing = _java_class(
            self.spark, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        prefix = f"{paths[0].getParent().toString()}/"
        return [name[:-1] for name in listing.split(prefix)[1:]]

    def rename_to(self, target: Folder) -> None:
        """Rename the directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class TempFolder(Folder):
    """A uniquely named temporary directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent}/fleetledger-{label}-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)
