"""File operations missing from the DataFrame API, for any file system configured on the cluster."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        hadoop_path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._system.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def _child(self, name: str):
        return self._location.suffix(f"/{name}")

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in sorted order."""
        statuses = self._system.globStatus(self._child(pattern)) or []
        return [
            status.getPath().toString().removeprefix(f"{self.path}/")
            for status in statuses
        ]

    def holds(self, name: str) -> bool:
        """Return whether a file or folder with the given name exists."""
        return self._system.exists(self._child(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        src_path = self._child(name)
        dst_path = self._child(new_name)
        if self._system.exists(dst_path) or not self._system.rename(src_path, dst_path):
            raise FileExistsError(
                f"{self.path}/{new_name} was published by another writer"
            )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically, without overwriting an existing one."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)


class TempFolder(Folder):
    """A uniquely named temporary folder that is deleted when the application exits.

    This is the only type of folder that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/dealtrail-{uuid4().hex}")
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately instead of at application exit."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
