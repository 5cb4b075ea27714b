"""Paths on any file system accessible to the Spark session."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through Hadoop so that the cluster's credentials apply.

    Only used for I/O on small metadata files; Spark itself reads and writes all data.
    """

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def qualified_uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every machine and outside Hadoop."""
        file_system, path = self.resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        file_system, path = self.resolve()
        return file_system.exists(path)

    def is_folder(self) -> bool:
        file_system, path = self.resolve()
        return file_system.isDirectory(path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        file_system, path = self.resolve()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def last_name(self, pattern: str) -> str | None:
        """Return the alphabetically last name matching a glob. Other matches are not fetched from the JVM."""
        file_system, glob_path = (self / pattern).resolve()
        entries = file_system.globStatus(glob_path)
        return entries[-1].getPath().getName() if entries else None

    def make_folder(self) -> None:
        file_system, path = self.resolve()
        file_system.mkdirs(path)

    def read_text(self) -> str:
        file_system, path = self.resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file. It must not already exist."""
        temp_file = (
            Location(self.spark, self.uri.rpartition("/")[0]) / f".{uuid.uuid4().hex}"
        )
        file_system, path = temp_file.resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, which must not already exist."""
        file_system, path = self.resolve()
        _, new_path = target.resolve()
        if file_system.exists(new_path) or not file_system.rename(path, new_path):
            raise FileExistsError(
                f"{target.uri} is taken; another job may have written it"
            )

    def resolve(self):
        """Return the Hadoop `FileSystem` and `Path` for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
