"""A minimal Hadoop FileSystem wrapper that works on any file system Spark is configured for."""

import re
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def absolute(self) -> str:
        return self._files.makeQualified(self._path).toString()

    @property
    def as_pattern(self) -> str:
        """The absolute path with glob metacharacters escaped, so that it matches only this path."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.absolute)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def has_match(self, pattern: str) -> bool:
        return len(self._matching(pattern)) > 0

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this folder."""
        return [
            status.getPath().toString().removeprefix(f"{self.absolute}/")
            for status in self._matching(pattern)
        ]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def pending(self) -> "Location":
        """Return a unique sibling path for staging content before it is published."""
        return Location(self._spark, f"{self.absolute}.{uuid.uuid4().hex}.pending")

    def publish(self, staged: "Location") -> None:
        """Rename a staged file or folder to this path; raise ``FileExistsError`` if the path already exists."""
        self._files.mkdirs(self._path.getParent())
        if self.exists() or not self._files.rename(staged._path, self._path):
            raise FileExistsError(self.absolute)

    def publish_text(self, text: str) -> None:
        self.publish_bytes(text.encode())

    def publish_bytes(self, content: bytes) -> None:
        """Create a new file atomically by writing to a staging path and renaming it."""
        staged = self.pending()
        stream = self._files.create(staged._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(staged)

    def _matching(self, pattern: str) -> list:
        return (
            self._files.globStatus(
                Location(self._spark, f"{self.as_pattern}/{pattern}")._path
            )
            or []
        )


class TemporaryFolder(Location):
    """A randomly named folder created by this process and deleted by :meth:`remove` or when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
