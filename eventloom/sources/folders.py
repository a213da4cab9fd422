"""Directory operations on any Hadoop-compatible file system: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A Hadoop FileSystem wrapper for one path, using the Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def full_path(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry called ``name``."""
        return self._files.exists(self._hadoop_path(self._path, name))

    def holds_any(self, pattern: str) -> bool:
        """Return whether any entry matches the glob ``pattern``. The listing stays in the JVM."""
        return bool(self._files.globStatus(self._hadoop_path(self._path, pattern)))

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._path)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the names of the directory's immediate children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry in the directory. Raises ``OSError`` if the target exists or the rename fails."""
        source, target = (
            self._hadoop_path(self._path, name) for name in (old_name, new_name)
        )
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(
                f"cannot rename {old_name} to {new_name} in {self.path}; is another job writing there?"
            )

    def read_text(self, name: str) -> str:
        """Read a small text file in the directory. Raises ``FileNotFoundError`` if it does not exist."""
        if not self.holds(name):
            raise FileNotFoundError(f"{self.path} has no {name}")
        stream = self._files.open(self._hadoop_path(self._path, name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a small text file. The file must not already exist."""
        staging_file = f"_pending-{uuid.uuid4().hex}"
        stream = self._files.create(self._hadoop_path(self._path, staging_file))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(staging_file, name)
