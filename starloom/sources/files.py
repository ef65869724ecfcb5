"""File access through the session's Hadoop FileSystem API, supporting any path Spark can read."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._path).getLength()

    def holds(self, relative_path: str) -> bool:
        return self._files.exists(self._new_path(self._path, relative_path))

    def children(self) -> list[str]:
        """Return the sorted names of direct children, or [] if the folder is missing. Names must not contain commas."""
        if not self.exists():
            return []
        # Fetch all paths as one "{path,path}" string to avoid several JVM calls per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(re.findall(r"/([^/,]+)[,}]", joined_paths))

    def write_text(self, relative_path: str, text: str) -> None:
        """Create a small text file. Fails if it already exists."""
        with closing(
            self._files.create(self._new_path(self._path, relative_path), False)
        ) as stream:
            stream.write(bytearray(text.encode()))

    def read_text(self, relative_path: str) -> str:
        with closing(
            self._files.open(self._new_path(self._path, relative_path))
        ) as stream:
            return stream.readAllBytes().decode()
