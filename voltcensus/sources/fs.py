"""Small file-system operations through Hadoop's ``FileSystem`` API.

Going through the session's Hadoop configuration means the same code works for
``file:``, ``hdfs:`` and object-store paths, exactly as Spark's own readers and
writers see them. Only metadata operations live here (exists, list, rename,
removing a staging directory this process made); data always moves through
Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """The Hadoop file system that owns ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._conf = sc._jsc.hadoopConfiguration()
        self._fs = self._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def qualify(self, path: str) -> str:
        """The fully qualified form of ``path`` (scheme and authority added)."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def list_names(self, path: str) -> list[str]:
        """Names of the entries directly under ``path``; empty if it is absent."""
        if not self.exists(path):
            return []
        # One text holds all paths, since every call into the JVM takes its time; no path holds a NUL.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(self._fs.listStatus(self._path(path)))
        each = self._jvm.org.apache.commons.collections4.IteratorUtils.getIterator(paths)
        joined = self._jvm.org.apache.commons.lang3.StringUtils.join(each, "\0")
        return sorted(entry.rpartition("/")[2] for entry in joined.split("\0")) if joined else []

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, failing if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def delete_own(self, path: str) -> None:
        """Remove a directory this process created in the same run (staging)."""
        self._fs.delete(self._path(path), True)
