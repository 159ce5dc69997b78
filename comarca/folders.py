"""File system operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

# Matches Hadoop's FileStatus.toString() output for a file, on any file system.
_FILE_STATUS_PATTERN = r"(?s)path=(.*); isDirectory=false; length=(\d+);"
_GLOB_METACHARACTER = re.compile(r"[\\*?\[\]{}]")


class Folder:
    """A directory on any file system supported by the cluster's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._make_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._files.makeQualified(self._root).toString()

    def name(self) -> str:
        """Return the last path component."""
        return self._files.makeQualified(self._root).getName()

    def beside(self, name: str) -> "Folder":
        """Return the named sibling directory, with a fully qualified path."""
        parent = self._files.makeQualified(self._root).getParent()
        return Folder(self.spark, self._make_path(parent, name).toString())

    def has(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._files.exists(self._make_path(self._root, name))

    def is_vacant(self) -> bool:
        """Return whether the directory is empty or does not exist."""
        return not self.has(".") or not len(self._files.listStatus(self._root))

    def sizes(self, pattern: str) -> dict[str, int]:
        """Map the relative path of each glob match to its size in bytes. For small listings."""
        depth = pattern.count("/") + 1
        return {
            "/".join(status.getPath().toString().split("/")[-depth:]): status.getLen()
            for status in self._matching(pattern)
        }

    def files(self) -> DataFrame:
        """Recursively list each file's full ``path`` and ``bytes``, even if hidden or empty.

        The listing is built level by level and, like Spark's own file index, stays in the JVM.
        The Python-side cost scales with directory depth, not with the number of files.
        """
        jvm = self.spark._jvm
        commons = jvm.org.apache.commons.collections4
        statuses = jvm.java.util.ArrayList()
        to_string = commons.TransformerUtils.stringValueTransformer()
        for level in takewhile(
            len, (self._matching("*/" * depth + "*") for depth in count())
        ):
            commons.CollectionUtils.collect(
                commons.IteratorUtils.getIterator(level), to_string, statuses
            )
        string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
        status_ds = self.spark._jsparkSession.createDataset(statuses, string_encoder)
        files_df = DataFrame(status_ds.toDF(), self.spark).where(
            col("value").rlike(_FILE_STATUS_PATTERN)
        )
        path, size = (
            regexp_extract("value", _FILE_STATUS_PATTERN, group) for group in (1, 2)
        )
        return files_df.select(
            path.alias("path"), size.try_cast("bigint").alias("bytes")
        )

    def depth(self) -> int:
        """Return the number of components in the full path, including scheme and host."""
        return sum(map(bool, self.full_path().split("/")))

    def write(self, name: str, text: str = "") -> None:
        """Write a small file, such as a marker."""
        stream = self._files.create(self._make_path(self._root, name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory within this directory."""
        self._move(
            self._make_path(self._root, name), self._make_path(self._root, new_name)
        )

    def move_to(self, target: "Folder") -> None:
        """Move this directory to ``target``, which must not exist."""
        if target.has("."):
            raise FileExistsError(target.path)
        self._files.mkdirs(self._files.makeQualified(target._root).getParent())
        self._move(self._root, target._root)

    def create_until_exit(self) -> None:
        """Create the directory, which must not exist, and delete it on application exit."""
        self._create()
        self._files.deleteOnExit(self._root)

    @contextmanager
    def temporarily(self) -> Iterator[None]:
        """Create the directory, which must not exist, and delete it when the context exits."""
        self._create()
        try:
            yield
        finally:
            self._files.delete(self._root, True)

    def _create(self) -> None:
        if self._files.exists(self._root):
            raise FileExistsError(self._root.toString())
        self._files.mkdirs(self._root)

    def _move(self, source, target) -> None:
        if not self._files.rename(source, target):
            raise OSError(f"Could not move {source.toString()} to {target.toString()}")

    def _matching(self, pattern: str):
        escaped_root = self._make_path(_GLOB_METACHARACTER.sub(r"\\\g<0>", self.path))
        return self._files.globStatus(self._make_path(escaped_root, pattern)) or []
