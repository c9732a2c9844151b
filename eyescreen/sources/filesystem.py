"""Small-file I/O and directory listings on any file system accessible to the Spark session."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Location:
    """A file or directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._filesystem = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The absolute path with its scheme, not percent-encoded."""
        return self._filesystem.makeQualified(self._path).toString()

    @property
    def arrow_uri(self) -> str:
        """The equivalent ``pyarrow.fs`` URI, for Python workers, which cannot access the Hadoop API."""
        return re.sub(r"^s3a:", "s3:", quote(self.uri, safe=":/@"))

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._filesystem.listStatus(self._path)
        )
        # Join in the JVM, because one Py4J call per name takes seconds for thousands of entries.
        joined = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._filesystem.getContentSummary(self._path).getLength()

    def read(self) -> bytes:
        stream = self._filesystem.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes = b"") -> None:
        """Write a new file. Fails without overwriting if the file already exists."""
        stream = self._filesystem.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_if_missing(self) -> bool:
        """Create an empty file if none exists, and return whether this call created it."""
        return self._filesystem.createNewFile(self._path)

    def make_folder(self) -> None:
        self._filesystem.mkdirs(self._path)

    def rename(self, target: Location) -> None:
        if not self._filesystem.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.uri} to {target.uri}.")


def relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return a column with each row's decoded source file path, relative to the scanned ``folder``."""
    # Spark percent-encodes the path. Escape literal plus signs so that url_decode does not turn them into spaces.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(Location(spark, folder).uri.rstrip("/")) + 2))
