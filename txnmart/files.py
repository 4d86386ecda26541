"""Parquet write settings and file operations that Spark lacks, for any Hadoop-compatible file system."""

from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession

# Parquet limits row groups by byte size, which means millions of rows for these narrow tables. Smaller row groups let
# readers split a file across tasks even after a skewed write, and improve data skipping based on statistics.
ROWS_PER_GROUP = 128 * 1024

# For persistent files only. Scratch files skip zstd because Spark uses their size to decide whether to broadcast them.
_ZSTD_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def write_parquet(df: DataFrame, path: str, compact: bool = False) -> None:
    """Append ``df`` to ``path`` as new Parquet files, using zstd for higher compression if ``compact`` is set."""
    writer = df.write.option("parquet.block.row.count.limit", ROWS_PER_GROUP)
    writer.options(**_ZSTD_WRITE_OPTIONS if compact else {}).parquet(
        path, mode="append"
    )


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = _get_hadoop_path_class(spark)
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(path)


class TemporaryFolder:
    """A new, uniquely named directory under ``parent``, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._made = _get_hadoop_path_class(spark)(parent, f"{label}-{uuid4().hex}")
        self._fs = self._made.getFileSystem(spark._jsc.hadoopConfiguration())
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)
        self.path: str = self._fs.makeQualified(self._made).toString()

    def remove(self) -> None:
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)


def _get_hadoop_path_class(spark: SparkSession) -> JavaClass:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")
