"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from lakewright.session import is_single_machine, parallelism, temporary_settings

# Object stores implement rename as a copy, so run several moves concurrently.
CONCURRENT_MOVES = 16
MAX_DRIVER_LISTED_PATHS = 1024


@cache
def _hadoop_class(jvm: JVMView, name: str) -> JavaClass:
    return getattr(jvm, f"org.apache.hadoop.{name}")


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return _hadoop_class(spark._jvm, "fs.Path")(path)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the filesystem scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths matching a Hadoop glob pattern, sorted by name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    paths = _hadoop_class(spark._jvm, "fs.FileUtil").stat2Paths(
        fs.globStatus(hadoop_path)
    )
    return [path.toString() for path in paths or []]


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names, non-recursively. For a file, list only its own name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


class TemporaryFolder:
    """A unique temporary directory under ``parent``, deleted on exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        path = f"{parent.rstrip('/')}/lakewright-{uuid.uuid4().hex}"
        self._filesystem, self._location = _get_filesystem_and_path(spark, path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)
        self.path: str = self._filesystem.makeQualified(self._location).toString()

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)


def move_files(
    spark: SparkSession, root: str, moves: Iterable[tuple[str, str]]
) -> None:
    """Move files to paths under ``root`` on the same filesystem, creating directories as needed."""
    fs, _ = _get_filesystem_and_path(spark, root)
    moves = {source: f"{root}/{destination}" for source, destination in moves}

    def move_file(source: str) -> None:
        if not fs.rename(
            _hadoop_path(spark, source), _hadoop_path(spark, moves[source])
        ):
            raise OSError(f"could not move {source} to {moves[source]}")

    for parent_dir in {
        destination.rpartition("/")[0] for destination in moves.values()
    }:
        fs.mkdirs(_hadoop_path(spark, parent_dir))
    with ThreadPoolExecutor(CONCURRENT_MOVES) as pool:
        list(pool.map(move_file, moves))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 control file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 control file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting it if it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def load(
    spark: SparkSession, reader: DataFrameReader, paths: Sequence[str]
) -> DataFrame:
    """Load ``paths`` with ``reader``, avoiding Spark's default of one listing task per path."""
    if len(paths) == 1:
        return reader.load(paths[0])
    conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism(spark)
    }
    if is_single_machine(spark):
        conf["spark.sql.sources.parallelPartitionDiscovery.threshold"] = (
            MAX_DRIVER_LISTED_PATHS
        )
    with temporary_settings(spark, conf, override=False):
        return reader.load(list(paths))


def get_scan_size(scan_df: DataFrame) -> tuple[int, int]:
    """Return a scan's file count and size in bytes, using its cached file listing."""
    size_bytes = scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return len(scan_df._jdf.inputFiles()), int(size_bytes)


def list_files(
    spark: SparkSession, paths: Sequence[str], **options: object
) -> DataFrame:
    """Return one row per data file with ``file_path``, ``file_name`` and ``size_bytes``.

    File contents are not read. Marker, checksum and other hidden files are excluded.
    """
    files_df = load(spark, spark.read.format("binaryFile").options(**options), paths)
    return files_df.selectExpr(
        "_metadata.file_path", "_metadata.file_name", "length AS size_bytes"
    )
