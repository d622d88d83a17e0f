"""Replay archived deliveries as their original files, for backfills and test runs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, expr, lit, some, when

from lakewright import filesystem, scratch
from lakewright.sinks.exports import LOSSLESS_CSV_OPTIONS
from lakewright.sources.records import PARTS_DIR_SUFFIX
from lakewright.sqltext import col

# Metadata columns that identify the source file of each row in an archived feed.
FILE_COLUMNS = ("delivery", "file_name", "landed_at")
FEED_FOLDER = "feed"
LINES_PER_PIECE = 2_000_000
# Only needed when a value contains a line break. These options make files non-splittable.
MULTILINE_CSV = {"multiLine": "true", "lineSep": "\n"}


class _StagedFile(NamedTuple):
    delivery: int
    folder: str
    file_name: str
    path: str

    @property
    def extension(self) -> str:
        return self.file_name.rpartition(".")[2]


class FileReplay:
    """Replays archived files into landing folders in delivery order.

    One Spark job writes all files to a staging area. Each file is delivered by renaming it, so
    readers never see a partially written file. A file too large for one task to write is split
    into part files, each with the original name and header, which readers count and report as one
    logical file.

    Attributes:
        options: The reader options required to read the files.
        deliveries: The delivery numbers in the archive, in ascending order.
        contents: The distinct (landing folder, file extension) pairs.
    """

    def __init__(
        self, spark: SparkSession, staged: str, options: Mapping[str, str]
    ) -> None:
        self._spark = spark
        self._root = scratch.create_scratch_dir(spark)
        self._waiting = set(map(_parse_staged_path, filesystem.glob(spark, staged)))
        self._pieces: Counter[tuple[str, str]] = Counter()
        self.options = dict(options)
        self.deliveries = sorted({file.delivery for file in self._waiting})
        self.contents = sorted(
            {(file.folder, file.extension) for file in self._waiting}
        )

    @classmethod
    def of_feed(cls, feed: DataFrame) -> FileReplay:
        """Stage CSV files with headers from rows that include ``delivery`` and ``file_name``."""
        spark = feed.sparkSession
        staging_dir = f"{scratch.create_scratch_dir(feed.sparkSession)}/staged"
        dtypes = {
            name: dtype for name, dtype in feed.dtypes if name not in FILE_COLUMNS
        }
        data_columns = [
            _format_plain_number(name) if dtypes[name] == "double" else col(name)
            for name in dtypes
        ]
        row_text = concat_ws(
            "", *[col(name) for name in dtypes if dtypes[name] == "string"]
        )
        observation = Observation()
        (
            feed.hint("rebalance", "file_name")
            .observe(
                observation,
                some(row_text.contains("\n") | row_text.contains("\r")).alias("breaks"),
            )
            .select(
                *data_columns, "delivery", lit(FEED_FOLDER).alias("folder"), "file_name"
            )
            .write.partitionBy("delivery", "folder", "file_name")
            .options(**LOSSLESS_CSV_OPTIONS)
            .csv(staging_dir)
        )
        return cls(
            spark,
            f"{staging_dir}/*/*/*/part-*",
            MULTILINE_CSV if observation.get["breaks"] else {},
        )

    @classmethod
    def of_lines(
        cls, lines: DataFrame, document_folders: Sequence[str] = ()
    ) -> FileReplay:
        """Stage text files from rows of ``line_text``, ``line_no``, file name, folder and delivery.

        Files in ``document_folders`` each hold a single document, so they are never split.
        """
        spark = lines.sparkSession
        staging_dir = f"{scratch.create_scratch_dir(lines.sparkSession)}/staged"
        is_document = F.col("folder").isin(list(document_folders))
        part_index = when(is_document, 0).otherwise(
            expr(f"(line_no - 1) DIV {LINES_PER_PIECE}")
        )
        parts_df = lines.withColumn("piece", part_index)
        headers_df = lines.filter(
            (F.col("line_no") == 1) & F.col("file_name").endswith(".csv")
        )
        overflow_df = parts_df.filter(F.col("line_no") > LINES_PER_PIECE).filter(
            ~is_document
        )
        overflow_headers_df = (
            overflow_df.select("file_name", "piece")
            .distinct()
            .join(headers_df, "file_name")
        )

        partition_columns = ["delivery", "folder", "file_name", "piece"]
        (
            parts_df.unionByName(overflow_headers_df)
            .repartition("file_name", "piece")
            .sortWithinPartitions(*partition_columns, "line_no")
            .select(*partition_columns, "line_text")
            .write.partitionBy(*partition_columns)
            .option("maxRecordsPerFile", 0)
            .text(staging_dir)
        )
        return cls(spark, f"{staging_dir}/*/*/*/*/part-*", {})

    def folder(self, name: str = FEED_FOLDER) -> str:
        """Return the path of a landing folder, creating the folder if it does not exist."""
        path = f"{self._root}/{name}"
        filesystem.make_folder(self._spark, path)
        return path

    def deliver(self, max_delivery: int | None = None) -> FileReplay:
        """Move pending files to their landing folders, through ``max_delivery`` (default: all)."""
        due_files = {
            file
            for file in self._waiting
            if max_delivery is None or file.delivery <= max_delivery
        }
        moves = [(file.path, self._destination(file)) for file in sorted(due_files)]
        filesystem.move_files(self._spark, self._root, moves)
        self._waiting -= due_files
        return self

    def _destination(self, file: _StagedFile) -> str:
        part_index = self._pieces[file.folder, file.file_name]
        self._pieces[file.folder, file.file_name] += 1
        path = f"{file.folder}/{file.file_name}"
        return (
            f"{path}{PARTS_DIR_SUFFIX}/{part_index}/{file.file_name}"
            if part_index
            else path
        )


def _parse_staged_path(path: str) -> _StagedFile:
    partition_values = dict(part.partition("=")[::2] for part in path.split("/"))
    names = [unquote(partition_values[column]) for column in ("folder", "file_name")]
    for name in names:
        if "/" in name or name.startswith(("_", ".")):
            raise ValueError(
                f"{name!r} is not a name under which Spark would read a landed file"
            )
    return _StagedFile(int(partition_values["delivery"]), *names, path)


def _format_plain_number(name: str) -> Column:
    """Format a double without the scientific notation Java uses for very large or small values."""
    text = col(name).cast("string")
    decimal_text = coalesce(col(name).try_cast("decimal(38,18)").cast("string"), text)
    magnitude = F.abs(col(name))
    is_plain = (magnitude == 0) | ((magnitude >= 1e-3) & (magnitude < 1e7))
    return when(is_plain, text).otherwise(decimal_text).alias(name)
