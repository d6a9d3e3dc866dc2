"""Readers for the landed log, raw JSON-lines files, the province list and the board.

Every reader declares its schema, so no inference pass runs over the data, and
returns a lazy DataFrame: filters and column selections placed on top of it
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewatch.functions.schema import BOARD_SCHEMA, LANDED_LOG_SCHEMA, PROVINCE_LINES_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed_log(spark: SparkSession, path: str) -> DataFrame:
    """The landed log table: ``source_file, line_no, received_at, line``."""
    return spark.read.schema(LANDED_LOG_SCHEMA).parquet(path)


def read_province_lines(spark: SparkSession, path: str) -> DataFrame:
    """The province code list as numbered text lines: ``line_no, line``."""
    return spark.read.schema(PROVINCE_LINES_SCHEMA).parquet(path)


def read_board(spark: SparkSession, path: str) -> DataFrame:
    """A serving-table snapshot: ``time, province, failNumber, failRate``."""
    return spark.read.schema(BOARD_SCHEMA).parquet(path)


def _raw_text(df: DataFrame) -> DataFrame:
    """Text-source rows with their file, split start, file time and line text."""
    return df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line"),
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """Add ``line_no`` to text rows (``source_file, block_start, received_at, line``).

    ``line_no`` is the 1-based position of the line in its file.  Large files
    are read as several splits in parallel, so no task has to hold a whole
    file: each row's position inside its split comes from its increasing row
    id, and each split's offset is the number of lines in the earlier splits
    of the same file.  Those offsets come from one small table with a row per
    split, so only split counts move between tasks.
    """
    positioned = raw.withColumn("position", F.monotonically_increasing_id())
    splits = positioned.groupBy("source_file", "block_start").agg(
        F.count(F.lit(1)).alias("split_lines"), F.min("position").alias("first_position")
    )
    earlier = Window.partitionBy("source_file").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "source_file",
        "block_start",
        "first_position",
        F.coalesce(F.sum("split_lines").over(earlier), F.lit(0)).alias("offset"),
    )
    numbered = positioned.join(offsets, ["source_file", "block_start"])
    return numbered.select(
        "source_file",
        (F.col("offset") + F.col("position") - F.col("first_position") + 1).cast("long").alias("line_no"),
        "received_at",
        "line",
    )


def numbered_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``source_file, line_no, received_at, line``, one row per line.

    ``received_at`` is the file's modification time, the closest arrival time
    plain files carry.  See :func:`number_lines` for the numbering.
    """
    return number_lines(_raw_text(spark.read.text(path)))


def read_text_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw text files arriving in ``source_dir`` as a stream of unnumbered lines.

    Columns ``source_file, block_start, received_at, line``; each micro-batch
    holds whole files, so :func:`number_lines` numbers them inside the batch.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _raw_text(reader.load(source_dir))


def read_log_text(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Raw JSON-lines service log files, shaped like the landed log table.

    Without ``numbered``, ``line_no`` is null and the files are read only once.
    """
    if numbered:
        return numbered_text_lines(spark, path)
    line_no = F.lit(None).cast("long").alias("line_no")
    return _raw_text(spark.read.text(path)).select("source_file", line_no, "received_at", "line")


def read_province_text(spark: SparkSession, path: str) -> DataFrame:
    """A raw province code list text file as numbered lines: ``line_no, line``."""
    return numbered_text_lines(spark, path).select("line_no", "line")
