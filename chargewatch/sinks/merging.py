"""Merging the many small files of a streamed landing into few large ones per day.

Every micro-batch of the landing stream leaves at least one file for each day
it saw.  A merge writes such days again, as files of a chosen size, to a new
folder and deletes nothing.  Spark marks the folder as complete in one step;
from then on :func:`read_landed` takes these days from there.  So a reader sees
every row once at any moment, a merge that was stopped counts for nothing, and
a batch that is replayed later rewrites only files that are no longer read.

Files that merged ones replaced stay until someone removes them, since a
reader that began earlier may still use them.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.sinks.files import LANDED_COLUMNS, MERGED, landed_parts, merge_path, with_day

FILE_BYTES = 128 * 1024 * 1024


def _rows_with_files(spark: SparkSession, root: str) -> DataFrame:
    """The landed rows with the ``file`` that holds them, its size, its batch and its merge."""
    places = ("_metadata.file_path AS file", "_metadata.file_size AS file_bytes", "batch_id")
    columns = [f"`{c}`" for c in LANDED_COLUMNS]
    first, *merged = landed_parts(spark, root)
    rows = first.selectExpr(*columns, *places, "CAST(NULL AS STRING) AS merge")
    for part in merged:
        rows = rows.union(part.selectExpr(*columns, *places, "merge"))
    return rows


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Rows and data files of each day of the landed table: ``day, row_count, files``."""
    per_file = with_day(_rows_with_files(spark, root)).groupBy("day", "file").agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy("day").agg(F.sum("rows").alias("row_count"), F.count("file").alias("files"))


def _next_number(spark: SparkSession, root: str) -> int:
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{MERGED}")
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [m.getPath().getName() for m in fs.listStatus(folder)] if fs.exists(folder) else []
    return 1 + max((int(n.removeprefix("merge=").split("-")[0]) for n in names), default=0)


def merge_landed(spark: SparkSession, root: str, last_batch: int, file_bytes: int = FILE_BYTES) -> None:
    """Write each day that has more files than its size calls for as files of about ``file_bytes``.

    ``last_batch`` is the newest batch known to be landed completely; younger
    ones are left alone.  Days that are merged already and got no new rows are
    not written again.  Run one merge of a table at a time.
    """
    rows = _rows_with_files(spark, root).where(f"merge IS NOT NULL OR batch_id <= {int(last_batch)}")
    rows = rows.withColumn("_day", F.coalesce("day", F.lit("")))
    files = rows.groupBy("_day", "file", "file_bytes").agg(F.count_if(F.col("merge").isNull()).alias("unmerged"))
    days = files.groupBy("_day").agg(
        F.count("file").alias("files"),
        F.ceil(F.sum("file_bytes") / F.lit(file_bytes)).alias("_wanted"),
        F.sum("unmerged").alias("unmerged"),
    )
    due = days.where("unmerged > 0 AND files > _wanted").select("_day", "_wanted").collect()
    if not due:
        return
    # The pieces of all days are numbered on, so that each task writes one piece and reads no other's rows.
    ends = list(accumulate(wanted for _, wanted in due))
    numbered = [(day, wanted, end - wanted) for (day, wanted), end in zip(due, ends, strict=True)]
    plan = spark.createDataFrame(numbered, "_day string, _wanted long, _first long")
    piece = F.col("_first") + F.pmod(F.xxhash64("source_file", "line_no"), F.col("_wanted"))
    (
        rows.join(F.broadcast(plan), "_day")
        .repartitionById(ends[-1], piece.cast("int"))
        .select(*LANDED_COLUMNS)
        .write.partitionBy("day")
        .parquet(merge_path(root, _next_number(spark, root), last_batch))
    )
