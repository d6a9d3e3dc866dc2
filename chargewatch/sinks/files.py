"""File outputs: console text lines and the landed log with its quarantine."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargewatch.functions.schema import LOG_FIELDS
from chargewatch.operators.decode import require_valid

LANDED = "landed"
QUARANTINE = "quarantine"
LANDED_COLUMNS = ("source_file", "line_no", "received_at", *LOG_FIELDS, "day")
QUARANTINE_COLUMNS = ("source_file", "line_no", "received_at", "line", "reject_reason")

# Schema of the files under one outcome; ``day`` is the partition column and is
# declared as text so that partition discovery does not turn it into a number.
_OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
        *[T.StructField(name, T.StringType()) for name in LOG_FIELDS],
        T.StructField("reject_reason", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


# Merged files of days (see chargewatch.sinks.merging) lie in a folder that Spark
# skips when it reads the table's root, one folder for each merge.
MERGED = "_merged"
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the single ``line`` column as text files.

    When ``lines`` is sorted, Spark range-partitions it and numbers the part
    files in order, so reading the files by name gives the report order.
    """
    lines.select("line").write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))


def outcome_rows(decoded: DataFrame) -> DataFrame:
    """Decoded lines shaped for the landing layout, with ``outcome`` and ``day``.

    Valid lines keep their 21 fields and the day (first 8 characters of the
    request id); rejected lines keep the raw line and the reason.
    """
    valid = F.col("reject_reason").isNull()
    return decoded.select(
        "source_file",
        "line_no",
        "received_at",
        F.when(~valid, F.col("line")).alias("line"),
        *[F.when(valid, F.col(name)).alias(name) for name in LOG_FIELDS],
        "reject_reason",
        F.when(valid, F.lit(LANDED)).otherwise(F.lit(QUARANTINE)).alias("outcome"),
        F.when(valid, F.substring("requestId", 1, 8)).alias("day"),
    )


def land(decoded: DataFrame, root: str, strict: bool = False) -> None:
    """Write valid lines to ``root/outcome=landed`` and rejects to ``root/outcome=quarantine``.

    ``decoded`` is the output of :func:`decode_log` over all 21 fields.  One
    job parses and writes every line once: the outcome and the day are
    partition columns, so landed rows are laid out by day and the quarantine
    keeps the raw line and its reason.  The write replaces ``root`` as a
    whole, so a rerun after a stop lands each input row once per occurrence.
    With ``strict`` the job instead fails on the first invalid line, naming
    its reason, and lands nothing.
    """
    if strict:
        decoded = require_valid(decoded)
    outcome_rows(decoded).write.mode("overwrite").partitionBy("outcome", "day").parquet(root)


def land_batch(decoded: DataFrame, root: str, batch_id: int) -> None:
    """Land one micro-batch under ``root``, replacing only that batch's partitions.

    The batch id is the innermost partition column and the write overwrites
    partitions dynamically, so replaying a batch after a failure rewrites
    exactly the files it wrote before and nothing else.
    """
    rows = outcome_rows(decoded).withColumn("batch_id", F.lit(batch_id).cast("long"))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("outcome", "day", "batch_id")
        .parquet(root)
    )


def quarantine(decoded: DataFrame, path: str) -> None:
    """Write only the rejected lines (raw text, reason, origin) to a quarantine table at ``path``."""
    rejected = decoded.where(F.col("reject_reason").isNotNull())
    rejected.select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _read_outcome(spark: SparkSession, root: str, outcome: str) -> DataFrame:
    return spark.read.schema(_OUTCOME_SCHEMA).parquet(root).where(F.col("outcome") == outcome)


def merged_days(spark: SparkSession, root: str) -> dict[str, tuple[int, int]]:
    """The newest complete merge of each day ('' for rows without one) and the last batch it holds."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{MERGED}")
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found: dict[str, tuple[int, int]] = {}
    for merge in fs.listStatus(folder) if fs.exists(folder) else []:
        number, last_batch = merge.getPath().getName().removeprefix("merge=").split("-")
        names = [child.getPath().getName() for child in fs.listStatus(merge.getPath())]
        if "_SUCCESS" in names:
            for name in names:
                if name.startswith("day="):
                    day = unquote(name.removeprefix("day="))
                    day = "" if day == _NO_DAY else day
                    found[day] = max(found.get(day, (-1, -1)), (int(number), int(last_batch)))
    return found


def merge_path(root: str, number: int, last_batch: int) -> str:
    return f"{root}/{MERGED}/merge={number}-{last_batch}"


def landed_parts(spark: SparkSession, root: str) -> list[DataFrame]:
    """The landed rows as up to two tables of files: those that batches wrote, and merged ones.

    A day's merged files stand for all its batches up to the last one they
    hold.  The choice is made here, once, so a merge that ends later changes
    nothing for whoever reads the result.
    """
    merges = merged_days(spark, root)
    batches = _read_outcome(spark, root, LANDED)
    if not merges:
        return [batches]
    day = F.coalesce("day", F.lit(""))
    last = F.create_map(*(F.lit(v) for d, (_, batch) in merges.items() for v in (d, batch)))
    newest = F.create_map(*(F.lit(v) for d, (n, batch) in merges.items() for v in (d, f"{n}-{batch}")))
    replaced = F.coalesce(F.col("batch_id") <= F.try_element_at(last, day), F.lit(False))
    merged = (
        spark.read.schema(T.StructType([*_OUTCOME_SCHEMA.fields, T.StructField("merge", T.StringType())]))
        .option("basePath", f"{root}/{MERGED}")
        .parquet(*(merge_path(root, *merge) for merge in sorted(set(merges.values()))))
    )
    return [batches.where(~replaced), merged.where(F.col("merge") == F.try_element_at(newest, day))]


def with_day(rows: DataFrame) -> DataFrame:
    """Landed rows with the day of those whose partition cannot tell an empty day from none.

    A filter on one day still reads only that day's partition.
    """
    without = rows.where("day IS NULL").withColumn("day", F.when(F.col("requestId").isNotNull(), F.lit("")))
    return rows.where("day IS NOT NULL").union(without)


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """The landed table under ``root`` (partitioned by ``day``)."""
    first, *merged = landed_parts(spark, root)
    rows = first.select(*LANDED_COLUMNS)
    for part in merged:
        rows = rows.union(part.select(*LANDED_COLUMNS))
    return with_day(rows)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined lines under ``root`` with their reject reason."""
    return _read_outcome(spark, root, QUARANTINE).select(*QUARANTINE_COLUMNS)
