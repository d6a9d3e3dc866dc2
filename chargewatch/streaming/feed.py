"""A feed of recharge requests for downstream systems: each request once, as it arrives.

Collectors send some lines again, and some land twice.  Of each request id only
the first line is passed on, by arrival (``received_at``, ``source_file``,
``line_no``).  What was passed on is itself the memory: a micro-batch is compared
with the ids that the feed's own table got in the last ``memory_hours``.  The
table is laid out by hour of arrival, so older hours are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.functions.expressions import sql_is_request
from chargewatch.functions.schema import REPORT_FIELDS
from chargewatch.operators.decode import decode_log, request_lines
from chargewatch.operators.phones import LATEST_FIELDS

FEED_COLUMNS = ("request_id", "source_file", "line_no", "received_at", *LATEST_FIELDS)
_STORED = (
    "request_id string, source_file string, line_no bigint, received_at timestamp, "
    + ", ".join(f"{name} string" for name in LATEST_FIELDS)
    + ", hour bigint, batch_id bigint"
)
_HOUR = "CAST(floor(unix_seconds(received_at) / 3600) AS BIGINT)"


def first_lines(lines: DataFrame) -> DataFrame:
    """The first line of each valid recharge request among ``lines``; each task keeps one row per id."""
    decoded = decode_log(request_lines(lines), (*REPORT_FIELDS, "phoneno"))
    valid = decoded.where(f"reject_reason IS NULL AND {sql_is_request('serviceName')}")
    first = F.min(F.struct("received_at", "source_file", "line_no", *LATEST_FIELDS)).alias("first")
    return valid.groupBy(F.col("requestId").alias("request_id")).agg(first).select("request_id", "first.*")


def _stored(spark: SparkSession, root: str) -> DataFrame:
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], _STORED)
    return spark.read.schema(_STORED).parquet(root)


def read_request_feed(spark: SparkSession, root: str) -> DataFrame:
    """Everything that was passed on so far."""
    return _stored(spark, root).select(*FEED_COLUMNS)


def start_request_feed(lines: DataFrame, root: str, checkpoint: str, trigger=None, memory_hours: int = 24):
    """Append each request's first line to the table at ``root``.

    A line that comes more than ``memory_hours`` after the one passed on may be
    passed on again.  A batch that is replayed after a stop compares itself with
    earlier batches only and so replaces its own rows with the same ones.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = first_lines(batch).withColumn("hour", F.expr(_HOUR)).persist()
        oldest = arrived.agg(F.min("hour")).first()[0]
        if oldest is not None:
            known = _stored(spark, root).where((F.col("hour") >= oldest - memory_hours) & (F.col("batch_id") < batch_id))
            fresh = arrived.join(known.select("request_id"), "request_id", "left_anti")
            (
                fresh.withColumn("batch_id", F.lit(batch_id).cast("long"))
                .repartition("hour")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("hour", "batch_id")
                .parquet(root)
            )
        arrived.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return (writer.trigger(**trigger) if trigger else writer).start()
