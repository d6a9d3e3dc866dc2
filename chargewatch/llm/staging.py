"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargewatch.session import scratch_path


# While a table is written: remove the query's shuffle files as soon as it has
# ended, and hand texts to Python in batches that fit beside the JVM's heap.
WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


class Workspace:
    """Tables that one job writes for itself.

    Writing an intermediate result cuts its lineage: later steps read files
    that survive the loss of any executor and nothing is computed twice.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_path(spark, name)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read from there; its shuffle files go, as nothing needs them any more."""
        path, conf = f"{self.root}/{name}", self.spark.conf
        before = {key: conf.get(key) for key in WRITE_CONF}
        for key, value in WRITE_CONF.items():
            conf.set(key, value)
        try:
            df.write.parquet(path)
        finally:
            for key, value in before.items():
                conf.set(key, value)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this workspace wrote and no later step reads."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(conf).delete(path, True)
