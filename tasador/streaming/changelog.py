"""A table kept as a log of per-micro-batch changes."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "stream_batch"


class ChangeLog:
    """Rows written per micro-batch under ``<path>/stream_batch=<id>``.

    Writing a batch id again replaces that batch's rows, so a retried batch
    changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")

    def read(self) -> DataFrame:
        full = StructType(self.schema.fields + [StructField(BATCH_COLUMN, LongType())])
        try:
            return self.spark.read.schema(full).parquet(self.path)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], full)
