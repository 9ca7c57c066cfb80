"""Tables that grow by numbered batches, one folder each.

A batch that runs again replaces its own folder and no other, so a job that was
stopped can run its last batch once more without losing or doubling rows. Batches
only add: readers get the current rows of a key with a grouped maximum or sum
over all batches, and thus the same ones for any order or split of the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch"


def write_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Store ``rows`` as batch number ``batch`` of the table at ``path``."""
    rows.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch}")


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All rows of the table at ``path`` with their ``batch`` number; none before its first batch."""
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    stored = StructType([*fields, StructField(BATCH, LongType())])
    if not is_folder(spark, path):
        return spark.createDataFrame([], stored)
    return spark.read.schema(stored).parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())
