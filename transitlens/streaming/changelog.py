"""A keyed table maintained from a streaming query in update mode.

Each micro-batch's changed rows are written to their own folder,
``<path>/batch_id=<n>``.  The folder appears under that name only once it is
complete; a batch replayed after a failure finds it or writes it anew.  So
every batch lands exactly once and downstream readers never see part of one.
The current table keeps, for every key, the row from the latest batch that
changed it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch_once(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=<n>`` unless an earlier attempt did.

    Rows are written below ``path/_attempts``, which readers skip, and moved
    when complete: one rename, which the file system must do as a whole.
    """
    spark = batch.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = hadoop(f"{path}/batch_id={int(batch_id)}")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(folder):
        return
    attempt = f"{path}/_attempts/{int(batch_id)}-{uuid.uuid4().hex}"
    batch.write.parquet(attempt)
    if not files.rename(hadoop(attempt), folder):
        raise OSError(f"could not move {attempt} to {folder}")


def batches_before(spark: SparkSession, path: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The rows of all micro-batches before ``batch_id``; none if nothing has been written yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    numbered = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(numbered).parquet(path).where(F.col("batch_id") < int(batch_id))


def batch_writer(path: str):
    """``foreachBatch`` function appending a batch's changed rows under ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, path, batch_id)

    return write


def current_table(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The latest value of every key across all written batches."""
    log = spark.read.parquet(path)
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
