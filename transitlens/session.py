"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app_name: str = "transitlens") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Outputs that must survive executor loss (checkpoints, written tables,
    streaming progress) go below it.  Raises if the session names none, so a
    job never silently falls back to a machine-local folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def fresh_output(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder below the shared folder, for one run's output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def remove_at_end(spark: SparkSession, path: str) -> None:
    """Have a working table that this run wrote removed when the Spark application ends."""
    files, folder = _located(spark, path)
    files.deleteOnExit(folder)


def remove_now(spark: SparkSession, path: str) -> None:
    """Remove a working table that this run wrote and that nothing reads any more."""
    files, folder = _located(spark, path)
    files.delete(folder, True)


def _located(spark: SparkSession, path: str) -> tuple:
    """The file system of ``path``, and ``path`` as it names it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder
