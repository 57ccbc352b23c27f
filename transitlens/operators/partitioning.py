"""Partition sizing helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer splits than cores before CPU-heavy row work.

    A Parquet file is split by row group, so a small table written as one row
    group is read by a single task.  When the scan has fewer partitions than
    the session's default parallelism, rows are dealt round-robin across that
    many partitions; large inputs, which already have many splits, pass
    through untouched and pay no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
