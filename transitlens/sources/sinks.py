"""Text outputs: one headerless single-file listing, and one grid file per group.

Writes never replace an existing folder (``errorifexists``): a re-run with
the same destination fails instead of silently mixing two runs' files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def write_single_text_file(lines: DataFrame, path: str, line_col: str = "line") -> None:
    """Write one text line per row into a single part file in a new folder.

    Meant for small results (one line per segment); ``coalesce(1)`` funnels
    the rows through one task, so do not use it for data that grows.
    """
    lines.select(F.col(line_col).alias("value")).coalesce(1).write.mode("errorifexists").text(path)


def write_grouped_text_files(lines: DataFrame, path: str, group_col: str, order_col: str, line_col: str = "line") -> None:
    """Write one file per group below ``<path>/<group_col>=<g>/``, lines in ``order_col`` order.

    Rows are hash-partitioned on the group so each group lands in one task and
    one file; the sort within partitions keeps the line order through the
    partitioned write.
    """
    (
        lines.select(F.col(group_col), F.col(order_col), F.col(line_col).alias("value"))
        .repartition(F.col(group_col))
        .sortWithinPartitions(group_col, order_col)
        .drop(order_col)
        .write.mode("errorifexists")
        .partitionBy(group_col)
        .text(path)
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every file below ``path``: ``(value)`` plus discovered partition columns."""
    return spark.read.text(path)


def read_grouped_text_files(spark: SparkSession, path: str, group_col: str, order_col: str) -> DataFrame:
    """Read files written by ``write_grouped_text_files``: ``(group, order, line)``.

    A line's order is its position in its file; each file is small and read
    as one split, so the read order within a split is the file order.
    """
    raw = spark.read.text(path).select(
        F.col(group_col).cast("int").alias(group_col),
        F.input_file_name().alias("_file"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    w = Window.partitionBy("_file").orderBy("_seq")
    return raw.select(group_col, (F.row_number().over(w) - 1).cast("int").alias(order_col), "line")
