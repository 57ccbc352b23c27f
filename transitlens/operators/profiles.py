"""Per-segment slot statistics: sizes, slot totals, means and shares.

Labelled vectors are unpivoted to ``(cluster, pos, x)`` and summed per
cluster and slot.  The aggregate is partial on the map side, so at most one
buffer row per task, segment and slot crosses the shuffle, however many rows
a segment holds.  Means divide by the segment's row count, so rows without
trips in a slot stay in the denominator.  The results are model-sized
(segments x slots) and are reshaped with small per-segment collections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.text import join_array
from .layout import WeekLayout
from .reshape import explode_week, week_array_sql


def slot_sums(labelled: DataFrame, vec: str = "slots", key: str = "cluster") -> DataFrame:
    """``(key, pos, n, total)``: rows and the slot's total per group and slot position."""
    exploded = labelled.selectExpr(key, f"posexplode({vec}) AS (pos, x)")
    return exploded.groupBy(key, "pos").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("total")
    ).select(F.col(key).cast("int").alias(key), F.col("pos").cast("int").alias("pos"), "n", "total")


def slot_totals_long(sums: DataFrame, key: str = "cluster") -> DataFrame:
    return sums.select(key, "pos", "total")


def slot_means_long(sums: DataFrame, key: str = "cluster") -> DataFrame:
    return sums.select(key, "n", "pos", (F.col("total") / F.col("n")).alias("mean"))


def slot_shares_long(sums: DataFrame, key: str = "cluster") -> DataFrame:
    """Mean profile rescaled by its fixed total, so shares sum to 1; null when the total is 0."""
    mean = F.col("total") / F.col("n")
    grand = F.sum(mean).over(Window.partitionBy(key))
    return sums.select(key, "pos", F.try_divide(mean, grand).alias("share"))


def _slot_map(sums: DataFrame, value, key: str) -> DataFrame:
    return sums.groupBy(key).agg(
        F.max("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("pos", value))).alias("m")
    )


def week_totals(sums: DataFrame, layout: WeekLayout, key: str = "cluster") -> DataFrame:
    """``(key, n, day, hour, total)``: each group's slot totals over the 168 hours, 0.0 where no slot."""
    grouped = _slot_map(sums, F.col("total"), key)
    week = week_array_sql([f"coalesce(m[{p}], 0.0D)" for p in range(layout.size)], layout)
    return explode_week(grouped, week, [key, "n"], "total")


def mean_week(sums: DataFrame, layout: WeekLayout, key: str = "cluster") -> DataFrame:
    """``(key, n, day, hour, value)``: each group's mean slot value over the 168 hours."""
    totals = week_totals(sums, layout, key)
    return totals.select(key, "n", "day", "hour", (F.col("total") / F.col("n")).alias("value"))


def week_lines(week: DataFrame, key: str = "cluster", sep: str = "\t") -> DataFrame:
    """``(key, day, line)`` from ``(key, day, hour, value)``: 24 hourly values per line."""
    grouped = week.groupBy(key, "day").agg(F.array_sort(F.collect_list(F.struct("hour", "value"))).alias("h"))
    return grouped.select(key, "day", join_array(F.col("h.value"), sep).alias("line"))


def profile_lookup(vectors: DataFrame, key_value: int, size: int, key: str = "cluster", vec: str = "mean") -> DataFrame:
    """The row of one group whose vector has exactly ``size`` entries (empty when there is none)."""
    return vectors.where((F.col(key) == F.lit(key_value)) & (F.size(vec) == F.lit(size)))
