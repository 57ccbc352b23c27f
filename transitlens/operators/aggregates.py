"""Table-level aggregates: equal-width histograms, column profiles, quantiles.

Each is planned as a single aggregate (plus scalar subqueries for bounds),
so a table is read a fixed number of times and only partial buffers are
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.sqltext import ident, string_literal


def equal_width_histogram(values: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """``(bin, bin_lo, bin_hi, n)`` over the non-null values of ``col``.

    Bins are half-open ``[lo + i*w, lo + (i+1)*w)`` with ``w = (hi - lo) / bins``,
    the maximum falls in the last bin and empty bins are kept.  A constant
    column puts every value in bin 0 and gives every bin ``lo`` as both edges.
    No values gives no rows.  The bounds are one scalar subquery (min and max
    together); the bin frame has exactly ``bins`` rows, so broadcasting the
    counts onto it is bounded by the bin count, not by the data.
    """
    x = values.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("x"))
    bounds = x.agg(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi")).alias("b")).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    width = (hi - lo) / F.lit(float(bins))
    bin_of = (
        F.when(hi == lo, F.lit(0))
        .otherwise(F.least(F.floor((F.col("x") - lo) / width), F.lit(bins - 1)))
        .cast("int")
    )
    counts = x.select(bin_of.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    frame = values.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    joined = frame.join(F.broadcast(counts), "bin", "left")
    return joined.where(lo.isNotNull()).select(
        "bin",
        F.when(hi == lo, lo).otherwise(lo + F.col("bin") * width).alias("bin_lo"),
        F.when(hi == lo, lo).otherwise(lo + (F.col("bin") + 1) * width).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """``(pos, name, type, non_null)`` for every column, in one pass over the rows."""
    fields = df.schema.fields
    counts = df.agg(*[F.expr(f"count({ident(f.name)}) AS c{i}") for i, f in enumerate(fields)])
    entries = ", ".join(
        f"named_struct('pos', {i}, 'name', {string_literal(f.name)}, "
        f"'type', {string_literal(f.dataType.simpleString().lower())}, 'non_null', c{i})"
        for i, f in enumerate(fields)
    )
    return counts.selectExpr(f"inline(array({entries}))")


def approx_quantiles(values: DataFrame, col: str, qs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """``(q, value)``: input values whose rank is within ``rows / accuracy`` of each quantile."""
    arr = "array(" + ", ".join(f"{float(q)!r}D" for q in qs) + ")"
    sketch = values.agg(F.expr(f"percentile_approx({ident(col)}, {arr}, {int(accuracy)}) AS v"))
    entries = ", ".join(f"named_struct('q', {float(q)!r}D, 'value', v[{i}])" for i, q in enumerate(qs))
    return sketch.where(F.col("v").isNotNull()).selectExpr(f"inline(array({entries}))")


def top_k(df: DataFrame, order: Sequence, k: int, rank_col: str = "rank_no") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    Planned as a per-partition top-k and a merge of k rows per partition
    (``TakeOrderedAndProject``); the ranking window then runs over at most k rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
