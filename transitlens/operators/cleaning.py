"""Cleaning the delivered weekly activity export into numeric slot vectors.

The export is wide: a key plus one text column per weekday-hour slot.  The
cleaning is a single projection (no shuffle) that reads each cell as a plain
decimal number - anything else, null, blank, ``x``, ``NaN``, becomes 0.0 -
and packs the slots into one ``array<double>`` column in export order.  A
single array column keeps every later operator narrow (Spark's whole-stage
code generation gives up on plans wider than ``spark.sql.codegen.maxFields``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import clean_count_sql, is_blank_sql, parse_decimal_sql
from ..functions.sqltext import ident
from .layout import WeekLayout, layout_of


def clean_export(df: DataFrame, layout: WeekLayout | None = None, key: str = "cardId") -> tuple[DataFrame, WeekLayout]:
    """``(card_id, slots array<double>)`` with every slot cell cleaned, in export column order."""
    layout = layout or layout_of(df, key=key)
    cells = ", ".join(ident(s.column_name) for s in layout.slots)
    # One expression for all cells: one for each makes code that is too long for the JVM to compile.
    return df.selectExpr(f"{ident(layout.key)} AS card_id", f"transform(array({cells}), cell -> {clean_count_sql('cell')}) AS slots"), layout


def vector_sum_sql(vec: str) -> str:
    return f"aggregate({vec}, 0.0D, (acc, x) -> acc + x)"


def cell_classes(df: DataFrame, layout: WeekLayout) -> DataFrame:
    """Per slot column: counts of null, blank, unreadable and number cells; zeros for an empty export.

    Cells are unpivoted to ``(pos, cell)`` and counted per position; partial
    aggregation leaves one row per task, slot and kind before the shuffle.
    """
    cells = ", ".join(f"named_struct('pos', {s.pos}, 'cell', {ident(s.column_name)})" for s in layout.slots)
    kind = (
        f"CASE WHEN cell = '0' THEN 'number' WHEN cell IS NULL THEN 'null' WHEN {is_blank_sql('cell')} THEN 'empty' "
        f"WHEN ({parse_decimal_sql('cell')}) IS NULL THEN 'bad' ELSE 'number' END"
    )
    counts = df.selectExpr(f"inline(array({cells}))").groupBy("pos", F.expr(kind).alias("kind")).agg(F.count(F.lit(1)).alias("n"))
    return (
        layout.to_frame(df.sparkSession).select("pos", "column_name").join(counts, "pos", "left")
        .groupBy("pos", "column_name")
        .agg(*[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(f"{k}_cells") for k in ("null", "empty", "bad", "number")])
    )


def duplicate_keys(df: DataFrame, key: str = "cardId") -> DataFrame:
    """Keys held by two or more rows: ``(card_id, copies, variants)``.

    Rows are counted by key and a digest of the whole row, then by key: only
    digests are shuffled, and a key with many rows is reduced before it meets
    in one task.  The digest is of the row as JSON, in which null and empty
    text differ.
    """
    row = F.sha2(F.to_json(F.struct(*[F.col(ident(c)) for c in df.columns])), 256)
    rows = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("card_id"), row.alias("row")).agg(F.count(F.lit(1)).alias("n"))
    return rows.groupBy("card_id").agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants")).where("copies > 1")
