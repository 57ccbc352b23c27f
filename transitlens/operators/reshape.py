"""Reshaping slot vectors: the Monday-to-Sunday by 00-23 week grid, and long form.

A slot vector follows the export's layout; the week grid has one value for
each of the 168 hours of the week, calendar order, with 0.0 for hours the
layout lacks.  Both directions are projections plus ``posexplode`` - no join,
no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from .layout import HOURS_PER_WEEK, WeekLayout


def week_array_sql(slot_values: Sequence[str], layout: WeekLayout, fill: str = "0.0D") -> str:
    """SQL array of 168 values in calendar order: the slot's value, or ``fill`` for a missing hour."""
    by_hour = layout.pos_by_week_hour()
    items = [
        f"CAST({slot_values[by_hour[h]]} AS DOUBLE)" if h in by_hour else fill
        for h in range(HOURS_PER_WEEK)
    ]
    return "array(" + ", ".join(items) + ")"


def explode_week(df: DataFrame, week_sql: str, keep: Sequence[str], value_name: str = "value") -> DataFrame:
    """One row per input row and hour of the week: ``keep`` columns, day, hour, value."""
    exploded = df.selectExpr(*keep, f"posexplode({week_sql}) AS (week_hour, {value_name})")
    return exploded.selectExpr(
        *keep,
        "CAST(week_hour DIV 24 AS INT) AS day",
        "CAST(week_hour % 24 AS INT) AS hour",
        value_name,
    )
