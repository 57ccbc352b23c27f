"""Operators over the raw gate-tap feed.

The feed is dirty: records are re-sent (same ``tap_id`` and event fields,
later ``received_at``), ``direction`` and ``line_code`` come in several
spellings, and one shared card can hold a large share of all rows.  Plans
here therefore never group raw rows by card: re-sent copies are removed by a
shuffle on ``tap_id`` (near-uniform), and per-card work happens only after
partial aggregation has collapsed a card's rows to at most one per weekly slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.calendar import hour, weekday
from ..functions.sqltext import double_literal
from .layout import WeekLayout



def direction_norm(col: str = "direction") -> Column:
    """Direction trimmed and lower-cased: ``in`` / ``out`` for the usual spellings."""
    return F.lower(F.trim(F.col(col)))


def is_entry() -> Column:
    return F.coalesce(direction_norm() == "in", F.lit(False))


def counted_entries(taps: DataFrame) -> DataFrame:
    """Entry records with a card number: the records that count as trips."""
    return taps.where(F.col("card_id").isNotNull() & is_entry())


def entry_slots(taps: DataFrame) -> DataFrame:
    """Distinct counted taps as ``(tap_id, card_id, day, hour)``.

    ``distinct`` hashes on all four columns, i.e. on ``tap_id``, so re-sent
    copies meet in one task whatever card they belong to.
    """
    return (
        counted_entries(taps)
        .select("tap_id", "card_id", weekday("tap_ts").alias("day"), hour("tap_ts").alias("hour"))
        .distinct()
    )


def card_slot_counts(taps: DataFrame) -> DataFrame:
    """``(card_id, day, hour, trips)``: distinct counted taps per card and weekday-hour."""
    return entry_slots(taps).groupBy("card_id", "day", "hour").agg(F.count(F.lit(1)).alias("trips"))


def layout_position(layout: WeekLayout, day: str = "day", hour_col: str = "hour") -> Column:
    """Slot position of a (day, hour) in the export layout; null for hours without a slot."""
    by_hour = layout.pos_by_week_hour()
    lookup = F.create_map(*[x for wh, p in sorted(by_hour.items()) for x in (F.lit(wh), F.lit(p))])
    return lookup[F.col(day) * 24 + F.col(hour_col)]


def card_layout_counts(taps: DataFrame, layout: WeekLayout) -> DataFrame:
    """``(card_id, pos, n)``: counted taps per card and layout slot.

    Hours the layout lacks give ``pos`` null; those rows are kept so that a
    card whose entries all fall in such hours still has a (zero) vector.
    """
    counts = card_slot_counts(taps)
    return counts.select("card_id", layout_position(layout).alias("pos"), F.col("trips").alias("n"))


def sparse_nearest(counts: DataFrame, centres: Sequence[tuple[int, Sequence[float]]], *keys: str) -> DataFrame:
    """Nearest centre for vectors held sparsely as ``(*keys, pos, n)`` rows; the key is ``card_id`` unless given.

    ``|x - c|^2 = |c|^2 + sum over non-zero x_p of (x_p^2 - 2 x_p c_p)``, so each
    centre's distance is one sum over a key's non-zero slots; dense vectors are
    never built.  Rows with a null ``pos`` only make the key present.  Ties go
    to the lower centre id.
    """
    keys = keys or ("card_id",)
    aggs = []
    for cid, vec in centres:
        arr = "array(" + ", ".join(double_literal(v) for v in vec) + ")"
        norm = sum(float(v) * float(v) for v in vec)
        aggs.append(
            F.expr(
                f"{double_literal(norm)} + coalesce(sum(CASE WHEN pos IS NOT NULL "
                f"THEN CAST(n AS DOUBLE) * n - 2.0D * n * get({arr}, pos) END), 0.0D)"
            ).alias(f"d{cid}")
        )
    dists = counts.groupBy(*keys).agg(*aggs)
    structs = ", ".join(f"named_struct('distance', d{cid}, 'cluster', {cid})" for cid, _ in centres)
    best = f"least({structs})" if len(centres) > 1 else structs
    return dists.selectExpr(*keys, f"{best} AS best").selectExpr(
        *keys, "best.cluster AS cluster", "best.distance AS distance"
    )


# Order of copies of one tap: earliest arrival first; records that arrived at
# the same instant but differ are ordered by their other fields (nulls first),
# so the choice is the same in batch and streaming jobs.
COPY_ORDER = ["received_at", "tap_ts", "card_id", "station_id", "line_code", "direction", "fare_cents", "device_id"]


def first_received(taps: DataFrame) -> DataFrame:
    """One row per ``tap_id``: the copy with the earliest ``received_at``, all columns unchanged.

    Planned as a per-tap top-1: the window group limit runs before the
    shuffle, so each task forwards at most one copy per tap_id.
    """
    w = Window.partitionBy("tap_id").orderBy(*[F.col(c).asc_nulls_first() for c in COPY_ORDER])
    return taps.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
