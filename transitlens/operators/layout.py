"""The weekly slot layout of an activity export.

An export has a key column followed by slot columns named ``<weekday>_<HH>``.
The order of the slot columns is whatever the exporter used (not necessarily
calendar order) and some hours of the week may have no column at all, so the
layout is always derived from the names: slot position ``p`` is column
``p + 1``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Weekday prefixes of slot column names, Monday first (day 0 ... 6). Some exports use the Chinese names.
WEEKDAYS = {"mon": 0, "tue": 1, "wed": 2, "thu": 3, "fri": 4, "sat": 5, "sun": 6}
CHINESE_WEEKDAYS = {"星期一": 0, "星期二": 1, "星期三": 2, "星期四": 3, "星期五": 4, "星期六": 5, "星期日": 6}

HOURS_PER_WEEK = 7 * 24

# Hours with a column in the standard export, by weekday, in its column order.
STANDARD_HOURS = {
    "mon": range(4, 24),
    "wed": (0, *range(4, 24)),
    "tue": range(4, 24),
    "fri": range(4, 24),
    "sat": (0, *range(4, 24)),
    "thu": (0, *range(4, 24)),
    "sun": (0, 2, *range(4, 24)),
}

_SLOT_NAME = re.compile(r"^(?P<day>[^_]+)_(?P<hour>[0-9]{2})$")


@dataclass(frozen=True)
class Slot:
    pos: int
    column_name: str
    day: int
    hour: int

    @property
    def week_hour(self) -> int:
        return self.day * 24 + self.hour


class LayoutError(ValueError):
    """The export's columns do not form a valid weekly layout."""


def parse_slot_name(name: str, weekdays: Mapping[str, int] = WEEKDAYS) -> tuple[int, int] | None:
    """``(day, hour)`` for a slot column name, or None when the name is not one."""
    m = _SLOT_NAME.match(name)
    if not m:
        return None
    day = weekdays.get(m.group("day"))
    hour = int(m.group("hour"))
    if day is None or hour > 23:
        return None
    return day, hour


@dataclass(frozen=True)
class WeekLayout:
    """Slots in export order, with lookups from week hour to slot position."""

    key: str
    slots: tuple[Slot, ...]

    @property
    def size(self) -> int:
        return len(self.slots)

    @property
    def column_names(self) -> list[str]:
        return [s.column_name for s in self.slots]

    def pos_by_week_hour(self) -> dict[int, int]:
        return {s.week_hour: s.pos for s in self.slots}

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("pos", T.IntegerType(), False),
                T.StructField("column_name", T.StringType(), False),
                T.StructField("day", T.IntegerType(), False),
                T.StructField("hour", T.IntegerType(), False),
            ]
        )
        rows = [(s.pos, s.column_name, s.day, s.hour) for s in self.slots]
        return spark.createDataFrame(rows, schema)


def layout_from_columns(columns: list[str], key: str | None = "cardId", strict: bool = True, weekdays: Mapping[str, int] = WEEKDAYS) -> WeekLayout:
    """Derive the layout from an export's column names.

    ``columns[0]`` is the key.  With ``strict`` the key must be named ``key``
    and every other column must be a slot name with no (day, hour) twice;
    otherwise a ``LayoutError`` is raised before any row is read.  ``weekdays``
    are the weekday names that the export uses.
    """
    if not columns:
        raise LayoutError("the export has no columns")
    if strict and key is not None and columns[0] != key:
        raise LayoutError(f"first column is {columns[0]!r}, expected {key!r}")
    slots = []
    seen: dict[tuple[int, int], str] = {}
    for pos, name in enumerate(columns[1:]):
        parsed = parse_slot_name(name, weekdays)
        if parsed is None:
            if strict:
                raise LayoutError(f"column {pos + 1} ({name!r}) is not a <weekday>_<HH> slot")
            continue
        if parsed in seen:
            raise LayoutError(f"columns {seen[parsed]!r} and {name!r} name the same hour")
        seen[parsed] = name
        slots.append(Slot(pos, name, parsed[0], parsed[1]))
    return WeekLayout(columns[0], tuple(slots))


def layout_of(df: DataFrame, key: str | None = "cardId", strict: bool = True, weekdays: Mapping[str, int] = WEEKDAYS) -> WeekLayout:
    return layout_from_columns(df.columns, key, strict, weekdays)


def standard_layout() -> WeekLayout:
    """The 145 slots of the standard export, for jobs that read no export themselves."""
    return layout_from_columns(["cardId", *(f"{day}_{hour:02d}" for day, hours in STANDARD_HOURS.items() for hour in hours)])
