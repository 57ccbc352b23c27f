"""Splitting and counting fields of delimited text lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """All pieces between separators, quotes not honoured, empty pieces kept."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, re.escape(sep), -1)


def field_count(line: Column | str, sep: str = ",") -> Column:
    """Number of fields once trailing empty pieces are dropped.

    A line of only separators counts 0 and an empty line counts 1; a trailing
    carriage return belongs to the last piece, which is then not empty.
    """
    c = F.col(line) if isinstance(line, str) else line
    stripped = F.regexp_replace(c, re.escape(sep) + r"+\z", "")
    return (
        F.when(c == "", F.lit(1))
        .when(stripped == "", F.lit(0))
        .otherwise(F.size(split_fields(stripped, sep)))
        .cast("int")
    )


def field(line: Column | str, index: int, sep: str = ",") -> Column:
    """Field ``index`` (0-based) of the line, null when the line has fewer fields."""
    return F.get(split_fields(line, sep), index)


def strip_trailing_whitespace(line: Column | str) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\s+\z", "")


def drop_one_trailing_cr(line: Column | str) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\r\z", "")


def format_delimited(values: list[Column | str], sep: str = "\t") -> Column:
    """Scalars joined into one text line with ``sep`` (plain decimal text for numbers)."""
    cols = [F.col(v) if isinstance(v, str) else v for v in values]
    return F.concat_ws(sep, *[c.cast("string") for c in cols])


def join_array(arr: Column | str, sep: str = "\t") -> Column:
    """The elements of an array column joined into one text line."""
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.array_join(F.transform(a, lambda v: v.cast("string")), sep)
