"""Parsing the pipe-delimited contact list held as raw lines (``roster_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import delimited
from ..sources.tables import read_table

ROSTER_COLUMNS = ["id", "studentName", "phone", "email"]


def parse_roster(lines: DataFrame) -> DataFrame:
    """``(line_no, id, studentName, phone, email)`` for every line after the header.

    Trailing white space is removed from each line (every line ends in two
    spaces), then it is split at each ``|``; empty or missing fields are null.
    """
    return delimited.split_lines(lines, ROSTER_COLUMNS, sep="|")


def roster_parse(spark: SparkSession, base: str) -> DataFrame:
    return parse_roster(read_table(spark, base, "roster_lines"))
