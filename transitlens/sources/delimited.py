"""Delimited text: scanning files, and parsing text lines held in a table.

Files are read with Spark's own readers, every column as text (no schema
inference, which would cost an extra pass).  Lines already loaded as
``(line_no, value)`` rows are parsed in place with ``from_csv`` or a plain
split, keeping the line number as the row key.  The header is the line with
the smallest line number; it is found with an aggregate, and only that one
line reaches the driver, to name the columns.
"""

from __future__ import annotations

import csv
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import drop_one_trailing_cr, split_fields, strip_trailing_whitespace


def csv_scan(spark: SparkSession, path: str, sep: str = ",", header: bool = True, schema: T.StructType | None = None) -> DataFrame:
    """Delimited file(s) with names from the header and every column as a string."""
    reader = spark.read.option("sep", sep).option("escape", '"').option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(path)


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, header included: ``(value)``."""
    return spark.read.text(path)


def inline_table(spark: SparkSession, rows: list, schema: T.StructType | str) -> DataFrame:
    """A small literal table (layouts, centres, settings); not for data that grows."""
    return spark.createDataFrame(rows, schema)


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as the session view ``name`` and run ``sql`` against it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def header_line(lines: DataFrame, order_col: str = "line_no", value_col: str = "value") -> str | None:
    """The text of the first line (smallest ``order_col``), or None for no lines."""
    row = lines.agg(F.min_by(value_col, order_col).alias("v")).first()
    return None if row is None else row["v"]


def first_line_no(lines: DataFrame, order_col: str = "line_no") -> Column:
    """Scalar subquery: the smallest line number."""
    return lines.agg(F.min(order_col)).scalar()


def body_lines(lines: DataFrame, order_col: str = "line_no") -> DataFrame:
    """All lines except the header (the line with the smallest number)."""
    return lines.where(F.col(order_col) > first_line_no(lines, order_col))


def parse_csv_lines(
    lines: DataFrame,
    names: list[str],
    sep: str = ",",
    order_col: str = "line_no",
    value_col: str = "value",
) -> DataFrame:
    """Parse body lines as delimited records into ``names`` text columns.

    One trailing carriage return is removed, empty lines give no row, a field
    wholly in double quotes may hold the separator and doubled quotes, empty and missing fields
    are null and fields past the last name are ignored.  Values are not
    trimmed.
    """
    schema = T.StructType([T.StructField(f"f{i}", T.StringType(), True) for i in range(len(names))])
    text = drop_one_trailing_cr(F.col(value_col))
    parsed = (
        body_lines(lines, order_col)
        .select(F.col(order_col), text.alias("_line"))
        .where(F.col("_line") != "")
        .select(
            F.col(order_col),
            F.from_csv(
                F.col("_line"),
                schema.simpleString(),
                {"sep": sep, "escape": '"', "mode": "PERMISSIVE", "nullValue": "", "emptyValue": ""},
            ).alias("r"),
        )
    )
    return parsed.select(
        F.col(order_col),
        *[F.when(F.col(f"r.f{i}") != "", F.col(f"r.f{i}")).alias(n) for i, n in enumerate(names)],
    )


def header_names(lines: DataFrame, sep: str = ",", order_col: str = "line_no", value_col: str = "value") -> list[str]:
    head = header_line(lines, order_col, value_col)
    if head is None:
        raise ValueError("no header line")
    # Only the header line is split here, on the driver, honouring double quotes.
    head = re.sub(r"\r\Z", "", head)
    return next(csv.reader([head], delimiter=sep))


def split_lines(
    lines: DataFrame,
    names: list[str],
    sep: str = "|",
    order_col: str = "line_no",
    value_col: str = "value",
) -> DataFrame:
    """Split body lines at every ``sep`` (no quoting) after removing trailing white space.

    Field ``i`` becomes column ``names[i]``; missing or empty fields are null
    and fields past the last name are ignored.
    """
    parts = split_fields(strip_trailing_whitespace(F.col(value_col)), sep)
    body = body_lines(lines, order_col).select(F.col(order_col), parts.alias("_f"))
    return body.select(
        F.col(order_col),
        *[F.when(F.get(F.col("_f"), i) != "", F.get(F.col("_f"), i)).alias(n) for i, n in enumerate(names)],
    )
