"""Reading numbers out of text cells.

Delimited exports arrive with every cell as text.  A cell counts as a number
only when its trimmed text is a plain decimal: optional sign, digits with an
optional decimal point, optional exponent, and a finite value.  ``NaN``,
``Infinity``, hex floats and type suffixes that Java's parser would accept
are rejected on purpose.

Each reader has a SQL-text form (``*_sql``) for wide projections and a
``Column`` form for single use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .sqltext import ident, string_literal

# Plain decimal number with optional surrounding white space: sign, digits with an
# optional point (or a leading point), optional exponent.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


#: What counts as white space around a cell's value.
WHITE_SPACE = " \t\n\x0b\f\r"


def trimmed_sql(cell: str) -> str:
    return f"trim(BOTH {string_literal(WHITE_SPACE)} FROM {cell})"


def _finite(expr: str) -> str:
    return f"CASE WHEN abs({expr}) = double('Infinity') THEN NULL ELSE {expr} END"


def parse_decimal_sql(cell: str) -> str:
    """SQL: the cell as a finite double, or null when it is not a plain decimal number.

    The pattern check runs before the cast because Java's parser also accepts
    ``NaN``, ``Infinity``, hex floats and ``d``/``f`` suffixes; the cast
    itself ignores the surrounding white space the pattern allows.
    """
    return _finite(f"CASE WHEN {cell} RLIKE {string_literal(DECIMAL_PATTERN)} THEN try_cast({cell} AS DOUBLE) END")


def clean_count_sql(cell: str) -> str:
    """SQL: the cell as a double, with null, blank, unreadable text and NaN read as 0.0.

    Exact ``'0'`` - by far the most common cell - and whole numbers, read by
    Spark's strict integer cast, skip the pattern check; only the rest (blank,
    decimal forms, junk) goes through it.
    """
    return (
        f"CASE WHEN {cell} = '0' THEN 0.0D "
        f"ELSE coalesce(CAST(try_cast({cell} AS BIGINT) AS DOUBLE), {parse_decimal_sql(cell)}, 0.0D) END"
    )


def is_blank_sql(cell: str) -> str:
    return f"({trimmed_sql(cell)} = '')"


def _sql_of(col: str) -> str:
    return ident(col)


def trimmed(col: str) -> Column:
    """The named cell with white space removed from both ends."""
    return F.expr(trimmed_sql(_sql_of(col)))


def is_blank(col: str) -> Column:
    """True for an empty or all-white-space cell; null stays null."""
    return F.expr(is_blank_sql(_sql_of(col)))


def parse_decimal(col: str) -> Column:
    """The named cell as a finite double, or null when it is not a plain decimal number."""
    return F.expr(parse_decimal_sql(_sql_of(col)))


def clean_count(col: str) -> Column:
    """The named cell as a double, 0.0 for null, blank, unreadable text and NaN."""
    return F.expr(clean_count_sql(_sql_of(col)))
