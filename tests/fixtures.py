"""Small inputs built in the tests: the 145-slot export layout and helpers.

Every row built from these helpers is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

# Export column order: Mon, Wed, Tue, Fri, Sat, Thu, Sun, with the hours each day has.
EXPORT_DAYS = [
    ("mon", [*range(4, 24)]),
    ("wed", [0, *range(4, 24)]),
    ("tue", [*range(4, 24)]),
    ("fri", [*range(4, 24)]),
    ("sat", [0, *range(4, 24)]),
    ("thu", [0, *range(4, 24)]),
    ("sun", [0, 2, *range(4, 24)]),
]

SLOT_COLUMNS = [f"{d}_{h:02d}" for d, hours in EXPORT_DAYS for h in hours]
EXPORT_COLUMNS = ["cardId", *SLOT_COLUMNS]


def export_frame(spark: SparkSession, rows: list[tuple]):
    """An all-text export with the 145-slot layout; each row is (cardId, {column: text})."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])
    data = [tuple([card] + [cells.get(c, "0") for c in SLOT_COLUMNS]) for card, cells in rows]
    return spark.createDataFrame(data, schema)
