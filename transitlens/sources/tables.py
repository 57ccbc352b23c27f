"""Locating and reading the project's tables.

Tables are stored one per Parquet path, ``<base>/<name>.parquet``; a path
ending in ``.csv`` or ``.txt`` is read as delimited text or as lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_any(spark: SparkSession, path: str, sep: str | None = None) -> DataFrame:
    """Parquet by default; delimited text with headers, every column as text, given ``sep`` or a path ending in .csv (commas) or .tsv (tabs)."""
    lower = path.lower()
    if sep or lower.endswith(".csv") or lower.endswith(".tsv"):
        return spark.read.csv(path, sep=sep or ("\t" if lower.endswith(".tsv") else ","), escape='"', header=True, inferSchema=False)
    return spark.read.parquet(path)
