"""What the corpus operators share: reading the tables, cutting lineage through the shared folder, naming a value."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from transitlens.session import fresh_output, remove_at_end, remove_now
from transitlens.sources.tables import read_table

#: Folders that ``saved`` wrote for the result that ``saved_alone`` is building.
_on_the_way: ContextVar[list[str] | None] = ContextVar("_on_the_way", default=None)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def texts(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` (long) and ``text`` (null read as empty), whatever other columns ``docs`` has."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder in the cluster's shared folder and read it back.

    A lost executor then costs a re-read, not a recomputation.  The folder is
    removed when the Spark application ends.  Spark removes shuffled files once
    the driver has collected what refers to them as garbage, so that is done now.
    """
    spark = df.sparkSession
    path = fresh_output(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    remove_at_end(spark, path)
    if (folders := _on_the_way.get()) is not None:
        folders.append(path)
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


def saved_alone(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """What ``build`` returns, ``saved``; the tables that ``build`` saved on the way are removed once that is written."""
    before = _on_the_way.set(folders := [])
    try:
        df = build()
    finally:
        _on_the_way.reset(before)
    table = saved(df, label)
    for path in folders:
        remove_now(df.sparkSession, path)
    return table
