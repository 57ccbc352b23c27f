"""Streaming ingest of weekly export files into a cleaned vector table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.numeric import clean_count_sql
from ..functions.sqltext import ident
from ..operators.cleaning import vector_sum_sql
from ..operators.layout import WeekLayout, layout_from_columns


def export_schema(columns: list[str]) -> T.StructType:
    """All-text schema for an export with these column names (validated as a weekly layout)."""
    layout_from_columns(columns, key=columns[0], strict=True)
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def cleaned_stream(spark: SparkSession, folder: str, schema: T.StructType) -> tuple[DataFrame, WeekLayout]:
    """``(card_id, slots, total)`` for export rows in files landing in ``folder``."""
    layout = layout_from_columns(schema.names, key=schema.names[0], strict=True)
    raw = spark.readStream.schema(schema).parquet(folder)
    cells = ", ".join(clean_count_sql(ident(s.column_name)) for s in layout.slots)
    vectors = raw.selectExpr(f"{ident(layout.key)} AS card_id", f"array({cells}) AS slots")
    return vectors.selectExpr("card_id", "slots", f"{vector_sum_sql('slots')} AS total"), layout


def start_ingest(
    spark: SparkSession, folder: str, schema: T.StructType, table: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Append cleaned vectors to the Parquet table at ``table``; progress lives in ``checkpoint``."""
    out, _ = cleaned_stream(spark, folder, schema)
    writer = out.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.format("parquet").option("path", table).start()
