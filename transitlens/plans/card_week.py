"""Jobs over the delivered weekly activity export (``card_week``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.vectors import l1_normalize
from ..operators import cleaning, layout as layout_ops, profiles, reshape
from ..operators.partitioning import spread
from ..sources.tables import read_table
from ..session import fresh_output


def _export(spark: SparkSession, base: str, spread_rows: bool = True) -> DataFrame:
    df = read_table(spark, base, "card_week")
    return spread(df) if spread_rows else df


def card_slot_layout(spark: SparkSession, base: str) -> DataFrame:
    """Slot position, column name, weekday and hour of every slot column, from the schema."""
    return layout_ops.layout_of(_export(spark, base, False)).to_frame(spark)


def card_week_long(spark: SparkSession, base: str) -> DataFrame:
    """Every export row as 168 rows of (day, hour, cleaned trips), 0.0 for hours without a column."""
    vectors, lay = cleaning.clean_export(_export(spark, base))
    week = reshape.week_array_sql([f"get(slots, {p})" for p in range(lay.size)], lay)
    return reshape.explode_week(vectors, week, ["card_id"], "trips")


def card_week_dirty_cells(spark: SparkSession, base: str) -> DataFrame:
    """Per slot column: null, blank, unreadable and number cell counts."""
    df = _export(spark, base)
    return cleaning.cell_classes(df, layout_ops.layout_of(df))


def card_week_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Card numbers held by several rows, with the number of distinct row variants."""
    return cleaning.duplicate_keys(_export(spark, base, False))


def card_week_sample(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    """A working sample of n cleaned vectors; a plain row limit, as used before trial fits.

    The rows are taken from as few partitions as hold them, so a small sample
    of a large export neither scans it nor moves rows between tasks.
    """
    vectors, _ = cleaning.clean_export(_export(spark, base, False))
    return spark.createDataFrame(vectors.take(n), vectors.schema)


def card_week_l1_shares(spark: SparkSession, base: str) -> DataFrame:
    """Each card's slots divided by the sum of their absolute values (all-zero rows stay zero)."""
    vectors, _ = cleaning.clean_export(_export(spark, base))
    return vectors.select("card_id", l1_normalize("slots").alias("shares"))


def card_week_profile(spark: SparkSession, base: str) -> DataFrame:
    """Network-wide total and mean trips per card for every weekday and hour.

    Slots are unpivoted and summed per position (partial aggregation keeps
    the shuffle to one row per task and slot); the 145 totals are then laid
    out over the 168 hours of the week, which are all there even if the export is empty.
    """
    vectors, lay = cleaning.clean_export(_export(spark, base))
    sums = profiles.slot_sums(vectors.withColumn("cluster", F.lit(0)))
    week = profiles.week_totals(sums, lay)
    hours = spark.range(layout_ops.HOURS_PER_WEEK).select(F.expr("int(id div 24)").alias("day"), F.expr("int(id % 24)").alias("hour"))
    return hours.join(week, ["day", "hour"], "left").select(
        "day", "hour", F.coalesce("total", F.lit(0.0)).alias("total"), (F.col("total") / F.col("n")).alias("mean")
    )


def clean_vectors_with_total(df: DataFrame) -> DataFrame:
    """``(card_id, slots, total)`` after validating the export's column names."""
    lay = layout_ops.layout_of(df, key="cardId", strict=True)
    vectors, _ = cleaning.clean_export(df, lay)
    return vectors.selectExpr("card_id", "slots", f"{cleaning.vector_sum_sql('slots')} AS total")


def load_export(spark: SparkSession, input_df: DataFrame, output_path: str) -> DataFrame:
    """Validate, clean and write the export as a Parquet table; returns the written table.

    Column names are checked before any row is read; a bad layout raises
    ``LayoutError`` and nothing is written.  The destination must not exist.
    """
    cleaned = clean_vectors_with_total(input_df)
    cleaned.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def card_week_load(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the export: validated layout, cleaned 145-slot vectors and totals, written as a table."""
    return load_export(spark, _export(spark, base), fresh_output(spark, "card_week_load"))


def slot_count_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """50th, 90th and 99th percentiles of each slot's cleaned counts.

    Trip counts repeat, so rows are first counted per slot and value; ranks
    then come from that small table: a percentile is the smallest value that
    enough rows don't exceed.
    """
    vectors, _ = cleaning.clean_export(_export(spark, base))
    counts = vectors.selectExpr("posexplode(slots) AS (pos, x)").groupBy("pos", "x").agg(F.count(F.lit(1)).alias("n"))
    slot = Window.partitionBy("pos")
    ranked = counts.withColumn("upto", F.sum("n").over(slot.orderBy("x"))).withColumn("rows", F.sum("n").over(slot))
    return ranked.groupBy("pos").agg(
        *[F.min(F.when(F.col("upto") * 100 >= F.col("rows") * p, F.col("x"))).alias(f"p{p}") for p in (50, 90, 99)]
    )
