"""Streaming jobs over the gate-tap feed.

The feed arrives as Parquet files in ``received_at`` order.  Re-sent copies
of a tap (same ``tap_id``) may arrive long after the first, so new taps are
compared with the ids of all earlier ones.  The clean tap table holds these
already; no second copy is kept as state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.calendar import hour, wall_clock_micros, weekday
from ..functions.vectors import nearest_sql, squared_distance_sql, used_positions_sql
from ..operators import taps as tap_ops
from ..operators.layout import WeekLayout
from . import changelog

TAP_SCHEMA = T.StructType(
    [
        T.StructField("tap_id", T.LongType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("tap_ts", T.TimestampNTZType()),
        T.StructField("station_id", T.IntegerType()),
        T.StructField("line_code", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("fare_cents", T.IntegerType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)


def read_tap_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Tap records from Parquet files landing in ``folder``, with the schema declared up front."""
    reader = spark.readStream.schema(TAP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def _start(df: DataFrame, checkpoint: str, mode: str, sink, trigger_once: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return sink(writer)


# --- clean tap table -------------------------------------------------------


def new_taps(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """The first record of each tap in ``batch`` whose id isn't in ``earlier``; a missing id counts as one id.

    Only ids are read from ``earlier``, and only where files hold ids in the batch's range.
    """
    low, high = batch.agg(F.min("tap_id"), F.max("tap_id")).first()
    known = earlier.where(F.col("tap_id").between(F.lit(low), F.lit(high)) | F.col("tap_id").isNull()).select(F.col("tap_id").alias("known_id"))
    return tap_ops.first_received(batch).join(known, F.col("tap_id").eqNullSafe(F.col("known_id")), "left_anti")


def new_taps_writer(path: str):
    """``foreachBatch`` function writing the taps first seen in a batch, once, under ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = changelog.batches_before(batch.sparkSession, path, batch_id, TAP_SCHEMA)
        changelog.write_batch_once(new_taps(batch, earlier).select(*TAP_SCHEMA.names), path, batch_id)

    return write


def start_dedup(spark: SparkSession, source: str, table: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Append each tap once, as first received, to the Parquet table at ``table``.

    Runs entirely in the JVM.  The checkpoint holds the progress; each batch is
    a folder ``batch_id=<n>`` written once (a replayed batch finds it committed)
    and compared only with the batches before it.
    """
    return _start(read_tap_stream(spark, source), checkpoint, "append", lambda w: w.foreachBatch(new_taps_writer(table)).start(), trigger_once)


def dedup_table(spark: SparkSession, table: str) -> DataFrame:
    """The clean tap table written by ``start_dedup``, in the feed's nine columns."""
    return spark.read.parquet(table).select(*[f.name for f in TAP_SCHEMA.fields])


# --- per-card weekday-hour counts -------------------------------------------


def activity_counts_stream(taps: DataFrame) -> DataFrame:
    """Running ``(card_id, day, hour, trips)`` counts of distinct entries, in update mode."""
    entries = tap_ops.counted_entries(taps).select(
        "tap_id", "card_id", weekday("tap_ts").alias("day"), hour("tap_ts").alias("hour")
    )
    # A tap id is counted once per (card, weekday, hour) it is recorded under,
    # exactly as the batch pivot counts distinct tap ids per group.
    unique = entries.dropDuplicates(["tap_id", "card_id", "day", "hour"])
    return unique.groupBy("card_id", "day", "hour").agg(F.count(F.lit(1)).alias("trips"))


def start_activity_counts(spark: SparkSession, source: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep the counts up to date in the query's own state below ``checkpoint``; ``activity_counts_table`` reads them."""
    out = activity_counts_stream(read_tap_stream(spark, source))
    return _start(out, checkpoint, "update", lambda w: w.format("noop").start(), trigger_once)


def activity_counts_table(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The counts after the last finished batch, read from the state that the stream keeps anyway."""
    operators = spark.read.format("state-metadata").load(checkpoint).where("operatorName = 'stateStoreSave'")
    state = spark.read.format("statestore").option("operatorId", operators.first().operatorId).load(checkpoint)
    return state.select("key.card_id", "key.day", "key.hour", F.col("value.count").alias("trips"))


# --- hourly entries per line, event-time windows -----------------------------



def hourly_line_entries_from_first(first: DataFrame, max_delay_hours: int = 6) -> DataFrame:
    """Entries per line and hour of ``tap_ts`` from a stream holding each tap's first record once.

    A tap counts when its first record is an entry on a known line that
    arrived at most ``max_delay_hours`` after ``tap_ts``.  A window can
    therefore change until that long after its end, by the clock of arrivals:
    then it is written once and its state dropped.

    Gate clocks can be days ahead, so ``tap_ts`` must not move the watermark.
    The stream is read twice: once with the time at which each tap's window
    closes, never before the tap arrived, and once with the arrival times,
    whose rows go no further.  The watermark is the lesser of the two, the
    latest arrival.  (``spark.sql.streaming.multipleWatermarkPolicy`` must be
    ``min``, Spark's default.)
    """
    hour_length = 3_600_000_000
    event, arrival = wall_clock_micros("tap_ts"), wall_clock_micros("received_at")
    counts = (
        F.col("line_code").isNotNull()
        & tap_ops.is_entry()
        & (F.col("received_at") <= F.col("tap_ts") + F.expr(f"INTERVAL {int(max_delay_hours)} HOURS"))
    )
    closing = F.when(counts, event - event % hour_length + (int(max_delay_hours) + 1) * hour_length).otherwise(arrival - arrival % hour_length + hour_length)
    hour_start = F.expr("make_timestamp_ntz(year(tap_ts), month(tap_ts), day(tap_ts), hour(tap_ts), 0, 0)")
    taps = first.select(
        F.timestamp_micros(closing).alias("closes_at"),
        F.when(counts, F.upper(F.trim("line_code"))).alias("line"),
        F.when(counts, hour_start).alias("window_start"),
    ).withWatermark("closes_at", "0 seconds")
    clock = (
        first.select(F.timestamp_micros(arrival).alias("closes_at"), F.lit(None).cast("string").alias("line"), F.lit(None).cast("timestamp_ntz").alias("window_start"))
        .withWatermark("closes_at", "0 seconds")
        .where(F.col("closes_at").isNull())
    )
    return (
        taps.union(clock)
        .groupBy("closes_at", "line", "window_start")
        .agg(F.count("line").alias("entries"))
        .where(F.col("entries") > 0)  # not "line is not null": that would be moved below the watermark
        .select("line", "window_start", "entries")
    )


def read_clean_tap_stream(spark: SparkSession, table: str) -> DataFrame:
    """The clean tap table written by ``start_dedup``, read as a stream of new batches."""
    schema = T.StructType([*TAP_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    return spark.readStream.schema(schema).parquet(table)


def start_hourly_line_entries(spark: SparkSession, clean_table: str, table: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Hourly line entries downstream of the clean tap table (each tap once, first record)."""
    out = hourly_line_entries_from_first(read_clean_tap_stream(spark, clean_table))
    return _start(out, checkpoint, "append", lambda w: w.format("parquet").option("path", table).start(), trigger_once)


# --- live segment of every card ---------------------------------------------


def segment_scoring_stream(taps: DataFrame, layout: WeekLayout, centres: Sequence[tuple[int, Sequence[float]]]) -> DataFrame:
    """Running ``(card_id, cluster, distance)`` from each card's entries in the export layout.

    State per card is its slot counts (one counter per layout slot); every
    micro-batch re-scores the cards whose counts changed.  Most cards use few
    slots, which are looked up once for all centres.
    """
    entries = tap_ops.counted_entries(taps).select(
        "tap_id", "card_id", weekday("tap_ts").alias("day"), hour("tap_ts").alias("hour")
    )
    placed = entries.dropDuplicates(["tap_id", "card_id", "day", "hour"]).select(
        "card_id", tap_ops.layout_position(layout).alias("pos")
    )
    counters = [F.count_if(F.col("pos") == p).alias(f"c{p}") for p in range(layout.size)]
    counts = placed.groupBy("card_id").agg(*counters)
    vec = "array(" + ", ".join(f"CAST(c{p} AS DOUBLE)" for p in range(layout.size)) + ")"
    best = nearest_sql([(cid, squared_distance_sql("v", "used", c)) for cid, c in centres])
    return (
        counts.selectExpr("card_id", f"{vec} AS v")
        .selectExpr("card_id", "v", f"{used_positions_sql('v', layout.size)} AS used")
        .selectExpr("card_id", f"{best} AS best")
        .selectExpr("card_id", "best.cluster AS cluster", "best.distance AS distance")
    )


def start_segment_scoring(
    spark: SparkSession, source: str, layout: WeekLayout, centres, table: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    out = segment_scoring_stream(read_tap_stream(spark, source), layout, centres)
    return _start(out, checkpoint, "update", lambda w: w.foreachBatch(changelog.batch_writer(table)).start(), trigger_once)


def segment_scoring_table(spark: SparkSession, table: str) -> DataFrame:
    return changelog.current_table(spark, table, ["card_id"], ["cluster", "distance"])
