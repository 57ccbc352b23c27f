"""What riders do with the network: journeys, fares by segment, and changes of habit.

All jobs read the raw gate taps.  One shared card can hold a large part of
them, so rows are never grouped by card before they have been reduced, or cut
into stretches of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.calendar import hour, wall_clock_micros, weekday
from ..operators import nearest
from ..operators import taps as tap_ops
from ..operators.layout import standard_layout
from ..sources.tables import read_table

HOUR = 3_600_000_000  # microseconds


def journeys(taps: DataFrame, max_hours: int = 4, block_hours: int = 12) -> DataFrame:
    """Every entry whose card's next tap is an exit within ``max_hours``: ``(origin, destination, minutes)``.

    Both taps need a station.  Copies of a tap count once; a moment at which a
    card has different taps is no part of a journey but ends the one before.

    A card's taps are put in order within blocks of time.  Each block also
    sees the first ``max_hours`` of the next one, so no journey is cut, and
    even a card with a large share of all taps is spread over many tasks.
    """
    tap = F.struct("station_id", tap_ops.direction_norm().alias("direction"))
    moments = (
        taps.where(F.col("card_id").isNotNull())
        .groupBy("card_id", wall_clock_micros("tap_ts").alias("at"))
        .agg(F.min(tap).alias("tap"), F.max(tap).alias("other"))
        .select("card_id", "at", F.when(F.col("tap").eqNullSafe(F.col("other")), F.col("tap")).alias("tap"))
    )
    size, reach = block_hours * HOUR, max_hours * HOUR
    blocks = moments.withColumn("own", F.expr(f"at DIV {size}")).withColumn(
        "block", F.explode(F.when(F.col("at") % size < reach, F.array("own", F.col("own") - 1)).otherwise(F.array("own")))
    )
    following = F.lead(F.struct("at", "tap")).over(Window.partitionBy("card_id", "block").orderBy("at"))
    return (
        blocks.withColumn("next", following)
        .where((F.col("block") == F.col("own")) & (F.col("tap.direction") == "in") & (F.col("next.tap.direction") == "out"))
        .where(F.col("next.at") - F.col("at") <= reach)
        .select(
            F.col("tap.station_id").alias("origin"),
            F.col("next.tap.station_id").alias("destination"),
            ((F.col("next.at") - F.col("at")) / 60e6).alias("minutes"),
        )
        .where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
    )


def station_journeys(spark: SparkSession, base: str) -> DataFrame:
    """Journeys from each station to each other one, and their mean duration in minutes."""
    return journeys(read_table(spark, base, "card_taps")).groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("journeys"), F.avg("minutes").alias("mean_minutes")
    )


def segment_fare_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Cards and fares of each reference segment: ``(cluster, cards, revenue_cents)``.

    A card's segment follows from its entries; one without entries has an
    all-zero week.  A fare counts once however often its exit was re-sent;
    refunds are deducted.
    """
    taps = read_table(spark, base, "card_taps")
    centres = nearest.collect_centres(read_table(spark, base, "segment_centres"), max_centres=nearest.INLINED)
    _, idle = min((sum(x * x for x in centre), number) for number, centre in centres)
    segments = tap_ops.sparse_nearest(tap_ops.card_layout_counts(taps, standard_layout()), centres)
    paid = (tap_ops.direction_norm() == "out") & F.col("fare_cents").isNotNull()
    spent = (
        taps.where(F.col("card_id").isNotNull())
        .select("card_id", F.when(paid, F.col("tap_id")).alias("tap_id"), F.when(paid, F.col("fare_cents")).alias("fare"))
        .distinct()
        .groupBy("card_id")
        .agg(F.coalesce(F.sum("fare"), F.lit(0)).alias("fares"))
    )
    return (
        spent.join(segments, "card_id", "left")
        .groupBy(F.coalesce("cluster", F.lit(idle)).alias("cluster"))
        .agg(F.count(F.lit(1)).alias("cards"), F.sum("fares").alias("revenue_cents"))
    )


def segment_week_changes(spark: SparkSession, base: str, weeks_in_centres: int = 4) -> DataFrame:
    """Cards by their segment in one week and in the week before: ``(week_start, from_cluster, to_cluster, cards)``.

    The reference centres cover ``weeks_in_centres`` weeks, so a single
    week's entries are multiplied by that number before they are compared.
    """
    centres = nearest.collect_centres(read_table(spark, base, "segment_centres"), max_centres=nearest.INLINED)
    day = weekday("tap_ts")
    counts = (
        tap_ops.counted_entries(read_table(spark, base, "card_taps"))
        .select("tap_id", "card_id", F.date_sub(F.to_date("tap_ts"), day).alias("week_start"), day.alias("day"), hour("tap_ts").alias("hour"))
        .distinct()
        .groupBy("card_id", "week_start", "day", "hour")
        .agg((F.count(F.lit(1)) * weeks_in_centres).alias("n"))
        .select("card_id", "week_start", tap_ops.layout_position(standard_layout()).alias("pos"), "n")
    )
    weekly = tap_ops.sparse_nearest(counts, centres, "card_id", "week_start")
    before = F.lag(F.struct("week_start", "cluster")).over(Window.partitionBy("card_id").orderBy("week_start"))
    return (
        weekly.withColumn("before", before)
        .where(F.col("before.week_start") == F.date_sub("week_start", 7))
        .groupBy("week_start", F.col("before.cluster").alias("from_cluster"), F.col("cluster").alias("to_cluster"))
        .agg(F.count(F.lit(1)).alias("cards"))
    )
