"""Scoring the weekly export against the fixed reference segment centres.

Centres come from the ``segment_centres`` table (a handful of rows, checked)
and are written into one projection that labels every export row with its
nearest centre.  Profiles are a single grouped aggregate over the labelled
rows; the only shuffle carries partial buffers per task, segment and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import format_delimited
from ..operators import cleaning, nearest, profiles, reshape
from ..operators.layout import WeekLayout, standard_layout
from ..operators.partitioning import spread
from ..sources import sinks
from ..sources.tables import read_table
from ..session import fresh_output


def reference_centres(spark: SparkSession, base: str) -> list[tuple[int, list[float]]]:
    return nearest.collect_centres(read_table(spark, base, "segment_centres"))


def labelled_export(spark: SparkSession, base: str, keep_slots: bool = True) -> tuple[DataFrame, WeekLayout]:
    """``(card_id, [slots,] cluster, distance)`` for every export row."""
    vectors, lay = cleaning.clean_export(spread(read_table(spark, base, "card_week")))
    keep = ["card_id"] + (["slots"] if keep_slots else [])
    return nearest.assign(vectors, "slots", reference_centres(spark, base), keep), lay


def _sums(spark: SparkSession, base: str) -> tuple[DataFrame, WeekLayout]:
    labelled, lay = labelled_export(spark, base)
    return profiles.slot_sums(labelled), lay


def segment_assign_given_centres(spark: SparkSession, base: str) -> DataFrame:
    labelled, _ = labelled_export(spark, base, keep_slots=False)
    return labelled.select("card_id", "cluster", "distance")


def segment_cost_given_centres(spark: SparkSession, base: str) -> DataFrame:
    labelled, _ = labelled_export(spark, base, keep_slots=False)
    return labelled.agg(F.count(F.lit(1)).alias("n"), F.sum("distance").alias("wssse"))


def segment_sizes_given_centres(spark: SparkSession, base: str) -> DataFrame:
    labelled, _ = labelled_export(spark, base, keep_slots=False)
    return labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))


def segment_profiles_given_centres(spark: SparkSession, base: str) -> DataFrame:
    sums, lay = _sums(spark, base)
    return profiles.mean_week(sums, lay)


def segment_slot_totals_given_centres(spark: SparkSession, base: str) -> DataFrame:
    sums, _ = _sums(spark, base)
    return profiles.slot_totals_long(sums)


def segment_slot_means_given_centres(spark: SparkSession, base: str) -> DataFrame:
    sums, _ = _sums(spark, base)
    return profiles.slot_means_long(sums)


def segment_slot_shares_given_centres(spark: SparkSession, base: str) -> DataFrame:
    sums, _ = _sums(spark, base)
    return profiles.slot_shares_long(sums)


def nonzero_segment_cards(spark: SparkSession, base: str) -> DataFrame:
    labelled, _ = labelled_export(spark, base, keep_slots=False)
    return labelled.where(F.col("cluster") > 0).select("card_id", "cluster")


def size_lines(sizes: DataFrame) -> DataFrame:
    """``cluster<TAB>n`` text lines."""
    return sizes.select(format_delimited(["cluster", "n"]).alias("line"))


def write_segment_sizes(sizes: DataFrame, path: str) -> None:
    """``cluster<TAB>n`` lines, no header, in one file of a new folder."""
    sinks.write_single_text_file(size_lines(sizes), path)


def segment_sizes_tsv(spark: SparkSession, base: str) -> DataFrame:
    """Write each segment's row count as a text line; returns the lines read back."""
    out = fresh_output(spark, "segment_sizes")
    write_segment_sizes(segment_sizes_given_centres(spark, base), out)
    return sinks.read_text_lines(spark, out).select(F.col("value").alias("line"))


def write_segment_grids(lines: DataFrame, path: str) -> None:
    """One file per segment below ``path/cluster=<i>/``: seven lines, Monday first."""
    sinks.write_grouped_text_files(lines, path, "cluster", "day")


def segment_grid_tsv(spark: SparkSession, base: str) -> DataFrame:
    """Write one seven-line grid file per segment; returns ``(cluster, day, line)`` read back."""
    sums, lay = _sums(spark, base)
    out = fresh_output(spark, "segment_grids")
    write_segment_grids(profiles.week_lines(profiles.mean_week(sums, lay)), out)
    return sinks.read_grouped_text_files(spark, out, "cluster", "day")


def centre_week_grid(spark: SparkSession, base: str) -> DataFrame:
    """Each reference centre laid out as a 7 x 24 grid, 0.0 where the layout has no slot.

    Centres follow the standard export's slots; they are read as a table, so
    this runs as a projection over ``segment_centres``.
    """
    lay = standard_layout()
    centres = read_table(spark, base, "segment_centres")
    week = reshape.week_array_sql([f"get(centre, {p})" for p in range(lay.size)], lay)
    framed = centres.selectExpr("CAST(centre_id AS INT) AS cluster", "centre")
    return reshape.explode_week(framed, week, ["cluster"])
