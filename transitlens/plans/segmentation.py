"""Weekly segmentation: cluster cards by their weekday-hour activity and report
each segment's size and mean week.

Inputs are the delivered export (``card_week``, 145 slots) or the raw tap feed
(``card_taps``, all 168 hours).  Cleaned vectors are persisted for the
duration of a fit; results are built from the final labels by Spark
aggregates, so sizes and means always agree with the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, clustering, mixture, nearest, profiles
from ..operators import taps as tap_ops
from ..operators.layout import HOURS_PER_WEEK, Slot, WeekLayout
from ..operators.partitioning import spread
from ..sources.tables import read_any, read_table
from ..session import fresh_output, remove_at_end
from . import segments

SWEEP_KS = tuple(range(2, 10))


def cleaned_export(df: DataFrame) -> tuple[DataFrame, WeekLayout]:
    return cleaning.clean_export(spread(df))


def labelled_sums(spark: SparkSession, fit: clustering.KMeansFit) -> DataFrame:
    """``(cluster, pos, n, total)`` of the rows under the final labels (from the fit's last exact step)."""
    return fit.sums_frame(spark)


def weekly_segments(spark: SparkSession, base: str, k: int = 6, seed: int = 1) -> DataFrame:
    """Clusters of export rows with sizes and mean weeks, written as text and returned.

    Runs the full job (fit, profile, size file, grid files) into a fresh
    folder and returns the profile as ``(cluster, n, day, hour, value)``.
    """
    out = fresh_output(spark, "weekly_segments")
    return run_weekly_segments(spark, read_table(spark, base, "card_week"), out, k=k, seed=seed)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def run_weekly_segments(spark: SparkSession, export: DataFrame, output_dir: str, k: int = 6, seed: int = 1) -> DataFrame:
    """The segmentation job: cluster, then write ``members/``, ``sizes/``, ``grids/cluster=<i>/`` and ``profile/``.

    ``members/`` holds every export row as ``(card_id, slots, cluster)`` in Parquet.
    ``sizes/`` holds one file of ``cluster<TAB>n`` lines; ``grids/`` one file
    per cluster of seven lines (Monday first) of 24 tab-separated hourly
    means; ``profile/`` the long profile as Parquet.  Refuses to run when
    ``output_dir`` already exists.  Returns the profile
    ``(cluster, n, day, hour, value)`` read back from ``profile/``.
    """
    if _exists(spark, output_dir):
        raise FileExistsError(f"output folder {output_dir} already exists")
    vectors, lay = cleaned_export(export)
    vectors = vectors.persist()
    try:
        fit = clustering.fit_kmeans(vectors, "slots", k=k, seed=seed)
        members = nearest.assign(vectors.select(F.nullif("card_id", F.lit("")).alias("card_id"), "slots"), "slots", fit.centres, ["card_id", "slots"])
        members.drop("distance").write.mode("errorifexists").parquet(f"{output_dir}/members")
        week = profiles.mean_week(labelled_sums(spark, fit), lay).persist()
        week.write.mode("errorifexists").parquet(f"{output_dir}/profile")
        segments.write_segment_sizes(week.select("cluster", "n").distinct(), f"{output_dir}/sizes")
        segments.write_segment_grids(profiles.week_lines(week), f"{output_dir}/grids")
        week.unpersist()
    finally:
        vectors.unpersist()
    return spark.read.parquet(f"{output_dir}/profile")


def run_weekly_segments_from_path(
    spark: SparkSession, input_path: str, output_dir: str, k: int = 6, seed: int = 1, sep: str | None = None
) -> DataFrame:
    """As ``run_weekly_segments``, reading the export from Parquet or, given ``sep`` or a .csv or .tsv path, from delimited files with headers."""
    return run_weekly_segments(spark, read_any(spark, input_path, sep), output_dir, k=k, seed=seed)


def kmeans_centres(spark: SparkSession, base: str, k: int = 6, seed: int = 1) -> DataFrame:
    """``(cluster, n, pos, value)``: the fitted means over the export's 145 slots."""
    vectors, _ = cleaned_export(read_table(spark, base, "card_week"))
    vectors = vectors.persist()
    try:
        fit = clustering.fit_kmeans(vectors, "slots", k=k, seed=seed)
    finally:
        vectors.unpersist()
    return clustering.centres_frame(spark, fit)


def kmeans_sweep(spark: SparkSession, base: str, ks=SWEEP_KS, seed: int = 1) -> DataFrame:
    """``(k, cluster, n, centre, wssse)`` for one fit per k; all fits share their passes over the vectors."""
    vectors, _ = cleaned_export(read_table(spark, base, "card_week"))
    vectors = vectors.persist()
    try:
        fits = clustering.fit_kmeans_for(vectors, "slots", ks, seed)
    finally:
        vectors.unpersist()
    rows = [(int(k), cid, fit.sizes[cid], vec, fit.wssse) for k, fit in zip(ks, fits) for cid, vec in fit.centres]
    return spark.createDataFrame(rows, "k int, cluster int, n bigint, centre array<double>, wssse double")


def tap_layout() -> WeekLayout:
    """All 168 hours of the week in calendar order."""
    return WeekLayout("card_id", tuple(Slot(p, f"h{p}", p // 24, p % 24) for p in range(HOURS_PER_WEEK)))


def tap_week_vectors(taps: DataFrame) -> DataFrame:
    """``(card_id, slots array<double>)``: distinct counted entries in each of the 168 hours.

    Per-card work starts after counting per card and hour, so a card holds at
    most 168 rows when its vector is assembled.
    """
    counts = tap_ops.card_slot_counts(taps).select(
        "card_id", (F.col("day") * 24 + F.col("hour")).alias("slot"), F.col("trips").alias("n")
    )
    grouped = counts.groupBy("card_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("m"))
    return grouped.selectExpr(
        "card_id", f"transform(sequence(0, {HOURS_PER_WEEK - 1}), p -> CAST(coalesce(m[p], 0) AS DOUBLE)) AS slots"
    )


def tap_weekly_segments(spark: SparkSession, base: str, k: int = 6, seed: int = 1) -> DataFrame:
    """Segmentation from raw taps: 168-hour entry vectors per card, k-means, sizes and mean weeks.

    The vectors come out of three shuffles; they are written once as a
    Parquet table in the shared folder and read back for the iterative fit,
    so a lost executor costs a re-read of that table rather than a re-run of
    those shuffles.
    """
    table = fresh_output(spark, "tap_week_vectors")
    tap_week_vectors(read_table(spark, base, "card_taps")).write.mode("errorifexists").parquet(table)
    remove_at_end(spark, table)
    fit = clustering.fit_kmeans(spark.read.parquet(table), "slots", k=k, seed=seed)
    return profiles.mean_week(labelled_sums(spark, fit), tap_layout())


def tap_segment_members(spark: SparkSession, base: str, k: int = 6, seed: int = 1) -> DataFrame:
    """Every card of the raw taps with its fitted segment: ``(card_id, cluster)``."""
    table = fresh_output(spark, "tap_week_vectors")
    tap_week_vectors(read_table(spark, base, "card_taps")).write.mode("errorifexists").parquet(table)
    remove_at_end(spark, table)
    vectors = spark.read.parquet(table)
    fit = clustering.fit_kmeans(vectors, "slots", k=k, seed=seed)
    return nearest.assign(vectors, "slots", fit.centres, ["card_id"]).select("card_id", "cluster")


GMM_K = 3


def gmm_components(spark: SparkSession, base: str, k: int = GMM_K, seed: int = 1) -> DataFrame:
    """Weight, mean and covariance of each component of a mixture fitted to the export's slots."""
    vectors = cleaned_export(read_table(spark, base, "card_week"))[0].persist()
    try:
        parts, _ = mixture.fit_mixture(vectors, "slots", k, seed)
    finally:
        vectors.unpersist()
    return mixture.component_rows(spark, [(p.weight, p.mean, p.covariance) for p in parts])


def gmm_membership(spark: SparkSession, base: str, k: int = GMM_K, seed: int = 1) -> DataFrame:
    """Every export row with its component probabilities and most likely component."""
    vectors = cleaned_export(read_table(spark, base, "card_week"))[0]
    kept = vectors.persist()
    try:
        parts, _ = mixture.fit_mixture(kept, "slots", k, seed)
    finally:
        kept.unpersist()
    return mixture.with_memberships(vectors, "slots", parts, "card_id")


def gmm_nonzero_members(spark: SparkSession, base: str, k: int = GMM_K, seed: int = 1) -> DataFrame:
    """Rows whose most likely component is not component 0."""
    return gmm_membership(spark, base, k, seed).where(F.col("prediction") > 0)


def mixture_slot_components(spark: SparkSession, base: str, k: int = GMM_K, seed: int = 1) -> DataFrame:
    """Weight, mean and covariance of the export's rows by slot, weighted by their membership in each component."""
    vectors = cleaned_export(read_table(spark, base, "card_week"))[0].persist()
    try:
        parts, _ = mixture.fit_mixture(vectors, "slots", k, seed)
        return mixture.component_rows(spark, mixture.weighted_moments(vectors, "slots", parts))
    finally:
        vectors.unpersist()
