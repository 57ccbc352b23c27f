"""Jobs over the district statistics table (``crime_areas``) and its raw text lines
(``crime_lines``): typed views, filters, top-k, histograms, profiles, parsing and a
label model.

Every column of ``crime_areas`` is stored as text, as delivered.  Comparisons
and sorts on numbers are done after reading the text as a number, never on
the text itself (``'9' > '10'`` as text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import clean_count_sql, parse_decimal, parse_decimal_sql
from ..functions.sqltext import ident
from ..functions.text import field_count
from ..operators import aggregates, classification
from ..sources import delimited
from ..sources.tables import read_table

HOMEP_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _areas(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "crime_areas")


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "crime_lines")


def numeric_view(df: DataFrame) -> DataFrame:
    """Every column read as a double; unreadable cells are null, names and order kept."""
    return df.selectExpr(*[f"{parse_decimal_sql(ident(c))} AS {ident(c)}" for c in df.columns])


def crime_areas_numeric(spark: SparkSession, base: str) -> DataFrame:
    return numeric_view(_areas(spark, base))


def crime_areas_over_2km(spark: SparkSession, base: str, min_area: float = 2.0) -> DataFrame:
    """Rows whose area, read as a number, exceeds ``min_area``; text columns unchanged."""
    df = _areas(spark, base)
    return df.where(parse_decimal("KmArea") > F.lit(float(min_area)))


def crime_largest_areas_top5(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    df = _areas(spark, base)
    with_area = df.select(parse_decimal("KmArea").alias("km_area"), *df.columns).where(F.col("km_area").isNotNull())
    ranked = aggregates.top_k(with_area, [F.col("km_area").desc()], k)
    return ranked.select("rank_no", "km_area", *df.columns)


def homep_values(df: DataFrame) -> DataFrame:
    """Positive home prices read as numbers."""
    v = df.select(parse_decimal("HomeP").alias("home_p"))
    return v.where(F.col("home_p") > 0)


def homep_log_histogram(spark: SparkSession, base: str, bins: int = 50) -> DataFrame:
    logs = homep_values(_areas(spark, base)).select(F.log("home_p").alias("x"))
    return aggregates.equal_width_histogram(logs, "x", bins)


def homep_approx_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return aggregates.approx_quantiles(homep_values(_areas(spark, base)), "home_p", HOMEP_QUANTILES)


def crime_column_profile(spark: SparkSession, base: str) -> DataFrame:
    return aggregates.column_profile(_areas(spark, base))


def feature_order_positions(n_columns: int, label_pos: int) -> list[int]:
    """Column positions with the label first, then the others in order."""
    return [label_pos] + [i for i in range(n_columns) if i != label_pos]


def select_by_position(df: DataFrame, positions: list[int]) -> DataFrame:
    cols = df.columns
    return df.select(*[F.col(ident(cols[i])) for i in positions])


def crime_feature_order(spark: SparkSession, base: str, label_pos: int = 47) -> DataFrame:
    df = _areas(spark, base)
    return select_by_position(df, feature_order_positions(len(df.columns), label_pos))


def crime_schema_listing(spark: SparkSession, base: str, label_pos: int = 47) -> DataFrame:
    """Columns with their 0-based position, ``pos,name`` text and rank in the feature order."""
    cols = _areas(spark, base).columns
    order = feature_order_positions(len(cols), label_pos)
    rank = {p: r for r, p in enumerate(order)}
    rows = [(i, c, f"{i},{c}", rank[i]) for i, c in enumerate(cols)]
    schema = "pos int, name string, listing string, feature_rank int"
    return spark.createDataFrame(rows, schema)


def crime_line_field_counts(spark: SparkSession, base: str) -> DataFrame:
    lines = _lines(spark, base)
    return lines.select("line_no", field_count("value").alias("fields"))


def crime_text_profile(spark: SparkSession, base: str) -> DataFrame:
    """First line, line count and the first line's field count, in one aggregate."""
    lines = _lines(spark, base)
    summary = lines.agg(
        F.min_by("value", "line_no").alias("first_line"), F.count(F.lit(1)).alias("line_count")
    )
    return summary.select("first_line", "line_count", field_count("first_line").alias("first_line_fields"))


def crime_field_extract(spark: SparkSession, base: str) -> DataFrame:
    """Fields 0 and 2 of each body line as numbers (quotes not honoured), with the log of field 2."""
    body = delimited.body_lines(_lines(spark, base))
    parsed = body.select(
        "line_no",
        F.expr(parse_decimal_sql("get(split(value, ',', -1), 0)")).alias("km_area"),
        F.expr(parse_decimal_sql("get(split(value, ',', -1), 2)")).alias("home_p"),
    )
    return parsed.withColumn("log_home_p", F.when(F.col("home_p") > 0, F.log("home_p")))


def crime_csv_parse(spark: SparkSession, base: str) -> DataFrame:
    """Body lines parsed as comma-delimited records with the header's names, values as text."""
    lines = _lines(spark, base)
    names = delimited.header_names(lines)
    return delimited.parse_csv_lines(lines, names)


def label_features(df: DataFrame, label: str = "c47") -> tuple[DataFrame, list[str]]:
    """``(label, x...)``: rows whose label reads as 0 or 1; features read as numbers, 0.0 otherwise."""
    names = [c for c in df.columns if c != label]
    lab = parse_decimal_sql(ident(label))
    rows = df.selectExpr(
        f"{lab} AS label", *[f"{clean_count_sql(ident(c))} AS {ident(c)}" for c in names]
    ).where(F.col("label").isin(0.0, 1.0))
    return rows, names


def crime_label_logreg(spark: SparkSession, base: str, reg: float = 0.01) -> DataFrame:
    rows, names = label_features(_areas(spark, base))
    assembled = rows.select("label", F.array(*(F.col(ident(c)) for c in names)).alias("features")).persist()
    try:
        model = classification.fit_to_optimum(assembled, reg)
        return classification.coefficient_rows(spark, model, names)
    finally:
        assembled.unpersist()


def crime_risk_scores(spark: SparkSession, base: str, label_pos: int = 47, reg: float = 0.01) -> DataFrame:
    """Every area of the raw file with its chance of being a high-crime area: ``(line_no, label, probability)``.

    The model learns from the areas whose flag reads as 0 or 1 and scores all
    of them; a quoted number may hold thousands separators, and what can't be
    read counts as 0.
    """
    lines = _lines(spark, base)
    names = [f"f{i}" for i in range(label_pos + 1)]
    cells = delimited.parse_csv_lines(lines, names)
    numbers = cells.selectExpr("line_no", f"transform(array({', '.join(names)}), c -> replace(c, ',', '')) AS cells").selectExpr(
        "line_no", f"transform(cells, c -> {parse_decimal_sql('c')}) AS numbers"
    )
    flag = F.col("numbers")[label_pos]
    areas = numbers.select(
        "line_no",
        F.when(flag.isin(0.0, 1.0), flag).alias("label"),
        F.expr(f"transform(slice(numbers, 1, {label_pos}), x -> coalesce(x, 0.0D))").alias("features"),
    )
    train = areas.where(F.col("label").isNotNull()).select("label", "features").persist()
    try:
        model = classification.fit_to_optimum(train, reg)
    finally:
        train.unpersist()
    return classification.score_with_coefficients(areas, "features", model.intercept, model.coefficients, 0.5).select("line_no", "label", "probability")


__all__ = [n for n in dir() if n.startswith(("crime_", "homep_"))]
