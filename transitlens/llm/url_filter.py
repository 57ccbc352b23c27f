"""Allowing and blocking URLs: curated host and path rules first, a classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host
and path, fitted to a small labelled table of URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from transitlens.sources.tables import read_table

#: verdict and rule. A rule holds for its host and all subdomains, where the path starts with the rule's.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Most labelled URLs that the classifier is fitted to.
LABELLED = 4_000
#: Lengths of the character n-grams, and how many columns they are hashed to.
GRAMS, COLUMNS = (3, 4, 5), 1 << 14
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a URL; both empty if it is null or has no ``://``."""
    part = lambda group: F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    return F.translate(part(1), _UPPER, _UPPER.lower()), part(2)


def matching_rule(rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = text.partition("/")
        fits = F.concat(F.lit("."), "host").endswith("." + host) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _grams() -> Column:
    """Character n-grams of host and path; the host's carry a mark, so both parts count for themselves."""
    of = lambda text, n: F.when(F.length(text) >= n, F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), lambda i: text.substr(i, F.lit(n)))).otherwise(F.array().cast("array<string>"))
    host, path = F.concat(F.lit("."), "host", F.lit(":")), F.col("path")
    return F.concat(*(F.transform(of(host, n), lambda g: F.concat(F.lit("h "), g)) for n in GRAMS), *(of(path, n) for n in GRAMS))


def url_verdicts(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """Allow or block every URL of ``pages``: page_id, host, path, rule, verdict, chance.

    ``labelled`` (url, verdict) teaches the classifier; without it, the URLs
    of ``pages`` that a rule decides do.  At most 4,000 distinct ones are
    used.  ``chance`` is the classifier's probability of ``allow``, for all
    rows; it decides where ``rule`` is null.  With labels of one kind only
    that verdict is given, with none ``allow``.  Null URLs are judged as
    empty; repeated rows are judged alike.
    """
    def parts(df: DataFrame, *columns: str) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        return df.select(*columns, host.alias("host"), path.alias("path"))

    rule, verdict = matching_rule(rules)
    judged = parts(pages, "page_id").withColumns({"rule": rule, "by_rule": verdict})
    known = parts(labelled, "verdict") if labelled is not None else judged.where("rule is not null").withColumnRenamed("by_rule", "verdict")
    known = known.select("host", "path", (F.col("verdict") == "allow").cast("double").alias("label")).distinct()
    rows = known.orderBy(F.xxhash64("host", "path"), "label").limit(LABELLED).collect()
    kinds = {r.label for r in rows}
    hashed = HashingTF(numFeatures=COLUMNS, inputCol="grams", outputCol="features", binary=True)
    if len(kinds) == 2:
        examples = pages.sparkSession.createDataFrame(rows, "host string, path string, label double").coalesce(1)
        learn = hashed.transform(examples.withColumn("grams", _grams())).select("label", "features").cache()
        model = LogisticRegression(regParam=0.001, maxIter=50, probabilityCol="p", rawPredictionCol="raw", predictionCol="guess").fit(learn)
        learn.unpersist()
        judged = model.transform(hashed.transform(judged.withColumn("grams", _grams())))
        chance = vector_to_array("p")[1]
    else:
        chance = F.lit(kinds.pop() if kinds else 1.0)
    return judged.withColumn("chance", chance).select(
        "page_id", "host", "path", "rule",
        F.coalesce("by_rule", F.when(F.col("chance") >= 0.5, "allow").otherwise("block")).alias("verdict"), "chance",
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts for the URLs of all pages."""
    return url_verdicts(read_table(spark, tables_dir, "pages"))
