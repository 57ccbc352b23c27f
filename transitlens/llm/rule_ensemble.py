"""Scoring text quality with a few weighted rules that are learned from labelled documents.

Small decision trees over plain statistics of the texts propose rules: every
path from a root is a conjunction of limits.  A logistic regression with an
absolute-value penalty weighs the rules and drops most of them.  What is left
becomes one column expression, so any number of texts is scored without a join
or a Python worker, and the rules can be read.
"""

from __future__ import annotations

import re
from functools import reduce
from math import log
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from transitlens.llm.tables import documents, let, texts
from transitlens.sources.tables import read_table

#: Most labelled documents that the rules are learned from.
LABELLED = 20_000
#: Trees that propose rules, most limits in a rule, and the penalty on the rules' weights.
TREES, DEPTH, PENALTY = 20, 3, 0.001
#: Statistics that the rules set limits for: these characters per word, and what ``statistics`` adds.
#: ``variety`` compares the logarithms of distinct and all words, as their plain share falls with a text's length.
CHARACTERS = {"symbols": "[#*$%&<>]", "bars": r"\|", "capitals": "[A-Z]", "digits": "[0-9]", "exclamations": "!", "stops": "[.?]"}
STATISTICS = (*CHARACTERS, "words", "longest_word", "letters_per_word", "variety", "distinct_lines", "words_per_line")

#: (statistic, whether it must be above the limit, limit)
Limit = tuple[str, bool, float]


def statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each row's whole text; all are 0 if it has no words."""
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = lambda items, *more: let(items, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"), *(f(x) for f in more)))
    length = lambda x: F.length(F.array_join(x, "")).alias("letters")
    longest = lambda x: F.array_max(F.transform(x, lambda w: F.length(w))).alias("longest")
    counted = texts(docs).select(
        "doc_id", counts(words, length, longest).alias("w"), counts(lines).alias("l"), *(F.regexp_count("text", F.lit(pattern)).alias(name) for name, pattern in CHARACTERS.items())
    )
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
    return counted.select(
        "doc_id", *(share(name, "w.n").alias(name) for name in CHARACTERS), F.col("w.n").cast("double").alias("words"), F.coalesce("w.longest", F.lit(0)).cast("double").alias("longest_word"),
        share("w.letters", "w.n").alias("letters_per_word"), 
        F.coalesce(F.try_divide(F.log1p("w.distinct"), F.log1p("w.n")), F.lit(0.0)).alias("variety"), share("l.distinct", "l.n").alias("distinct_lines"), share("w.n", "l.n").alias("words_per_line"),
    )


def paths(trees: str) -> list[frozenset[Limit]]:
    """All paths from the roots of trees in MLlib's text form, without repetitions.

    A deeper line continues the path of the lines above; of several limits on
    the same side of a statistic only the tightest is kept.
    """
    found, path = {}, []
    for indent, number, side, limit in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", trees, re.MULTILINE):
        path = [*(step for step in path if step[0] < len(indent)), (len(indent), STATISTICS[int(number)], side == ">", float(limit))]
        tightest: dict[tuple[str, bool], float] = {}
        for _, name, above, value in path:
            tightest[name, above] = value  # deeper limits are tighter
        found[frozenset((*key, value) for key, value in tightest.items())] = None
    return list(found)


def holds(rule: frozenset[Limit]) -> Column:
    """Whether a row's statistics keep all limits of ``rule``."""
    return reduce(and_, (F.col(name) > limit if above else F.col(name) <= limit for name, above, limit in sorted(rule)))


def learned(rows: list[tuple], spark: SparkSession) -> tuple[float, dict[frozenset[Limit], float]]:
    """A bias and weighted rules from ``rows``: a label, 0 or 1, and the statistics of its text."""
    good = sum(r[0] for r in rows)
    if not 0 < good < len(rows):  # nothing to tell apart
        return log((good + 0.5) / (len(rows) - good + 0.5)), {}
    examples = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in ("label", *STATISTICS))).coalesce(1)
    examples = examples.withColumn("statistics", array_to_vector(F.array(*STATISTICS))).cache()
    forest = RandomForestClassifier(featuresCol="statistics", numTrees=TREES, maxDepth=DEPTH, seed=1).fit(examples)
    rules = paths(forest.toDebugString)
    kept = examples.select("label", array_to_vector(F.array(*(holds(rule).cast("double") for rule in rules))).alias("features")).cache()
    weighed = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False).fit(kept)
    kept.unpersist()
    examples.unpersist()
    return weighed.intercept, {rule: w for rule, w in zip(rules, weighed.coefficients.toArray().tolist()) if w}


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How likely each text of ``docs`` is a good one: doc_id, score (0 to 1), predicted (1 from 0.5 on).

    ``labels`` (doc_id, quality) marks some documents as good (1) or poor (0);
    of those found in ``docs`` at most 20,000, drawn by a hash of their id, are
    learned from.  Only statistics of the text count.  Null texts are scored as
    empty ones, repeated rows alike, and an empty table gives an empty result.
    Labels without an id or quality are left out; if what remains is of one kind,
    or nothing, all texts get the same score.
    """
    known = labels.where("doc_id is not null and quality is not null").select(F.col("doc_id").cast("long").alias("labelled"), F.col("quality").cast("double").alias("label"))
    known = F.broadcast(known.orderBy(F.xxhash64("labelled"), "labelled", "label").limit(LABELLED))
    same = F.col("doc_id") == F.col("labelled")
    examples = statistics(docs.select("doc_id", "text").join(known, same, "left_semi")).join(known, same)
    bias, rules = learned([tuple(r) for r in examples.select("label", *STATISTICS).limit(LABELLED).collect()], docs.sparkSession)
    odds = sum((F.when(holds(rule), weight).otherwise(0.0) for rule, weight in rules.items()), F.lit(bias))
    scored = statistics(docs).select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, learned from two thirds of the labelled ones; ``held_out`` marks the ids of the other third."""
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scores = quality_scores(documents(spark, tables_dir), read_table(spark, tables_dir, "labels").where(~held_out()))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")
