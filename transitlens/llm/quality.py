"""Quality filtering by weak supervision.

A few rules each vote on a document: good, bad, or no opinion.  Expectation-
maximisation over the counts of vote patterns estimates, without labels, how
reliable each rule is, and gives every document a probability of being good.
Each kind of junk is watched by more than one rule: what rules agree on is taken
as junk at first, and a rule is then believed as far as others bear it out.
All work on documents is done by DataFrame functions; the driver only sees the
vote patterns, at most 3 to the power of the number of rules.
"""

from __future__ import annotations

import weakref
from collections.abc import Callable
from math import exp, log

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from transitlens.llm.tables import documents, let, saved, texts

SPACES = r"[\x20\x09-\x0D]+"
#: Rounds of expectation-maximisation. Each only touches the vote patterns.
EM_ROUNDS = 50
#: Imagined documents per vote and class, so that no vote is ever thought impossible.
SMOOTHING = 0.5
#: White space after a word that ends in neither a letter, a digit, a bracket nor a usual punctuation mark.
ODD_END = r"""[\x20\x09-\x0D](?<=[^\x20\x09-\x0D\p{L}\p{M}\p{N}\p{Ps}\p{Pe}\p{Pi}\p{Pf}\p{Pd}.,;:!?'"…。、，！？][\x20\x09-\x0D])"""


def _repeated(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more."""
    after = lambda xs, i: F.get(xs, i)
    windows = lambda keys: F.transform(F.slice(keys, 1, F.greatest(F.size(keys) - 2, F.lit(0))), lambda k, i: F.xxhash64(k, after(keys, i + 1), after(keys, i + 2)))

    def covered(own: Column) -> Column:
        same = lambda order, at, x: F.coalesce(after(order, at)["k"] == x["k"], F.lit(False))
        starts = let(
            F.sort_array(F.transform(own, lambda k, i: F.struct(k.alias("k"), i.alias("i")))),
            lambda order: F.sort_array(F.transform(F.filter(order, lambda x, i: same(order, i + 1, x) | (F.when(i > 0, same(order, i - 1, x)).otherwise(False))), lambda x: x["i"])),
        )
        return F.aggregate(
            starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda done, at: F.struct(at.alias("last"), (done["n"] + F.least(F.lit(3), at - done["last"])).alias("n")),
            lambda done: done["n"],
        )

    counted = lambda own: F.when(F.size(F.array_distinct(own)) == F.size(own), 0).otherwise(covered(own))
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda keys: let(windows(keys), counted))


def measures(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """What the rules look at, for each ``text`` of ``rows``, with its ``key``: counts of words, characters, symbols and repetitions."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split("text", SPACES), "")
    of_words = let(words, lambda w: F.struct(
        F.size(w).alias("n_words"), F.char_length(F.array_join(w, "")).alias("word_chars"), _repeated(w).alias("n_repeat_words"), F.size(F.array_distinct(w)).alias("n_distinct"),
    ))
    of_lines = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    of_marks = let(F.regexp_replace("text", r"[^#*$%&|<>A-Z!]+", ""), lambda marks: F.struct(*(
        F.regexp_count(marks, F.lit(pattern)).alias(name) for name, pattern in (("n_symbols", r"[#*$%&|<>]"), ("n_capitals", "[A-Z]"), ("n_calls", "!"))
    )))
    return rows.select(
        key, of_words.alias("w"), of_lines.alias("l"), of_marks.alias("m"), F.regexp_count(F.concat("text", F.lit(" ")), F.lit(ODD_END)).cast("long").alias("n_odd_ends"),
    ).select(
        key, *(F.col(f"w.{c}").cast("long").alias(c) for c in ("n_words", "word_chars", "n_repeat_words", "n_distinct")),
        *(F.col(f"l.{c}").cast("long").alias(c) for c in ("n_lines", "n_dup_lines")), *(F.col(f"m.{c}").cast("long").alias(c) for c in ("n_symbols", "n_capitals", "n_calls")), "n_odd_ends",
    )


def _vote(part: str, whole: str, good: float, bad: float) -> Column:
    """1 if ``part`` is at most the share ``good`` of ``whole``, -1 if it is over ``bad``, else 0."""
    share = F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return F.when(share > bad, -1).when(share <= good, 1).otherwise(0)


#: name -> vote: 1 good, -1 bad, 0 no opinion.
RULES: dict[str, Callable[[], Column]] = {
    "symbols": lambda: _vote("n_symbols", "n_words", 0.05, 0.2),
    "odd_ends": lambda: _vote("n_odd_ends", "n_words", 0.05, 0.2),
    "repeated_words": lambda: _vote("n_repeat_words", "n_words", 0.15, 0.35),
    "repeated_lines": lambda: _vote("n_dup_lines", "n_lines", 0.15, 0.4),
    "capitals": lambda: _vote("n_capitals", "word_chars", 0.12, 0.3),
    "exclamations": lambda: _vote("n_calls", "n_words", 0.05, 0.3),
    "word_length": lambda: F.when(F.col("word_chars") > 15 * F.col("n_words"), -1).when(F.col("word_chars").between(3 * F.col("n_words"), 10 * F.col("n_words")), 1).otherwise(0),
    "few_words": lambda: F.when((F.col("n_words") >= 50) & (F.col("n_distinct") < 0.1 * F.col("n_words")), -1).when(F.col("n_distinct") >= 0.3 * F.col("n_words"), 1).otherwise(0),
}


def fit(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[float, list[dict[int, float]]]]:
    """Estimate from the counts of vote patterns how good documents, and each kind of bad ones, are voted on.

    Documents are good, or bad in one of as many ways as there are rules; the
    rule for that way then votes bad.  Documents that only one rule calls bad
    count as good at first; they turn out bad if that rule is seldom wrong on
    good documents.  Returns, good ones first, each kind's log-share and the
    log-probability of each rule's votes.
    """
    if not patterns:
        return [(0.0, [])]
    rules = range(len(patterns[0][0]))
    shares = []
    for votes, _ in patterns:
        bad = [rule for rule in rules if votes[rule] < 0]
        shares.append([0.0] + [(rule in bad) / len(bad) for rule in rules] if len(bad) > 1 else [1.0] + [0.0] * len(rules))
    kinds = []
    for _ in range(EM_ROUNDS):
        documents_in = [sum(n * s[kind] for (_, n), s in zip(patterns, shares)) + 3 * SMOOTHING for kind in range(len(rules) + 1)]
        kinds = []
        for kind, total in enumerate(documents_in):
            by_rule = []
            for rule in rules:
                seen = {vote: sum(n * s[kind] for (votes, n), s in zip(patterns, shares) if votes[rule] == vote) + SMOOTHING for vote in (-1, 0, 1)}
                by_rule.append({vote: log(n / total) for vote, n in seen.items()})
            kinds.append((log(total / sum(documents_in)), by_rule))
        for at, (votes, _) in enumerate(patterns):
            fits = [
                exp(share + sum(of[vote] for of, vote in zip(by_rule, votes))) if kind == 0 or votes[kind - 1] < 0 else 0.0
                for kind, (share, by_rule) in enumerate(kinds)
            ]
            shares[at] = [x / sum(fits) for x in fits]
    return kinds


def verdict(seen: DataFrame) -> tuple[Column, Column]:
    """Whether a row fails the base limits, and the probability that it is good, from the votes on all rows of ``seen`` (measures)."""
    votes = {name: vote() for name, vote in RULES.items()}
    patterns = seen.select(*(v.alias(name) for name, v in votes.items())).groupBy(*votes).count().collect()
    fits = []
    for kind, (share, by_rule) in enumerate(fit(sorted((tuple(r)[:-1], r[-1]) for r in patterns))):
        chances = [F.when(vote < 0, of[-1]).when(vote > 0, of[1]).otherwise(of[0]) for vote, of in zip(votes.values(), by_rule)]
        likely = F.exp(sum(chances, F.lit(share)))
        fits.append(F.when(list(votes.values())[kind - 1] < 0, likely).otherwise(0.0) if kind else likely)
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")), fits[0] / sum(fits[1:], fits[0])


def judged(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Each row of ``docs`` with its measures, the probability that it is good, and whether to keep it.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, quality.  ``base_failed``: under 50
    words, or over half of them in repeated three-word windows; such rows are
    never kept.  A null text has no words.  An empty table gives an empty
    result; repeated rows are judged alike.
    """
    seen = saved(measures(texts(docs)), "quality-measures")
    failed, quality = verdict(seen)
    return seen.withColumn("base_failed", failed).withColumn("quality", quality).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & (F.col("quality") >= threshold)).alias("kept"), "quality"
    )


def good_rows(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``judged`` keeps, with all their columns.

    Rows are measured once and kept with their measures on the executors' disks
    until the returned DataFrame is no longer used.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    seen = measures(rows, "doc").persist(StorageLevel.DISK_ONLY)
    failed, quality = verdict(seen)
    kept = seen.select("doc", (~failed & (quality >= threshold)).alias("kept"))
    # The partition's number is never negative. As it isn't deterministic, the filter stays behind the measures, which would be computed again for each mention once they are no longer kept.
    good = kept.select("doc", F.when(F.spark_partition_id() >= 0, F.col("kept")).alias("kept")).where("kept").select("doc.*")
    weakref.finalize(good, seen.unpersist).atexit = False
    return good


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts for all documents."""
    return judged(documents(spark, tables_dir))
