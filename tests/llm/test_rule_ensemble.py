"""Learned quality rules on texts and labels that are made up here."""

import os
import random

import pytest
from pyspark.sql import functions as F

from transitlens.llm.rule_ensemble import STATISTICS, document_scores, paths, quality_scores, statistics

SCHEMA = "doc_id long, text string, label string, words string, score string"  # clashing names
WORDS = "the river stone lamp quiet walk green house Paris seven door open under over".split()


def plain(rng):
    return ". ".join(" ".join(rng.choices(WORDS, k=12)) for _ in range(rng.randrange(3, 20))) + "."


def spoilt(rng):
    return " ".join(w + "###" for w in plain(rng).split()) if rng.random() < 0.5 else "Door " * rng.randrange(50, 300)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    texts = [(plain if i % 3 else spoilt)(rng) for i in range(300)] + [None, "", " \n ", "a" * 50_000, plain(rng) * 300]
    return spark.createDataFrame([(i, t, "l", "w", "s") for i, t in enumerate(texts)] + [(None, "x", "", "", "")], SCHEMA).repartition(4).cache()


def test_texts_without_labels_are_told_apart(spark, docs):
    labels = spark.createDataFrame([(i, 1 if i % 3 else 0) for i in range(150)] + [(5, None), (None, 1), (5, 1)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_scores(docs, labels).collect()}
    assert len(got) == 306 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    assert sum(got[i].predicted != (i % 3 > 0) for i in range(150, 300)) <= 2
    assert got[300].score == got[301].score == got[302].score


def test_labels_of_one_kind_or_none(spark, docs):
    for labels, least, most in (([(1, 1), (2, 1)], 0.5, 1), ([(1, 0)], 0, 0.5), ([], 0.5, 0.5)):
        scores = {r.score for r in quality_scores(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()}
        assert len(scores) == 1 and least <= scores.pop() <= most
    assert quality_scores(docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id long, quality int")).collect() == []


def test_statistics(spark):
    df = spark.createDataFrame([(1, "Ab cd! cd\n \ncd"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in statistics(df).collect()}
    one = got[1]
    assert (one.words, one.longest_word, one.capitals, one.exclamations, one.letters_per_word, one.distinct_lines, one.words_per_line) == (4, 3, 0.25, 0.25, 2.25, 1, 2)
    assert all(got[2][name] == 0 for name in STATISTICS)


def test_paths_of_a_tree():
    text = "Tree\n    If (feature 0 <= 2.0)\n     If (feature 0 <= 1.5)\n      Predict: 0.0\n     Else (feature 0 > 1.5)\n      Predict: 1.0\n    Else (feature 0 > 2.0)\n     Predict: 1.0\n"
    low, high = ("symbols", False), ("symbols", True)
    assert paths(text) == [{(*low, 2.0)}, {(*low, 1.5)}, {(*low, 2.0), (*high, 1.5)}, {(*high, 2.0)}]


def test_held_out_accuracy(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    right = document_scores(spark, folder).where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.97
