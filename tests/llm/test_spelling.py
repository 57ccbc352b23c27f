"""Spelling variants against a comparison of all pairs. All texts are made up for these tests."""

import collections
import random
import re

import pytest

from transitlens.llm.spelling import near_words, spelling_variants

SCHEMA = "doc_id long, text string, word string, n string, form string"  # clashing names


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected(texts):
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = collections.Counter(w.translate(upper) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in words if one_apart(w, x)] for w in words}
    form = {w: min((x for x in own if words[x] >= 2 * words[w] and words[x] == max(words[y] for y in own)), default=None) for w, own in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    stems = ["".join(rng.choices("abé", k=rng.randrange(4, 9))) for _ in range(150)] + ["Überzug", "überzug", "x" * 3_000, "x" * 2_999]
    texts = [" ".join(rng.choices(stems, weights=[1 / (i + 1) for i in range(len(stems))], k=300)) for _ in range(12)]
    return [None, "", " \n", "word", *texts, texts[0], "x" * 3_000 + "-" + "x" * 3_000, " ".join(["x" * 3_000, "x" * 2_999] * 4)]


def test_all_near_words_are_found(spark, texts):
    docs = spark.createDataFrame([(i, t, "w", "n", "f") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    got = [tuple(r) for r in spelling_variants(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(texts)


def test_large_buckets_are_compared_in_blocks(spark):
    words = [f"{a}{b}{c}middle{d}" for a in "abcd" for b in "abcd" for c in "ab" for d in "abcd"]
    table = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n long")
    got = {r.word: (r.n_near, r.form) for r in near_words(table, block=10).collect()}
    n = {w: i for i, w in enumerate(words)}
    assert got == {w: (len(own := [x for x in words if one_apart(w, x)]), max(own, key=n.get)) for w in words}


def test_no_texts_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
