"""Grouping spelling variants: which words of a corpus are one edit apart, and which of them is the usual form.

An index of the vocabulary holds, for each position and letter, the set of
words with that letter there, one bit a word.  Reading a query's letters one
by one, a few bitwise steps keep track of all words that agree so far and of
all that are one replaced, missing or extra letter away, by looking at the same
position, the one before and the one after.

Words that are one edit apart share their first or their last half, so words
only meet in buckets of equal halves and the work doesn't grow with the square
of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from transitlens.llm.tables import saved

#: Fewest letters and occurrences of a word, and how many times as common its usual form is.
LETTERS, OCCURRENCES, TIMES = 5, 3, 2
#: Words of a bucket that are compared together; larger buckets are dealt into blocks of about this size.
BLOCK = 16_384
#: Words of small buckets that share an index, letters in it, and 64-bit words in the states of queries answered at once.
TOGETHER, ROOM, STATES = 2_048, 1 << 22, 1 << 18

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_GROUP = ("half", "tail", "part", "block", "asked_by")


def word_counts(docs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES) -> DataFrame:
    """How often each word occurs in all texts of ``docs``: word, n. Only A-Z are lower-cased."""
    raw = docs.select(F.explode(F.split("text", r"[^A-Za-zÀ-ÿ]+")).alias("raw")).where(F.length("raw") >= letters)
    raw = raw.groupBy("raw").agg(F.count("*").alias("n"))
    words = raw.groupBy(F.translate("raw", _UPPER, _UPPER.lower()).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= occurrences)


def sets_by(values: np.ndarray, kinds: int) -> np.ndarray:
    """For each kind, the set of positions in ``values`` that hold it, as 64-bit words; the first position is the lowest bit."""
    flags = np.zeros((kinds, -(-len(values) // 64) * 64), bool)
    flags[values, np.arange(len(values))] = True
    return np.packbits(flags, axis=1, bitorder="little").view(np.uint64)


def one_edit_away(index: np.ndarray, lengths: np.ndarray, letters: np.ndarray, among: np.ndarray, half: int, tail: np.ndarray) -> np.ndarray:
    """For each query the set of indexed words that are one edit away.

    ``index[i + 1]`` holds the sets of words by their letter at position i,
    ``lengths`` those by length.  The queries, rows of ``letters``, have equal
    lengths.  Only words of ``among`` count, and for a query with ``tail`` only
    those whose first ``half`` letters differ from its own.
    """
    size = letters.shape[1]
    same = head = among
    replaced = longer = shorter = np.zeros_like(among)
    for i in range(size):
        before, here, after = (index[i + shift][letters[:, i]] for shift in range(3))
        if i == half:
            head = same
        longer = (longer | same) & after
        shorter = (shorter & before) | same
        replaced = (replaced & here) | (same & ~here)
        same = same & here
    near = ((longer | same) & lengths[size + 1]) | (shorter & lengths[size - 1])
    if size < 2 * half + 2:  # longer words of equal length meet in the buckets of longer halves
        near |= replaced & lengths[size]
    return np.where(tail[:, None], near & ~head, near)


def _look_up(rows: list[tuple]) -> pa.RecordBatch:
    """For each word of ``rows`` (bucket, indexed, asks, half, tail, word, n) with near words in its bucket: how many, and the commonest."""
    buckets, indexed, asks, half, tail, words, n = (np.array(c) for c in zip(*rows))
    width = words.dtype.itemsize // 4
    kinds, letters = np.unique(words.view(np.uint32), return_inverse=True)
    letters, size = letters.reshape(len(words), width), np.char.str_len(words)
    # The commonest word comes first, so the usual form is the lowest bit of a set.
    inside = np.flatnonzero(indexed)
    inside = inside[np.lexsort((words[inside], -n[inside]))]
    nothing = np.zeros((len(kinds), -(-len(inside) // 64)), np.uint64)
    index = np.stack([nothing, *(sets_by(letters[inside, i], len(kinds)) for i in range(width)), nothing])
    lengths, members = sets_by(size[inside], width + 2), sets_by(buckets[inside], int(buckets.max()) + 1)
    asking, at_once = np.flatnonzero(asks), max(STATES // nothing.shape[1], 1)
    count, form = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    for length, k in set(zip(size[asking].tolist(), half[asking].tolist())):
        own = asking[(size[asking] == length) & (half[asking] == k)]
        for q in (own[start : start + at_once] for start in range(0, len(own), at_once)):
            near = one_edit_away(index, lengths, letters[q, :length], members[buckets[q]], k, tail[q])
            count[q] = np.bitwise_count(near).sum(axis=1)
            first = (near != 0).argmax(axis=1)
            word = near[np.arange(len(q)), first]
            bit = 64 * first + np.bitwise_count(~word & (word - np.uint64(1)))
            form[q] = inside[np.where(word > 0, bit, 0)]
    out = np.flatnonzero(count)
    return pa.record_batch([pa.array(c) for c in (words[out], n[out], count[out], words[form[out]], n[form[out]])], ["word", "n", "n_near", "form", "form_n"])


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over rows sorted by bucket and blocks: near words within each. Small buckets share an index."""
    pool: list[tuple] = []
    longest = 0
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in (*_GROUP, "own", "word", "n"))))
    for bucket, ((half, tail, _, block, asked_by), group) in enumerate(groupby(rows, itemgetter(slice(len(_GROUP))))):
        members = [(bucket, own == block, own == asked_by, half, tail, word, n) for *_, own, word, n in group]
        if len(members) < 2 or not any(m[1] for m in members) or not any(m[2] for m in members):
            continue
        width = 2 * half + 2
        if pool and (len(pool) + len(members) > TOGETHER or (len(pool) + len(members)) * max(longest, width) > ROOM):
            yield _look_up([(m[0] - pool[0][0], *m[1:]) for m in pool])
            pool, longest = [], 0
        pool += members
        longest = max(longest, width)
    if pool:
        yield _look_up([(m[0] - pool[0][0], *m[1:]) for m in pool])


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """The words of ``words`` (word, n) that are one inserted, deleted or replaced letter from others: word, n, n_near, form, form_n.

    ``form`` is the commonest of a word's near words, the first in code-point
    order if several are.
    """
    size = F.length("word")
    halves = words.select("word", "n", F.explode(F.array_distinct(F.array(F.shiftright(size, 1), F.shiftright(size - 1, 1)))).alias("half"))
    keyed = halves.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("tail")).withColumn(
        "part", F.when(F.col("tail"), F.expr("right(word, half)")).otherwise(F.expr("left(word, half)"))
    )
    bucket = ["half", "tail", "part"]
    large = keyed.groupBy(*bucket).agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1")
    dealt = keyed.join(large, bucket, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("word"), "blocks"))
    # A word is in the index of its own block for all that ask, and asks in all blocks.
    pairs = F.expr("""concat(
        transform(sequence(0L, blocks - 1), b -> named_struct('block', own, 'asked_by', b)),
        transform(filter(sequence(0L, blocks - 1), b -> b != own), b -> named_struct('block', b, 'asked_by', own)))""")
    dealt = dealt.select(*bucket, "own", "word", "n", F.inline(pairs))
    found = dealt.repartition(*_GROUP).sortWithinPartitions(*_GROUP).mapInArrow(_near, "word string, n long, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """From each word of ``forms`` (word, form) along the forms to the last: word, root. Each step follows them twice as far."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")


def spelling_variants(docs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES, times: int = TIMES, block: int = BLOCK) -> DataFrame:
    """Each word of the texts of ``docs`` with its usual spelling: word, form, root, n, n_near, form_n.

    Words are runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF; A-Z are
    lower-cased) with at least ``letters`` letters and ``occurrences`` in all
    texts.  ``n_near`` counts the words one edit away.  The commonest of them is
    the ``form`` if it is at least ``times`` as common, else null, as is
    ``form_n``, its count.  ``root`` is the last form when following forms from
    the word on, and the word itself if it has none.

    Null and empty texts have no words, an empty table gives an empty result,
    and repeated rows count each time.  Only the column ``text`` is read.
    """
    if times < 2:
        raise ValueError("a usual form must be at least twice as common, or forms could lead in circles")
    words = saved(word_counts(docs, letters, occurrences), "spelling-words")
    near = near_words(words, block).withColumn("usual", F.col("form_n") >= times * F.col("n"))
    near = saved(near.select("word", "n_near", F.when(F.col("usual"), F.col("form")).alias("form"), F.when(F.col("usual"), F.col("form_n")).alias("form_n")), "spelling-near")
    return words.join(near, "word", "left").join(_roots(near.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
