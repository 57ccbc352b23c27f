"""Near-duplicate documents: MinHash bands find candidates, a sequential Bayesian test prunes them, full sets confirm.

Documents with the same words are first read as one.  Documents whose MinHash
signatures agree in a whole band share a bucket.  Within buckets signatures
are compared batch by batch; a pair is dropped as soon as the posterior chance
that it is similar enough falls below the accepted miss probability.  What is
left is confirmed on the full shingle sets.

Only groups matter, so pairs inside a known group are never looked at again.
At first documents propose a few links each, which joins most copies.  Then the
buckets that still hold documents of different groups are settled where they
are compared.  By signatures alone, tasks first find the documents that may
still be linked there.  Only these bring their texts: tasks join groups as they
confirm links, and return only these links, never the pairs that they refute.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from transitlens.llm.tables import documents, saved, texts

#: Words in a shingle, and the Jaccard similarity in percent from which documents are linked.
WORDS, PERCENT = 5, 75
#: Signature values per band and bands. A pair at the threshold shares no band with a probability of about 2 in 100,000.
BAND, BANDS = 5, 40
#: Accepted chance that a pruned pair is similar enough, and the signature values compared before each decision.
MISS, BATCHES = 1e-5, (40, 80, 160, 320)
SIZE = BATCHES[-1]
#: Documents of a bucket, and shingles in them, that are compared together; larger buckets are compared block by block.
BLOCK, ROOM = 2_000, 4_000_000
#: Links that a document proposes at first: in one bucket, and in all, most similar first.
PROPOSALS, ALL_PROPOSALS = 2, 4
#: Hash values of ids that are told apart when texts or signatures are picked for a comparison; a bit each, so 2 MB.
SPOTS = 2**24

_SIGNED = "doc_id long, n_shingles long, words binary, signature binary"
#: A document's place in a bucket: the pair of blocks (p, q) in which it is compared, and its side there.
_PLACE = ("bucket", "p", "q", "side", "band", "doc_id", "component")


def shingles(text: str) -> np.ndarray:
    """The sorted distinct hashes of a text's five-word shingles; of all its words if there are fewer."""
    words = text.encode().lower().split()
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(len(h) - WORDS + 1, 1) if len(h) else 0
    out = np.zeros(n, np.uint64)
    for i in range(min(WORDS, len(h))):
        out = out * np.uint64(0x9E3779B97F4A7C15) + h[i : i + n]
        out ^= out >> np.uint64(31)
    out = out * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(min(len(h), WORDS))
    return np.unique(out ^ (out >> np.uint64(32)))


@lru_cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and summands; each pair permutes the 32-bit numbers."""
    random = np.random.default_rng(7)
    return random.integers(0, 2**32, (SIZE, 1), np.uint32) | np.uint32(1), random.integers(0, 2**32, (SIZE, 1), np.uint32)


def signature(own: np.ndarray) -> np.ndarray:
    """The MinHash signature of a set of shingles: of each permutation's least value the last 16 bits."""
    by, plus = _permutations()
    own, least = (own >> np.uint64(32)).astype(np.uint32), np.full(SIZE, 2**32 - 1, np.uint32)
    for at in range(0, len(own), 2048):
        least = np.minimum(least, (own[None, at : at + 2048] * by + plus).min(axis=1))
    return least.astype(np.uint16)


def _words(text: str) -> bytes | None:
    """A digest of the text's words, the same for all texts with these words; None without words."""
    words = b" ".join(text.encode().lower().split())
    return hashlib.blake2b(words, digest_size=16).digest() if words else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = pa.array(map(_words, batch.column("text").to_pylist()), pa.binary())
        yield pa.record_batch([batch.column("doc_id"), batch.column("named"), words], ["doc_id", "named", "words"])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, words, signed = [], [], []
        for text in batch.column("text").to_pylist():
            own = shingles(text)
            sizes.append(len(own))
            words.append(_words(text))
            signed.append(signature(own).tobytes() if len(own) else None)
        columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(words, pa.binary()), pa.array(signed, pa.binary())]
        yield pa.record_batch(columns, ["doc_id", "n_shingles", "words", "signature"])


@lru_cache
def least_matches(percent: int = PERCENT, miss: float = MISS) -> tuple[int, ...]:
    """After each batch, the fewest equal values at which a pair may still be similar enough.

    With every similarity equally likely beforehand, m equal values of n leave
    a Beta(m + 1, n - m + 1) distribution.
    """
    x = (np.arange(20_000) + 0.5) / 20_000
    fewest = []
    for n in BATCHES:
        for m in range(n + 1):
            density = m * np.log(x) + (n - m) * np.log1p(-x)
            density = np.exp(density - density.max())
            if density[x >= percent / 100].sum() >= miss * density.sum():
                break
        fewest.append(m)
    return tuple(fewest)


def similar(one: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of ``others`` survive the sequential test against ``one``, and how many values they share."""
    rows, equal, start = np.arange(len(others)), np.zeros(len(others), np.int64), 0
    for end, fewest in zip(BATCHES, least_matches()):
        equal = equal + (others[rows, start:end] == one[start:end]).sum(axis=1)
        stay = equal >= fewest
        rows, equal, start = rows[stay], equal[stay], end
        if not len(rows):
            break
    return rows, equal


def proposed(ids: np.ndarray, signed: np.ndarray) -> list[tuple[int, int, int]]:
    """Pairs that survive the test, with their equal values: a document that is surely similar to an earlier one, or maybe to two, isn't compared again."""
    order = np.argsort(ids, kind="stable")
    ids, signed, pairs = ids[order], signed[order], []
    links = np.zeros(len(ids), np.int64)
    for i in range(len(ids) - 1):
        later = np.flatnonzero(links[i + 1 :] < PROPOSALS) + i + 1
        rows, equal = similar(signed[i], signed[later])
        links[later[rows]] += np.where(equal >= 0.85 * SIZE, PROPOSALS, 1)
        pairs += zip(ids[later[rows]].tolist(), repeat(int(ids[i])), equal.tolist())
    return pairs


def _shares_first(one: np.ndarray, others: np.ndarray, band: int) -> np.ndarray:
    """Whether ``band`` is the first band in which each of ``others`` agrees with ``one``."""
    return (others[:, : BAND * BANDS] == one[: BAND * BANDS]).reshape(len(others), BANDS, BAND).all(axis=2).argmax(axis=1) == band


def _turns(ids: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, int]:
    """The order in which documents are compared with later ones, and how many get a turn; the largest group needs none, as all others are compared with it."""
    _, number, sizes = np.unique(groups, return_inverse=True, return_counts=True)
    return np.lexsort((ids, number, sizes[number])), len(ids) - sizes.max()


def _rivals(i: int, later: np.ndarray, groups: np.ndarray, side: np.ndarray, signed: np.ndarray, band: int) -> np.ndarray:
    """Those of the rows ``later`` that may be linked with row ``i`` and are in another group.

    Only pairs across the two sides count if both are there.  A pair that
    shares several bands is only compared in the first.
    """
    later = later[(groups[later] != groups[i]) & ((side[later] != side[i]) | (side.min() == side.max()))]
    later = later[similar(signed[i], signed[later])[0]]
    return later[_shares_first(signed[i], signed[later], band)]


def undecided(ids: np.ndarray, groups: np.ndarray, side: np.ndarray, signed: np.ndarray, band: int) -> np.ndarray:
    """The rows of a bucket that may be linked with one of another group, by their signatures."""
    order, turns = _turns(ids, groups)
    found = np.zeros(len(ids), bool)
    for at, i in enumerate(order[:turns]):
        later = _rivals(i, order[at + 1 :], groups, side, signed, band)
        found[later] = True
        found[i] |= len(later) > 0
    return np.flatnonzero(found)


def joined(ids: np.ndarray, groups: np.ndarray, side: np.ndarray, signed: np.ndarray, texts: list[str], band: int) -> list[tuple[int, int]]:
    """Links that join all documents of a bucket that links can join, given the groups that they are in already."""
    links, own, groups = [], {}, groups.copy()
    order, turns = _turns(ids, groups)
    shingles_of = lambda row: own[row] if row in own else own.setdefault(row, shingles(texts[row]))
    for at, i in enumerate(order[:turns]):
        later = _rivals(i, order[at + 1 :], groups, side, signed, band)
        if not len(later):
            continue
        mine, theirs = shingles_of(i), [shingles_of(row) for row in later]
        lengths, every = np.array([len(x) for x in theirs]), np.concatenate(theirs)
        place = np.minimum(np.searchsorted(mine, every), len(mine) - 1)
        common = np.add.reduceat((mine[place] == every).astype(np.int64), np.cumsum(lengths) - lengths)
        for row in later[100 * common >= PERCENT * (len(mine) + lengths - common)]:
            if groups[row] != groups[i]:
                links.append((int(ids[row]), int(ids[i])))
                groups[groups == groups[row]] = groups[i]
    return links


def _by_bucket(work: Callable[[dict[str, list]], list[tuple]], columns: tuple[str, ...], names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Over rows sorted by bucket and blocks: what ``work`` returns for the ``columns`` of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("bucket", "p", "q", *columns))))
        for _, members in groupby(rows, itemgetter(0, 1, 2)):
            found = work(dict(zip(columns, list(zip(*members))[3:])))
            yield pa.record_batch([pa.array([f[i] for f in found], pa.int64()) for i in range(len(names))], names)

    return run


def _signatures(bucket: dict[str, list]) -> np.ndarray:
    return np.frombuffer(b"".join(bucket["signature"]), np.uint16).reshape(-1, SIZE)


def _propose(bucket: dict[str, list]) -> list[tuple]:
    return proposed(np.array(bucket["doc_id"], np.int64), _signatures(bucket))


def _members(bucket: dict[str, list]) -> Iterator[np.ndarray]:
    return (np.array(bucket[c], np.int64) for c in ("doc_id", "component", "side"))


def _open(bucket: dict[str, list]) -> list[tuple]:
    rows = undecided(*_members(bucket), _signatures(bucket), bucket["band"][0])
    return list({tuple(bucket[c][row] for c in _PLACE) for row in rows})


def _join(bucket: dict[str, list]) -> list[tuple]:
    return joined(*_members(bucket), _signatures(bucket), bucket["text"], bucket["band"][0])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs with both texts: those whose full sets are similar enough."""
    own = lru_cache(maxsize=64)(shingles)
    for batch in batches:
        keep = []
        for one, other in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()):
            a, b = own(one), shingles(other)
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * both >= PERCENT * (len(a) + len(b) - both))
        yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked one, as (doc_id, component).

    Every step points all neighbours of a vertex at the smallest of them, first
    the larger ones, then the others, until each group is a star.
    """
    before, edges = None, links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = saved(edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("component"))
        before = now


def _with_ids(docs: DataFrame) -> DataFrame:
    """doc_id, text and whether the row is ``named``; rows without an id get one each, counted down from the largest long."""
    rows = texts(docs)
    unnamed = rows.where("doc_id is null").select((F.lit(2**63 - 1) - F.monotonically_increasing_id()).alias("doc_id"), "text", F.lit(False).alias("named"))
    return rows.where("doc_id is not null").withColumn("named", F.lit(True)).union(saved(unnamed, "texts-without-id"))


def picked(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """All ``texts`` (or signatures) whose doc_id is among ``ids``, and a few others that share a hash value with one.

    Joining texts moves each of them across the cluster; after this, only those that the join can use.
    """
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(SPOTS))
    place, bit = F.shiftright(spot, 6).alias("place"), F.pmod(spot, F.lit(64)).cast("int")
    marks = ids.select(place, F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("mark")).groupBy("place").agg(F.bit_or("mark").alias("marks"))
    return texts.select("*", place).join(F.broadcast(marks), "place").where(F.getbit("marks", bit) == 1).drop("place", "marks")


def near_duplicates(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """The group of near-duplicates of each row of ``docs``: doc_id, n_shingles, component_id, kept.

    Texts are linked if at least 75 % of their five-word shingles (of both
    together) are common, ignoring the case of A-Z; a group is all that links
    reach.  ``component_id`` is its smallest doc_id, the one ``kept``.  A text
    without words has no shingles and stands alone, as does a null text.
    Repeated rows belong together and count as one document.  An empty table
    gives an empty result.  Each row with a
    null doc_id is a document of its own and comes after all others; a group of
    only such rows has a generated number as its ``component_id``.
    """
    all_texts = _with_ids(docs)
    rows = saved(all_texts.mapInArrow(_read, "doc_id long, named boolean, words binary"), "texts-read")
    signed = all_texts.mapInArrow(_sign, _SIGNED).where("words is not null")
    distinct = saved(signed.groupBy("words").agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first")).select("words", "first.*"), "distinct-texts")
    band = lambda i: F.xxhash64(F.lit(i), F.substring("signature", 2 * BAND * i + 1, 2 * BAND))
    bands = distinct.select("doc_id", "n_shingles", F.posexplode(F.array(*(band(i) for i in range(BANDS)))).alias("band", "bucket"))
    # Bands take the most room of all, so they are moved once: what a bucket holds is told to each of its documents.
    whole = Window.partitionBy("bucket")
    shared = bands.select(
        "bucket", "band", "doc_id", F.count("*").over(whole).alias("n"), F.sum("n_shingles").over(whole).alias("room"),
        F.bit_xor(F.xxhash64("doc_id")).over(whole).alias("who"), F.min("doc_id").over(whole).alias("least"),
    )
    shared = saved(shared.where("n > 1"), "buckets-shared")
    # Of buckets with the same documents, the first band's is compared.
    blocks = F.ceil(F.greatest(F.col("n") / block, F.col("room") / ROOM)).alias("blocks")
    buckets = shared.where("doc_id = least").groupBy("n", "who", "least").agg(F.min(F.struct("band", "bucket", blocks)).alias("b")).select("b.bucket", "b.blocks")
    members = saved(shared.select("bucket", "band", "doc_id").join(buckets, "bucket").withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks")), "buckets")
    signatures_of = lambda ids: picked(distinct.select("doc_id", "signature"), ids)
    texts_of = lambda ids: picked(all_texts.select("doc_id", "text"), ids).dropDuplicates(["doc_id"])
    sort = lambda df: df.repartition("bucket", "p", "q").sortWithinPartitions("bucket", "p", "q")

    # First each block by itself.
    own_block = members.select("bucket", "doc_id", F.col("own").alias("p"), F.col("own").alias("q")).join(signatures_of(members), "doc_id")
    pairs = sort(own_block).mapInArrow(_by_bucket(_propose, ("doc_id", "signature"), ["a", "b", "equal"]), "a long, b long, equal long").distinct()
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("equal"), "b"))
    pairs = saved(pairs.withColumn("rank", rank).where(F.col("rank") <= ALL_PROPOSALS).select("a", "b"), "pairs-proposed")
    text = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    text_of = lambda name: text.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    links = saved(pairs.join(text_of("b"), "b").join(text_of("a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(_confirm, "a long, b long"), "links-proposed")
    groups = components(links)

    # Then each pair of blocks, where groups are still apart.
    placed = members.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    apart = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("bucket")
    placed = placed.join(apart, "bucket", "left_semi").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "bucket", "band", "doc_id", "component", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), (F.col("own") > F.col("other")).cast("int").alias("side")
    )
    placed = saved(placed, "buckets-apart")
    still = sort(placed.join(signatures_of(placed), "doc_id")).mapInArrow(_by_bucket(_open, (*_PLACE, "signature"), list(_PLACE)), ", ".join(f"{c} long" for c in _PLACE))
    still = saved(still, "buckets-open")
    columns = ("doc_id", "component", "side", "signature", "text", "band")
    last = sort(still.join(signatures_of(still), "doc_id").join(texts_of(still), "doc_id")).mapInArrow(_by_bucket(_join, columns, ["a", "b"]), "a long, b long")
    groups = components(saved(last, "links-joined").union(groups.select(F.col("doc_id").alias("a"), F.col("component").alias("b"))))
    named = distinct.select("words", "n_shingles", F.col("doc_id").alias("first")).join(groups.withColumnRenamed("doc_id", "first"), "first", "left").select("words", "n_shingles", F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "doc_id")
    return rows.join(named, "words", "left").select(
        F.when(F.col("named"), F.col("doc_id")).alias("doc_id"), F.coalesce("n_shingles", F.lit(0).cast("long")).alias("n_shingles"), component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates among all documents."""
    return near_duplicates(documents(spark, tables_dir))
