"""Exact de-duplication through an extendible-hash index kept as files in the shared folder.

1. Each task reads its documents once and chains equal texts together, so a
   text that fills a third of the corpus leaves a task as one entry.  Entries
   and the rows that belong to them are written as the index files.
2. The directory starts with one bucket.  While a bucket holds more text than
   its capacity it is split by the next bit of the key; the directory doubles
   when the bucket already used all of its bits.
3. Owner tasks take whole buckets, walk them in key order, and compare the
   bytes of all entries under one key, so colliding keys stay apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from transitlens.llm.tables import documents, saved, texts

#: Bytes that a task holds before it writes its chains out, and what an entry takes besides its text. Less only means more entries.
HELD_BYTES, ENTRY_BYTES = 24_000_000, 400
#: Text bytes that a bucket may hold before it is split.
BUCKET_BYTES = 4_000_000
#: Most bits a directory may use: a million slots, which hold some 4 TB of different texts. Larger buckets at this depth are still read key by key.
MAX_DEPTH = 20
#: Stands for a missing doc_id, below every other.
NO_ID = -(2**63)

_INDEX = "row long, doc_id long, text_sha256 string, entry long, key long, text string, keep_row long, keep_id long, n long"
_OWNED = "entry long, keep_row long, keep_id long, n long"


def _arrow(columns: dict[str, tuple[list, pa.DataType]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(v, t) for v, t in columns.values()], names=list(columns))


def _merge(chain: list, text: str, keep: tuple[int, int], n: int, entry: int) -> list:
    """Put an entry on its key's chain: onto the link with the same text, or as a new link."""
    for link in chain:
        if link[0] == text:
            link[1] = max(link[1], keep)
            link[2] += n
            return link
    chain.append([text, keep, n, [entry]])
    return chain[-1]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with their entry (text null), and each entry with its text, best row and number of rows."""
    row = TaskContext.get().partitionId() << 40
    chains: dict[int, list] = {}
    held = 0
    longs = pa.int64()

    def entries():
        links = [(key, link) for key, chain in chains.items() for link in chain]
        for at in range(0, len(links), 2000):
            part = links[at : at + 2000]
            none = [None] * len(part)
            yield _arrow({
                "row": (none, longs), "doc_id": (none, longs), "text_sha256": (none, pa.string()), "entry": ([x[3][0] for _, x in part], longs),
                "key": ([k for k, _ in part], longs), "text": ([x[0] for _, x in part], pa.string()),
                "keep_row": ([x[1][1] for _, x in part], longs), "keep_id": ([x[1][0] for _, x in part], longs), "n": ([x[2] for _, x in part], longs),
            })

    for batch in batches:
        rows, shas, of = [], [], []
        ids = batch.column("doc_id").to_pylist()
        for doc_id, text in zip(ids, batch.column("text").to_pylist()):
            sha = hashlib.sha256(text.encode())
            key = int.from_bytes(sha.digest()[:8], "big", signed=True)
            chain = chains.setdefault(key, [])
            links = len(chain)
            link = _merge(chain, text, (NO_ID if doc_id is None else doc_id, row), 1, row)
            if len(chain) > links:
                held += len(text) + ENTRY_BYTES
            rows.append(row)
            shas.append(sha.hexdigest())
            of.append(link[3][0])
            row += 1
        none = [None] * len(rows)
        yield _arrow({
            "row": (rows, longs), "doc_id": (ids, longs), "text_sha256": (shas, pa.string()), "entry": (of, longs), "key": (none, longs),
            "text": (none, pa.string()), "keep_row": (none, longs), "keep_id": (none, longs), "n": (none, longs),
        })
        if held > HELD_BYTES:
            yield from entries()
            chains, held = {}, 0
    yield from entries()


def directory(load: dict[int, int], depth: int, capacity: int) -> tuple[int, list[int]]:
    """The extendible-hash directory for keys whose first ``depth`` bits are spread as ``load`` (prefix -> bytes).

    Returns the directory's own depth and its slots: the bucket number of each prefix of that many bits.
    """
    used, slots = 0, [(0, 0)]  # a slot names its bucket by (prefix, bits)
    waiting = [(0, 0, load)]
    while waiting:
        prefix, bits, own = waiting.pop()
        if sum(own.values()) <= capacity or bits == depth:
            continue
        if bits == used:
            slots, used = [bucket for bucket in slots for _ in range(2)], used + 1
        for bit in (0, 1):
            half = (prefix << 1) | bit
            shift = used - bits - 1
            for slot in range(half << shift, (half + 1) << shift):
                slots[slot] = (half, bits + 1)
            waiting.append((half, bits + 1, {k: v for k, v in own.items() if (k >> (depth - bits - 1)) & 1 == bit}))
    numbers = {bucket: i for i, bucket in enumerate(dict.fromkeys(slots))}
    return used, [numbers[bucket] for bucket in slots]


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries sorted by key: compare the bytes under each key, and tell every entry its group's row to keep."""
    key, chain, done = None, [], []

    def close():
        done.extend((entry, keep[1], keep[0], n) for _, keep, n, entries in chain for entry in entries)

    def out():
        names = ("entry", "keep_row", "keep_id", "n")
        return _arrow({name: ([x[i] for x in done], pa.int64()) for i, name in enumerate(names)})

    for batch in batches:
        for now, text, entry, keep_id, keep_row, n in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "entry", "keep_id", "keep_row", "n"))):
            if now != key:
                close()
                key, chain = now, []
            link = _merge(chain, text, (keep_id, keep_row), n, entry)
            if link[3][-1] != entry:
                link[3].append(entry)
        if done:
            yield out()
            done.clear()
    close()
    if done:
        yield out()


def exact_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """For each row of ``docs`` the row that stays of all rows with the same text.

    Texts are equal when identical; a null text counts as empty.  The row with
    the largest ``doc_id`` stays (null ids come last; of several rows with
    that id, exactly one is ``kept``).  Returns one row per row of ``docs``:
    doc_id, keep_id, group_size, kept, text_sha256.  An empty table gives an
    empty result; other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    index = saved(texts(docs).mapInArrow(_index, _INDEX), "text-index")
    entries = index.where("text is not null").select("key", "text", "entry", "keep_id", "keep_row", "n")
    prefix = F.shiftrightunsigned("key", 64 - MAX_DEPTH)
    load = entries.groupBy(prefix.alias("prefix")).agg(F.sum(F.octet_length("text") + 64).alias("bytes")).toArrow()  # 2 to the power of MAX_DEPTH rows at most
    load = dict(zip(load["prefix"].to_pylist(), load["bytes"].to_pylist()))
    used, slots = directory(load, MAX_DEPTH, bucket_bytes)
    table = spark.createDataFrame(list(enumerate(slots)), "slot long, bucket int")
    slot = F.shiftrightunsigned("key", 64 - used) if used else F.lit(0).cast("long")
    owned = (
        entries.withColumn("slot", slot).join(F.broadcast(table), "slot").drop("slot")
        .repartition("bucket").sortWithinPartitions("key").drop("bucket")
        .mapInArrow(_own, _OWNED)
    )
    rows = index.where("row is not null").select("row", "doc_id", "text_sha256", "entry")
    return rows.join(owned, "entry").select(
        "doc_id",
        F.when(F.col("keep_id") != NO_ID, F.col("keep_id")).alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("row") == F.col("keep_row")).alias("kept"),
        "text_sha256",
    )


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(documents(spark, tables_dir))
