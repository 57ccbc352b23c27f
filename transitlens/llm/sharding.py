"""Dealing documents to shards of near-equal size, equal texts together.

Longest-processing-time scheduling: groups of equal texts, largest first, go
to the shard that has least so far, kept in a heap.  The driver never sees the
groups themselves: it schedules their size classes (a bounded number), and for
each class decides how many of its groups each shard takes.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from transitlens.llm.tables import documents, saved, texts

#: Bytes that a document takes besides its text.
OVERHEAD = 16
#: Sizes are exact up to this many significant bits, so there are at most about 2,048 classes per doubling.
SIZE_BITS = 12
#: Groups of one size class that are ranked in one task.
RANKED_TOGETHER = 1_000_000
#: Parts in which the rows of a shard are numbered.
PARTS = 256
#: A text that more than one row in so many has is common. There are fewer common texts than this, so they are sent to all tasks.
COMMON = 10_000


def schedule(classes: list[tuple[int, int]], shards: int) -> list[list[int]]:
    """How many groups of each class every shard takes.

    ``classes`` holds (number of groups, their bytes in total), largest groups
    first.  Equal groups that go round the heap many times are dealt in one
    step up to the level they would reach; the last ones go through the heap.
    """
    loads = [0.0] * shards
    taken = []
    for groups, total in classes:
        each, counts = total / groups, [0] * shards
        if groups > shards:
            order, level = sorted(loads), 0.0
            for used in range(1, shards + 1):
                level = (sum(order[:used]) + total) / used
                if used == shards or level <= order[used]:
                    break
            counts = [max(0, int((level - load) / each)) for load in loads]
            while sum(counts) > groups:  # rounding of the level
                counts[max(range(shards), key=lambda s: loads[s] + counts[s] * each)] -= 1
        heap = [(loads[s] + counts[s] * each, s) for s in range(shards)]
        heapq.heapify(heap)
        for _ in range(groups - sum(counts)):
            load, s = heap[0]
            counts[s] += 1
            heapq.heapreplace(heap, (load + each, s))
        for load, s in heap:
            loads[s] = load
        taken.append(counts)
    return taken


def balanced_shards(docs: DataFrame, shards: int = 40, ranked_together: int = RANKED_TOGETHER) -> DataFrame:
    """Every row of ``docs`` with its shard: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 bytes (null: none) plus 16.  Shards get
    near-equal sums of sizes (``law`` is ``bytes``), equal texts share a shard,
    and ``slot`` numbers a shard's rows from 0 without gaps.  This law says
    nothing on one more shard, so ``grown_shard`` is null.  Repeated rows each
    get a slot; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = saved(
        texts(docs).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", (F.octet_length("text") + OVERHEAD).cast("long").alias("size"),
            F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"), F.unhex(F.sha2("text", 256)).alias("text_key"),
        ),
        "shard-sizes",
    )
    bits = F.greatest(F.length(F.bin("bytes")) - SIZE_BITS, F.lit(0))
    groups = (
        rows.groupBy("text_key").agg(F.sum("size").alias("bytes"), F.count("*").alias("copies"))
        .withColumn("size_class", (F.floor(F.col("bytes") / F.pow(F.lit(2.0), bits)) * F.pow(F.lit(2.0), bits)).cast("long"))
    )
    # A class with very many groups is ranked in several parts, each scheduled for itself.
    classes = groups.groupBy("size_class").agg(F.count("*").alias("groups"))
    parts = classes.select("size_class", F.ceil(F.col("groups") / ranked_together).alias("parts"))
    groups = groups.join(F.broadcast(parts), "size_class").withColumn("part", F.pmod(F.xxhash64("text_key"), F.col("parts")).cast("int"))
    load = groups.groupBy("size_class", "part").agg(F.count("*").alias("groups"), F.sum("bytes").alias("bytes"))
    load = sorted(load.collect(), key=lambda r: (-r.size_class, r.part))
    taken = schedule([(r.groups, r.bytes) for r in load], shards)
    ends = []
    for r, counts in zip(load, taken):
        end, row = 0, []
        for n in counts:
            end += n
            row.append(end)
        ends.append((r.size_class, r.part, row))
    table = spark.createDataFrame(ends, "size_class long, part int, ends array<long>")
    ranked = groups.withColumn("rank", F.row_number().over(Window.partitionBy("size_class", "part").orderBy("text_key")))
    homes = saved(ranked.join(F.broadcast(table), ["size_class", "part"]).select(
        "text_key", "copies", F.size(F.filter("ends", lambda end: end < F.col("rank"))).alias("shard")
    ), "shard-homes")
    common = F.col("copies") > rows.count() / COMMON
    known = rows.join(F.broadcast(homes.where(common).drop("copies")), "text_key", "left")
    others = known.where("shard is null").drop("shard").join(homes.where(~common).drop("copies"), "text_key")
    dealt = saved(known.where("shard is not null").unionByName(others).drop("text_key"), "shard-rows").withColumn("part", F.pmod(F.xxhash64("row"), F.lit(PARTS)).cast("int"))
    before = dealt.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("before")
    )
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "row"))
    return dealt.withColumn("number", number).join(F.broadcast(before), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("before") + F.col("number") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to 40 shards."""
    return balanced_shards(documents(spark, tables_dir), 40)
