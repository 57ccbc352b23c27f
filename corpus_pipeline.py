"""Cleans a document table and packs it for training.

``STAGES`` names the steps in order.  Each takes the documents that the step
before it kept, reads nothing else, and returns documents again; the last
returns the packed pieces.  ``run`` writes every step's result and reads it
back, so a step that fails can start from the last one written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from transitlens.llm.exact_dedup import exact_duplicates
from transitlens.llm.near_dedup import near_duplicates
from transitlens.llm.packing import packed_sequences
from transitlens.llm.quality import good_rows
from transitlens.llm.secret_scan import redacted, with_secrets
from transitlens.llm.tables import documents, saved, saved_alone


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with a key of its own in ``row``; written, so that the keys stay the same.

    Ids can be missing or shared by different texts, so decisions are made and applied by this key.
    """
    return saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "corpus-rows")


def _by_row(keyed: DataFrame) -> DataFrame:
    """The texts, with the rows' keys as their ids."""
    return keyed.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text"))


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose rows aren't in ``dropped``; joined the same way at every size, as these grow with the documents."""
    dropped = dropped.select(F.col("row").alias("dropped_row"))
    return keyed.join(dropped.hint("merge"), keyed["row"] == dropped["dropped_row"], "left_anti").select("doc.*")


def _one_of_each(keyed: DataFrame, groups: DataFrame, largest: bool) -> DataFrame:
    """One document of each group (row, group): that with the largest or smallest id, one without an id only if there is no other."""
    members = groups.join(keyed.select("row", F.col("doc.doc_id").alias("id")), "row")
    first = F.max(F.struct("id", "row")) if largest else F.min(F.struct(F.col("id").isNull(), "id", "row"))
    stays = members.groupBy("group").agg(first["row"].alias("stays"))
    return _without(keyed, groups.join(stays, "group").where("row != stays"))


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that the quality rules reject."""
    return good_rows(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    keyed = _keyed(docs)
    copies = lambda: exact_duplicates(_by_row(keyed)).where("group_size > 1").select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group"))
    return _one_of_each(keyed, saved_alone(copies, "corpus-copies"), largest=True)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    keyed = _keyed(docs)
    groups = lambda: near_duplicates(_by_row(keyed)).select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    return _one_of_each(keyed, saved_alone(groups, "corpus-groups"), largest=False)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret; ``n_chars`` follows the text where there is one."""
    found = with_secrets(docs).withColumn("clean", redacted(F.col("doc.text"), F.col("secrets")))
    new = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.size("secrets") > 0, F.length("clean")).otherwise(F.col("doc.n_chars")).cast(docs.schema["n_chars"].dataType)
    return found.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def packed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as pieces of training sequences of 4,096 tokens."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("exact_duplicates", distinct_documents),
    ("near_duplicates", dissimilar_documents),
    ("secrets", without_secrets),
    ("packing", packed_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the documents of ``tables_dir``; the last one's result."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
