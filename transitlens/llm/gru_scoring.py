"""Scoring whole documents with a recurrent language model trained on the corpus.

Word counts come from all training documents.  The most frequent words form
the model's vocabulary; all others share one output, from which each takes the
part that its own count gives it, so every text has a proper probability.
Counts of the ``KNOWN`` most frequent words travel with the tasks, those of
rarer words are joined.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from transitlens.llm import gru
from transitlens.llm.tables import documents, saved, texts
from transitlens.llm.word_table import split_words

#: Fewest words that the model tells apart in a large corpus, and words whose counts are sent to every task.
VOCABULARY, KNOWN = 2_048, 100_000
#: Models that one task averages.
AVERAGED = 8
#: One document in so many, by a checksum of its id, is held out.
FOLDS, HELD_OUT = 5, 1
#: Stands for the end of a text, which counts as a word.
END = b""


def words_of(text: str) -> list[bytes]:
    """The words of a text, A-Z in lower case, and its end."""
    return [*text.encode().lower().split(), END]


def held_out(doc_id: int | None) -> bool:
    return zlib.crc32(str("" if doc_id is None else doc_id).encode()) % FOLDS == HELD_OUT


def _training(batch: pa.RecordBatch) -> pa.Array:
    """The texts of a batch that aren't held out."""
    return batch.column("text").filter(pa.array([not held_out(doc_id) for doc_id in batch.column("doc_id").to_pylist()], pa.bool_()))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(own := _training(batch)):
            counts = pc.value_counts(split_words(pc.ascii_lower(own))[0])
            yield pa.record_batch([counts.field("values").cast(pa.binary()), counts.field("counts")], ["word", "n"])
            yield pa.record_batch([pa.array([END], pa.binary()), pa.array([len(own)], pa.int64())], ["word", "n"])


def numbered(all_texts: pa.Array, known: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each word's place in ``known``, or its length if it isn't there; where each text ends; and the words that aren't there.

    A-Z are read in lower case.  After its words each text has an end, which is the first of ``known``.
    """
    words, counts = split_words(pc.ascii_lower(all_texts))
    words = words.cast(pa.binary())
    found = pc.index_in(words, value_set=known)
    ends = np.cumsum(counts + 1)
    is_word = np.ones(len(words) + len(counts), bool)
    is_word[ends - 1] = False
    numbers = np.zeros(len(is_word), np.int64)
    numbers[is_word] = found.fill_null(len(known)).to_numpy()
    return numbers, ends, words.filter(found.is_null())


def frequent(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """The end of a text and the most frequent words, at most ``most``, with their counts.

    Where words of similar counts don't all fit, none of them is taken.
    """
    level = F.floor(F.log2("n") * 32).cast("int")
    words = counts.where(F.col("word") != F.lit(END))
    lowest, taken = None, 1
    for r in sorted(words.groupBy(level.alias("level")).count().collect(), reverse=True):  # 32 levels per doubling
        taken += r["count"]
        if taken > most:
            break
        lowest = r.level
    ends = counts.where(F.col("word") == F.lit(END)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    if lowest is None:
        return [(END, ends)]
    found = words.where(level >= lowest).toArrow()
    return [(END, ends), *sorted(zip(found["word"].to_pylist(), found["n"].to_pylist()), key=lambda x: (-x[1], x[0]))]


def vocabulary(total: int) -> int:
    """How many words the model tells apart: the square root of the corpus's words, within limits.

    From 10 billion words on it stays at ``KNOWN``; further words then get
    their share of the rare words' output, whatever comes before them.
    """
    return min(KNOWN, max(VOCABULARY, int(total**0.5)))


def _train(model: dict[str, np.ndarray], words: list[bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, trained, held, size = {k: v.copy() for k, v in model.items()}, 0, [], 0
        known = pa.array(words, pa.binary())

        def learn() -> int:
            stream = np.concatenate(held)
            gru.train(own, stream, 0)
            return len(stream)

        for batch in batches:
            numbers, ends, _ = numbered(_training(batch), known)
            for text in np.split(numbers, ends[:-1]) if len(ends) else []:
                held.append(text)
                size += len(text)
                if size > 2_000_000:
                    trained += learn()
                    held, size = [], 0
        if held:
            trained += learn()
        yield pa.record_batch([pa.array([pickle.dumps(own)], pa.binary()), pa.array([trained], pa.int64())], ["model", "n"])

    return run


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of all models, weighted by the words that each was trained on."""
    mean, total = None, 0
    for batch in batches:
        for model, n in zip(batch.column("model"), batch.column("n").to_pylist()):
            own, total = pickle.loads(model.as_py()), total + n
            mean = own if mean is None else {k: v + (own[k] - v) * np.float32(n / total) for k, v in mean.items()}
    if mean is not None:
        yield pa.record_batch([pa.array([pickle.dumps(mean)], pa.binary()), pa.array([total], pa.int64())], ["model", "n"])


def trained(all_texts: DataFrame, model: dict[str, np.ndarray], numbers: dict[bytes, int]) -> tuple[dict[str, np.ndarray], int]:
    """The model after one pass over all texts that aren't held out, and how many words these have.

    ``numbers`` has those words that the model tells apart; the end of a text is number 0.
    Each task trains on its own texts; the parameters are averaged in a tree.
    """
    schema = "model binary, n long"
    parts = saved(all_texts.mapInArrow(_train(model, sorted(numbers, key=numbers.get)), schema).where("n > 0"), "models")
    left = parts.count()
    while left > 1:
        left = -(-left // AVERAGED)
        parts = parts.repartition(left).mapInArrow(_average, schema)
    last = parts.first()
    return (pickle.loads(last.model), last.n) if last else (model, 0)


def _score(model: dict[str, np.ndarray], known) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text: what the model and the known words give, and the words still to be looked up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = known.value
        words, rare = pa.array(words, pa.binary()), len(model["input"]) - 1
        logs = np.append(np.log10(np.asarray(counts) + 0.5), 0.0)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            if not len(batch):
                continue
            ids = batch.column("doc_id").to_pylist()
            numbers, ends, missing = numbered(batch.column("text"), words)
            per_text = lambda values: np.add.reduceat(values, np.append(0, ends[:-1]))  # each text has its end at least
            n_tokens, is_rare, is_unknown, own = np.diff(ends, prepend=0), numbers >= rare, numbers == len(words), logs[numbers]
            n_unknown = per_text(is_unknown.astype(np.int64))
            by_model = gru.score(model, np.split(np.minimum(numbers, rare), ends[:-1])) / np.log(10)
            unknown = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_unknown)), pa.int32()), missing)
            columns = {
                "row": pa.array(range(row, row + len(ids)), pa.int64()), "doc_id": batch.column("doc_id"), "held_out": pa.array(map(held_out, ids), pa.bool_()),
                "n_tokens": pa.array(n_tokens), "n_known": pa.array(n_tokens - n_unknown), "n_rare": pa.array(per_text(is_rare.astype(np.int64))),
                "of_known": pa.array(per_text(own)), "of_rare": pa.array(per_text(own * is_rare)), "by_model": pa.array(by_model), "unknown": unknown,
            }
            yield pa.record_batch(list(columns.values()), list(columns))
            row += len(ids)

    return run


_SCORED = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, n_rare long, of_known double, of_rare double, by_model double, unknown array<binary>"


def scored(docs: DataFrame) -> DataFrame:
    """The log10 probability of every whole text of ``docs``, by word counts and by the model.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score, one row per row of ``docs``.  A fifth of the documents, chosen by a
    checksum of doc_id, is held out from all counts and training.  A null text
    counts as empty and has only its end; repeated rows are scored alike.  An
    empty table gives an empty result.  Each task trains on its own part of the
    input, so ``score`` depends slightly on how the input is split.
    """
    spark, all_texts = docs.sparkSession, texts(docs)
    counts = saved(all_texts.mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = frequent(counts, KNOWN)
    ends = known[0][1]
    own = known[:vocabulary(total)]
    rare, rare_words = total - sum(n for _, n in own), distinct - sum(n > 0 for _, n in own)

    model, _ = trained(all_texts, gru.initial(np.array([n for _, n in own], float), rare), {word: i for i, (word, _) in enumerate(own)})

    sent = spark.sparkContext.broadcast(([word for word, _ in known], [n for _, n in known]))  # KNOWN words at most
    rows = saved(all_texts.mapInArrow(_score(model, sent), _SCORED), "scored-texts")
    looked_up = (
        rows.select("row", F.explode("unknown").alias("word")).join(counts, "word", "left")
        .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"), F.count("n").alias("found"))
    )
    logs, found = F.coalesce("logs", F.lit(0.0)), F.coalesce("found", F.lit(0))
    share = lambda n, words: float(np.log10(n + 0.5 * (words + 1)))
    return rows.drop("unknown").join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + found - (0 if ends else 1)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("of_known") + logs - F.col("n_tokens") * share(total, distinct)).alias("base_score"),
        (F.col("by_model") + F.col("of_rare") + logs - F.col("n_rare") * share(rare, rare_words)).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents."""
    return scored(documents(spark, tables_dir))
