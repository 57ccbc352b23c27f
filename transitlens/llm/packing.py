"""Packing tokenized documents into training sequences by minimum bin slack.

Tasks tokenize documents and cut those longer than a sequence.  What remains
is dealt into groups of bounded size.  In a group, each sequence starts with
the longest piece left; a subset-sum over the lengths left (one bit per sum)
finds the pieces that fill the rest best, and the choice is read back from the
bitsets as a count per length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from transitlens.llm.tables import documents, saved, texts
from transitlens.llm.word_table import WordTable, blocks, flat, per_text, spans, split_words

#: Pieces that are packed together: few enough for one task, enough to fill all but the last sequence.
PACKED_TOGETHER = 20_000
#: Letters that are still letters in lower case; İ becomes an i and a mark.
_LETTERS = r"[^\P{L}\x{130}]+"
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
_PACKED = _PIECES + ", sequence_id long, offset long"

_TABLES: dict[int, WordTable] = {}


def _closing_ids(tokenizer: Tokenizer) -> np.ndarray:
    """For each id, whether it ends a run of letters or marks; none does if the tokenizer has no sign for that."""
    closing, suffix = np.zeros(tokenizer.get_vocab_size() + 1, bool), getattr(tokenizer.model, "end_of_word_suffix", None)
    if suffix:
        closing[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
    return closing


def _word_ids(spec: str) -> WordTable:
    """One per worker process, so that later tasks find the words of earlier ones."""
    key = hash(spec)
    if key not in _TABLES:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(spec)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        closing = _closing_ids(tokenizer)

        def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            """Words of letters, also before a full stop or comma, are encoded as one text, which is then cut behind each word."""
            column = pc.utf8_normalize(pa.array(words, pa.string()), "NFC")  # as the tokenizer reads them
            parts = sum(pc.match_substring_regex(column, own).to_numpy(zero_copy_only=False) * n for own, n in ((f"^{_LETTERS}$", 1), (f"^{_LETTERS}[.,]$", 2)))
            joined = np.flatnonzero(parts)
            ids = np.array(tokenizer.encode(" ".join(column.take(pa.array(joined)).to_numpy(zero_copy_only=False)), add_special_tokens=False).ids, np.int64)
            ends, upto = np.flatnonzero(closing[ids]) + 1, np.cumsum(parts[joined])
            if len(joined) and len(ends) != upto[-1]:  # a tokenizer that parts words elsewhere
                joined, ids, ends, upto = joined[:0], ids[:0], ends[:0], upto[:0]
            apart = np.setdiff1d(np.arange(len(words)), joined)
            others, lengths = flat([e.ids for e in tokenizer.encode_batch_fast([words[i] for i in apart], add_special_tokens=False)], np.int64)
            ids, lengths = np.concatenate([ids, others]), np.concatenate([np.diff(ends[upto - 1], prepend=0), lengths])
            order = np.argsort(np.concatenate([joined, apart]))
            return ids[spans((np.cumsum(lengths) - lengths)[order], lengths[order])], lengths[order]

        _TABLES.clear()
        table = _TABLES[key] = WordTable(encode)
    return _TABLES[key]


def _cut(spec: str, window: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, piece = _word_ids(spec), TaskContext.get().partitionId() << 40
        for batch in batches:
            doc_ids, column = batch.column("doc_id").to_pylist(), batch.column("text")
            column = pc.if_else(pc.match_substring(column, "<|"), column, pc.ascii_lower(column))  # the tokenizer ignores case, but not in special tokens
            rows = []
            for start, end in blocks(column.to_pylist()):
                words, counts = split_words(column.slice(start, end - start))
                ids, lengths = table.take_array(words)
                at = 0
                for doc_id, stop in zip(doc_ids[start:end], per_text(counts, lengths).tolist()):
                    own = np.append(ids[at:stop], end_id).astype("<u4")
                    at = stop
                    rows.extend((doc_id, cut, len(piece), zlib.crc32(piece.tobytes()), len(own)) for cut in range(0, len(own), window) for piece in (own[cut : cut + window],))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * len(_COLUMNS)
            yield pa.record_batch([*columns, pa.array(range(piece, piece + len(rows)), pa.int64())], [*_COLUMNS, "piece"])
            piece += len(rows)

    return run


def fill(order: list[int], left: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths whose sum comes closest to ``room`` without passing it.

    ``order`` holds the lengths to choose from, ascending; ``left`` says how many there are of each.
    """
    mask, sums, steps = (1 << (room + 1)) - 1, 1, []
    for at in range(bisect_right(order, room) - 1, -1, -1):
        length = order[at]
        for _ in range(min(left[length], room // length)):
            more = (sums | (sums << length)) & mask
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
        if sums >> room:
            break
    total, taken = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not (before >> total) & 1:
            taken[length] = taken.get(length, 0) + 1
            total -= length
    return taken


def sequences(lengths: list[int], window: int) -> list[list[int]]:
    """Positions in ``lengths`` of the pieces of each sequence."""
    of = defaultdict(list)
    for at in reversed(range(len(lengths))):
        of[lengths[at]].append(at)
    left, order, packed = {length: len(own) for length, own in of.items()}, sorted(of), []
    while order:
        first = order[-1]
        left[first] -= 1
        taken = fill(order, left, window - first)
        left[first] += 1
        taken[first] = taken.get(first, 0) + 1
        for _ in range(min(left[k] // n for k, n in taken.items())):  # the same filling as often as the lengths last
            packed.append([of[k].pop() for k, n in taken.items() for _ in range(n)])
            for k, n in taken.items():
                left[k] -= n
        for k in taken:
            if not left[k]:
                del order[bisect_left(order, k)]
    return packed


def _pack(window: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "start", "ids_crc32"], ignore_index=True)
        packed = sequences(pieces["length"].tolist(), window)
        order = np.fromiter((i for own in packed for i in own), np.int64, len(pieces))
        number = np.repeat(np.arange(len(packed)), [len(own) for own in packed])
        pieces = pieces.iloc[order]
        offset = pieces["length"].groupby(number).cumsum() - pieces["length"]
        return pieces.assign(sequence_id=(pieces["part"].to_numpy() << 32) + number, offset=offset).drop(columns="part")

    return run


def packed_sequences(docs: DataFrame, tokenizer_file: str, window: int = 4096, end_id: int = 2, together: int = PACKED_TOGETHER) -> DataFrame:
    """Place every token of ``docs`` in a sequence of at most ``window`` tokens, with little padding.

    A document's ids are those of its text (null: none) and then ``end_id``.
    Returns one row per piece: doc_id, start (the document's ids before it),
    length, ids_crc32, doc_tokens, sequence_id, offset (ids before it in the
    sequence).  Documents of more than ``window`` ids are cut at its
    multiples, others stay whole.  Repeated rows are packed once each; an
    empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    pieces = saved(texts(docs).mapInArrow(_cut(spec, window, end_id), f"{_PIECES}, piece long"), "pieces")
    parts = max(1, -(-pieces.count() // together))
    return (
        pieces.select(*_COLUMNS, F.pmod(F.xxhash64("piece"), F.lit(parts)).alias("part"))  # by number, so that equal rows are dealt out too
        .groupBy("part").applyInPandas(_pack(window), _PACKED)
    )


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed to 4,096 tokens, with the tokenizer file in ``TOKENIZER_DIR``."""
    return packed_sequences(documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
