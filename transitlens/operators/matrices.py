"""Fitting models on a vector column: tasks turn Arrow batches into matrices, and Spark adds up what they find.

A fit passes over the rows a few times.  In each pass every task reduces its
rows to a small table of sums, and only the sum of these tables, whose size is
that of the model, reaches the driver.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a fit may start from on the driver, before it passes over all rows.
DRAWN = 10_000
#: Rows in a packed block: few enough for their matrix to stay in a core's cache.
BLOCK = 1_024


def as_matrix(column: pa.Array) -> np.ndarray:
    """The equally long lists of numbers in ``column`` as the rows of a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False)
    return values.reshape(len(column), -1) if len(values) else np.zeros((len(column), 0))


def _pack(rows: np.ndarray) -> bytes:
    """A matrix in the smallest kind of number that holds all its values exactly, compressed so that it is quick to read."""
    with np.errstate(invalid="ignore", over="ignore"):
        kind = next((kind for kind in (np.uint8, np.float32) if np.array_equal(rows.astype(kind), rows)), np.float64)
    file = io.BytesIO()
    np.save(file, rows.astype(kind))
    return len(file.getvalue()).to_bytes(8, "little") + pa.compress(file.getvalue(), "lz4_raw", asbytes=True)


def _unpack(block: bytes) -> np.ndarray:
    return np.load(io.BytesIO(pa.decompress(block[8:], int.from_bytes(block[:8], "little"), "lz4_raw", asbytes=True))).astype(float)


def packed(data: DataFrame, vec: str) -> DataFrame:
    """The vectors of ``data`` as compressed blocks, for fits that pass over them many times; ``summed`` reads these too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [_pack(as_matrix(batch.column(0).slice(start, BLOCK))) for start in range(0, len(batch), BLOCK)]
            yield pa.record_batch([pa.array(blocks, pa.binary())], [vec])

    return data.select(vec).mapInArrow(run, f"`{vec}` binary")


def _arrays(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """A batch's columns as arrays, or one matrix for each packed block."""
    if pa.types.is_binary(batch.schema.types[0]):
        for block in batch.column(0):
            yield [_unpack(block.as_py())]
    elif len(batch):
        yield [as_matrix(c) if pa.types.is_list(c.type) else c.to_numpy(zero_copy_only=False) for c in batch.columns]


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all lines with the same number."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for line, numbers in zip(batch.column("line").to_pylist(), as_matrix(batch.column("numbers"))):
            total[line] = total.get(line, 0) + numbers
    yield pa.record_batch([pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.list_(pa.float64()))], ["line", "numbers"])


def summed(data: DataFrame, columns: Sequence[str], table: Callable[..., np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum over all rows of what ``table`` makes of them.

    ``table`` takes a batch's ``columns``, lists as matrices and numbers as
    vectors, and returns an array of ``shape``.  Its lines are dealt to tasks
    that add them up, so no task sees more than a few lines of every other.
    """
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for arrays in _arrays(batch):
                total += table(*arrays)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch([pa.array(used), pa.array(list(total[used]), pa.list_(pa.float64()))], ["line", "numbers"])

    kind, result = "line long, numbers array<double>", np.zeros(shape)
    for line, numbers in data.select(*columns).mapInArrow(per_task, kind).repartition("line").mapInArrow(_add_up, kind).collect():
        result[line] = numbers
    return result


def drawn(data: DataFrame, vec: str, seed: int, most: int = DRAWN) -> np.ndarray:
    """The vectors of up to ``most`` rows of ``data``: those with the smallest seeded hashes, whatever partitions they are in."""
    hashed = F.xxhash64(F.lit(seed), *(c for c, kind in data.dtypes if not kind.startswith("map")))
    # The hashes alone show which rows can be among them, so that only about as many vectors meet in one task.
    last = data.select(hashed.alias("draw")).orderBy("draw").limit(most).agg(F.max("draw")).first()[0]
    rows = data.select(hashed.alias("draw"), F.col(vec).alias("vector")).where(F.col("draw") <= F.lit(last)).orderBy("draw", "vector").limit(most).select("vector").toArrow()
    if not len(rows):
        raise ValueError("there are no rows to fit a model to")
    return as_matrix(rows["vector"].combine_chunks())
