"""Nearest-centre scoring against a given set of centres.

Centres are the size of a model, so they are read once behind an explicit
size check and sent along with the tasks, which score batches of rows as matrix
products.  Scoring is a narrow step over the data: no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .matrices import as_matrix

#: Most centres that are read; with weekly slots, they take about 75 MB in each task.
MAX_CENTRES = 65_536
#: Most centres that jobs may write into an expression.
INLINED = 4_096


def collect_centres(
    centres: DataFrame, id_col: str = "centre_id", vector_col: str = "centre", max_centres: int = MAX_CENTRES
) -> list[tuple[int, list[float]]]:
    """Centres as ``[(id, vector)]`` sorted by id; fails when there are more than ``max_centres``."""
    rows = centres.select(id_col, vector_col).limit(max_centres + 1).collect()
    if len(rows) > max_centres:
        raise ValueError(f"more than {max_centres} centres; they are sent to every task")
    out = sorted((int(r[0]), [float(x) for x in r[1]]) for r in rows)
    if not out:
        raise ValueError("no centres given")
    widths = {len(v) for _, v in out}
    if len(widths) != 1:
        raise ValueError(f"centres differ in length: {sorted(widths)}")
    return out


def nearest_rows(rows: np.ndarray, centres: np.ndarray, at_once: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centre, the first if several are, and the squared distance to it.

    A matrix product with a block of centres finds those that may be nearest;
    only their distances are then computed exactly.
    """
    best, least = np.zeros(len(rows), np.int64), np.full(len(rows), np.inf)
    norms = (rows**2).sum(axis=1)
    for start in range(0, len(centres), at_once):
        block = centres[start : start + at_once]
        own = (block**2).sum(axis=1)
        about = own - 2 * rows @ block.T
        row, near = np.nonzero(about <= (about.min(axis=1) + 1e-12 * len(block[0]) * (norms + own.max()))[:, None])
        exact = ((rows[row] - block[near]) ** 2).sum(axis=1)
        if len(row) > len(rows):
            order = np.lexsort((near, exact, row))
            order = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
            near, exact = near[order], exact[order]
        closer = exact < least
        best[closer], least[closer] = start + near[closer], exact[closer]
    return best, least


def assign(df: DataFrame, vec: str, centres: Sequence[tuple[int, Sequence[float]]], keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``cluster`` and ``distance`` for every row of the array column ``vec``; ties go to the lower id."""
    centres = sorted(centres)
    ids, points = np.array([c for c, _ in centres], np.int32), np.array([v for _, v in centres], float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                best, distance = nearest_rows(as_matrix(batch.column(len(keep))), points)
                yield pa.record_batch([*batch.columns[:-1], pa.array(ids[best]), pa.array(distance)], [*keep, "cluster", "distance"])

    kept = df.select(*keep)
    schema = T.StructType([*kept.schema.fields, T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.DoubleType())])
    return df.select(*keep, F.col(vec).alias("_vector")).mapInArrow(run, schema)
