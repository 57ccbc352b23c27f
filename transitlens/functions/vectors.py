"""Array-of-double vector expressions kept inside Spark's expression engine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .sqltext import double_literal


def array_literal_sql(values: Sequence[float]) -> str:
    return "array(" + ", ".join(double_literal(v) for v in values) + ")"


def used_positions_sql(vec: str, length: int) -> str:
    """SQL: the positions, below ``length``, at which the array column ``vec`` isn't zero."""
    return f"filter(sequence(0, {int(length) - 1}), p -> get({vec}, p) <> 0)"


def squared_distance_sql(vec: str, used: str, centre: Sequence[float]) -> str:
    """SQL: squared Euclidean distance between the array column ``vec`` and a fixed point; null if their lengths differ.

    Only the positions in ``used`` are visited, all at which ``vec`` isn't
    zero: ``|x - c|^2 = |c|^2 + sum of x (x - 2c)``, to which zeros add nothing.
    """
    norm = double_literal(sum(float(c) * float(c) for c in centre))
    term = f"get({vec}, p) * (get({vec}, p) - 2.0D * get({array_literal_sql(centre)}, p))"
    return f"IF(size({vec}) = {len(centre)}, aggregate({used}, {norm}, (acc, p) -> acc + {term}), NULL)"


def nearest_sql(distances: Sequence[tuple[int, str]]) -> str:
    """SQL: struct ``(distance, cluster)`` of the smallest distance; ties go to the lower id."""
    structs = [f"named_struct('distance', {d}, 'cluster', {int(i)})" for i, d in distances]
    return structs[0] if len(structs) == 1 else "least(" + ", ".join(structs) + ")"


def l1_normalize(arr: Column | str) -> Column:
    """Divide each element by the sum of absolute values; an all-zero array stays as is."""
    a = F.col(arr) if isinstance(arr, str) else arr
    # The division is the sum's last step: a sum named inside it would be added up again for each element.
    return F.aggregate(
        a, F.lit(0.0), lambda acc, x: acc + F.abs(x), lambda norm: F.when(norm == 0, a).otherwise(F.transform(a, lambda x: x / norm))
    )


def linf_normalize(arr: Column | str) -> Column:
    """Divide each element by the largest absolute value; an all-zero array stays as is."""
    a = F.col(arr) if isinstance(arr, str) else arr
    norm = F.array_max(F.transform(a, lambda x: F.abs(x)))
    return F.when(norm == 0, a).otherwise(F.transform(a, lambda x: x / norm))
