"""Building wide SQL expressions as text.

Operators over 145-slot vectors need expressions with hundreds of terms.
Assembling them from ``Column`` objects costs one JVM round trip per node;
writing them as SQL text and parsing once on the JVM side keeps plan
construction fast.  Helpers here quote names and literals safely.
"""

from __future__ import annotations

from collections.abc import Sequence


def ident(name: str) -> str:
    """Back-quoted column name."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(value: str) -> str:
    """Single-quoted SQL string literal with backslashes and quotes escaped."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(value: float) -> str:
    """An exact double literal (``repr`` round-trips), with a ``D`` suffix."""
    v = float(value)
    if v != v or v in (float("inf"), float("-inf")):
        raise ValueError(f"non-finite literal {value!r}")
    return f"{v!r}D"


def balanced_sum(terms: Sequence[str]) -> str:
    """``(a + b) + (c + d) ...`` as a balanced tree, so deep sums stay shallow."""
    terms = list(terms)
    if not terms:
        return "0.0D"
    while len(terms) > 1:
        paired = [f"({terms[i]} + {terms[i + 1]})" for i in range(0, len(terms) - 1, 2)]
        if len(terms) % 2:
            paired.append(terms[-1])
        terms = paired
    return terms[0]
