"""Finding secrets: fixed patterns, and formats learned from what these match.

The patterns' matches are labelled credentials.  Grammar inference turns a
bounded sample of them into a probabilistic automaton: a prefix tree whose
states are merged while their continuations are statistically alike.  Every
other long token that the automaton finds as likely as most credentials is
reported too.  Only the characters' kinds leave the scan, never the secrets.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from transitlens.llm.tables import documents, saved, texts

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]{16,}"), re.compile(r"[0-9a-f]{24,}")
#: A long token; "=" belongs to it only as padding at its end, elsewhere it parts a name from its value.
LONG = re.compile(r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{16,}(?:=+(?![A-Za-z0-9+/_.=-]))?")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Kinds of spans in the order in which spans that start together are listed; ``learned`` are the automaton's.
KINDS = ("assign", "access", "hex", "learned")
#: Most labelled credentials that the automaton is inferred from.
LABELLED = 1_000
#: Confidence of the test that keeps two states apart, and the share of credentials that may score below the limit.
ALPHA, BELOW = 0.05, 0.02
#: Characters are read as digits, letters that hexadecimal numbers use, other letters, or themselves.
_SHAPE = str.maketrans({**{c: "9" for c in "0123456789"}, **{c: "a" for c in "abcdef"}, **{c: "g" for c in "ghijklmnopqrstuvwxyz"}, **{c: "A" for c in "ABCDEF"}, **{c: "G" for c in "GHIJKLMNOPQRSTUVWXYZ"}})

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("shape", pa.string())])


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all matches of the fixed patterns, and of other long tokens as ``long``."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        spans += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if max(map(len, text.split()), default=0) >= 16:
        for token in LONG.finditer(text):
            at = token.start()
            own = [(kind, at + m.start(), at + m.end()) for kind, pattern in (("access", ACCESS), ("hex", HEX)) for m in pattern.finditer(token[0])]
            spans += own or [("long", at, token.end())]
    return spans


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [
            [{"kind": kind, "start": start, "end": end, "shape": text[start:end].translate(_SHAPE)} for kind, start, end in fixed_spans(text)]
            for text in batch.column("text").to_pylist()
        ]
        yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.list_(_SPAN))], ["doc_id", "found"])


class Automaton:
    """A probabilistic automaton inferred from strings by merging compatible states of their prefix tree."""

    def __init__(self, strings: dict[str, int]) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.taken: list[Counter] = [Counter()]
        self.ends = [0]
        for string, n in sorted(strings.items()):
            state = 0
            for c in string:
                self.taken[state][c] += n
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.taken.append(Counter())
                    self.ends.append(0)
                state = self.next[state][c]
            self.ends[state] += n
        self._merge_states()

    def _alike(self, a: int, b: int) -> bool:
        """Whether the continuations of two states differ by no more than chance allows (Hoeffding's bound)."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            n, m = self.ends[a] + self.taken[a].total(), self.ends[b] + self.taken[b].total()
            if not n or not m:
                continue
            most = sqrt(0.5 * log(2 / ALPHA)) * (1 / sqrt(n) + 1 / sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > most or any(abs(self.taken[a][c] / n - self.taken[b][c] / m) > most for c in self.taken[a].keys() | self.taken[b].keys()):
                return False
            waiting += [(self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a subtree's counts to another state and its continuations."""
        waiting = [(into, state)]
        while waiting:
            a, b = waiting.pop()
            self.ends[a] += self.ends[b]
            self.taken[a].update(self.taken[b])
            for c, child in self.next[b].items():
                if c in self.next[a]:
                    waiting.append((self.next[a][c], child))
                else:
                    self.next[a][c] = child

    def _merge_states(self) -> None:
        kept = [0]
        while True:
            border = [(state, c, child) for state in kept for c, child in sorted(self.next[state].items()) if child not in kept]
            if not border:
                return
            parent, c, state = max(border, key=lambda x: self.taken[x[0]][x[1]])
            same = next((k for k in kept if self._alike(k, state)), None)
            if same is None:
                kept.append(state)
            else:
                self.next[parent][c] = same
                self._fold(same, state)

    def score(self, string: str) -> float:
        """Log-probability per character; minus infinity for what no merged credential does."""
        state, total = 0, 0.0
        for c in string:
            if not self.taken[state][c]:
                return float("-inf")
            total += log(self.taken[state][c] / (self.ends[state] + self.taken[state].total()))
            state = self.next[state][c]
        return total / max(1, len(string))


def _learned(automaton: Automaton, limit: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for found in batch.column("found").to_pylist():
                spans, until = [], [(s["start"], s["end"]) for s in found if s["kind"] != "long"]
                for s in found:
                    if s["kind"] == "long":
                        mixed = "9" in s["shape"] and re.search("[aAgG]", s["shape"])
                        apart = all(s["end"] <= start or s["start"] >= end for start, end in until)
                        if not (mixed and apart and automaton.score(s["shape"]) >= limit):
                            continue
                    spans.append((s["start"], KINDS.index(s["kind"]) if s["kind"] != "long" else 3, s["end"]))
                rows.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(spans)])
            yield pa.record_batch([batch.column("doc_id"), pa.array(rows, pa.list_(pa.struct(list(_SPAN)[:3])))], ["doc_id", "secrets"])

    return run


_FOUND = "found array<struct<kind string, start int, end int, shape string>>"
_SECRETS = "secrets array<struct<kind string, start int, end int>>"


def secrets_in(docs: DataFrame) -> DataFrame:
    """All secrets in ``docs``: doc_id, secrets (array of kind, start, end, in code points, end exclusive).

    ``assign`` is a value given to a name such as password or token,
    ``access`` an access key, ``hex`` a long hexadecimal number, ``learned``
    what looks like these to the automaton.  Spans are ordered by start, then
    kind, and may overlap.  A null text has none; repeated rows are scanned
    alike; without labelled credentials nothing is learned.
    """
    scanned = saved(texts(docs).mapInArrow(_scan, f"doc_id long, {_FOUND}"), "secret-scan")
    return scanned.mapInArrow(_learned(*_formats(scanned)), f"doc_id long, {_SECRETS}")


def _formats(scanned: DataFrame) -> tuple[Automaton, float]:
    """The automaton of the labelled credentials in ``scanned``, and the least score that passes for one."""
    shapes = scanned.select(F.explode("found").alias("s")).where("s.kind != 'long'").select(F.regexp_replace("s.shape", r"^.*[:=]\x20*[\"']?(?=[^=])", "").alias("shape")).where(F.length("shape") >= 16).distinct()
    labelled = Counter(r.shape for r in shapes.orderBy(F.xxhash64("shape"), "shape").limit(LABELLED).collect())
    automaton = Automaton(labelled)
    scores = sorted(automaton.score(s) for s in labelled)
    return automaton, scores[int(BELOW * len(scores))] if scores else float("inf")


def with_secrets(docs: DataFrame) -> DataFrame:
    """Each whole row of ``docs`` as ``doc``, with its ``secrets`` as ``secrets_in`` finds them.

    Texts are scanned twice, to learn the formats and to find what has them, so
    that no row has to be written or joined.
    """
    automaton, limit = _formats(texts(docs).mapInArrow(_scan, f"doc_id long, {_FOUND}"))
    rows = docs.select(F.struct("*").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    find = _learned(automaton, limit)
    return rows.mapInArrow(lambda batches: find(_scan(batches)), f"doc_id {kind}, {_SECRETS}").withColumnRenamed("doc_id", "doc")


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with each secret, or run of overlapping ones, replaced by ``mark``."""
    empty = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    kept = F.aggregate(
        F.coalesce(secrets, F.array().cast("array<struct<kind string, start int, end int>>")), empty,
        lambda x, s: F.struct(
            F.when(s["start"] < x["at"], x["done"]).otherwise(F.concat(x["done"], text.substr(x["at"] + 1, s["start"] - x["at"]), F.lit(mark))).alias("done"),
            F.greatest(x["at"], s["end"]).alias("at"),
        ),
        lambda x: F.concat(x["done"], text.substr(x["at"] + 1, F.length(text))),
    )
    return F.when(F.size(secrets) > 0, kept).otherwise(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents, as counts per kind and as span lists."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return secrets_in(documents(spark, tables_dir)).select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "learned")), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )
