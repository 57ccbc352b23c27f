"""Token ids of whole batches of texts, looked up word by word.

Natural text repeats its words, so a worker encodes each distinct word once
and then turns texts into ids with array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts one after the other, and how many each text has; words are parted by ASCII whitespace."""
    texts = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(texts)
    counts = pc.list_value_length(lists).to_numpy().astype(np.int64)
    words = lists.flatten()
    empty = pc.binary_length(texts).to_numpy() == 0  # such a text is split into one empty word
    if empty.any():
        words, counts = words.filter(pc.greater(pc.binary_length(words), 0)), np.where(empty, 0, counts)
    return words, counts


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all elements of the given spans, one span after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def flat(sequences: list, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All elements of the sequences one after the other, and each one's length."""
    lengths = np.fromiter(map(len, sequences), np.int64, len(sequences))
    return np.concatenate([np.empty(0, dtype), *(np.asarray(s, dtype) for s in sequences)]), lengths


class Ragged:
    """A growing list of integer sequences, read by row numbers."""

    def __init__(self, dtype: type) -> None:
        self.values, self.starts, self.lengths = np.empty(1 << 16, dtype), np.empty(1 << 14, np.int64), np.empty(1 << 14, np.int64)
        self.rows = self.used = 0

    def extend(self, sequences: list | tuple[np.ndarray, np.ndarray]) -> None:
        """Add a list of sequences, or what ``flat`` makes of one."""
        new, lengths = sequences if isinstance(sequences, tuple) else flat(sequences, self.values.dtype)
        self.values = self._room(self.values, self.used + len(new))
        self.starts, self.lengths = (self._room(a, self.rows + len(lengths)) for a in (self.starts, self.lengths))
        self.values[self.used : self.used + len(new)] = new
        self.starts[self.rows : self.rows + len(lengths)] = self.used + np.cumsum(lengths) - lengths
        self.lengths[self.rows : self.rows + len(lengths)] = lengths
        self.used += len(new)
        self.rows += len(lengths)

    @staticmethod
    def _room(array: np.ndarray, size: int) -> np.ndarray:
        if size <= len(array):
            return array
        grown = np.empty(max(size, 2 * len(array)), array.dtype)
        grown[: len(array)] = array
        return grown

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows' elements one after the other, and each row's length."""
        lengths = self.lengths[rows]
        return self.values[spans(self.starts[rows], lengths)], lengths


class WordTable:
    """Remembers the ids of up to ``most`` distinct words; then it starts anew, so its memory is bounded."""

    def __init__(self, encode: Callable[[list], list | tuple[np.ndarray, np.ndarray]], most: int = 800_000) -> None:
        """``encode`` returns the ids of each word, as a list or as ``flat`` does."""
        self.encode, self.most = encode, most
        self.rows: dict[Hashable, int] = {}
        self.ids = Ragged(np.uint32)

    def _rows(self, words: list) -> np.ndarray:
        if len(self.rows) > self.most:
            self.rows, self.ids = {}, Ragged(np.uint32)
        found = np.fromiter(map(self.rows.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(found < 0)
        if len(missing):
            new = list(dict.fromkeys(words[i] for i in missing))
            first = self.ids.rows
            self.ids.extend(self.encode(new))
            self.rows.update(zip(new, range(first, self.ids.rows)))
            found[missing] = np.fromiter((self.rows[words[i]] for i in missing), np.int64, len(missing))
        return found

    def take(self, words: list) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and how many each word has."""
        return self.ids.take(self._rows(words))

    def take_array(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``take``, for an array of words, of which only the distinct ones become Python objects."""
        coded = words.dictionary_encode()
        rows = self._rows(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        return self.ids.take(rows[coded.indices.to_numpy()])


def blocks(texts: list[str], most: int = 4_000_000) -> Iterable[tuple[int, int]]:
    """Ranges of ``texts`` that hold about ``most`` characters, or a single longer text."""
    start = size = 0
    for at, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, at
            start, size = at, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def per_text(counts: list[int], lengths: np.ndarray) -> np.ndarray:
    """Where each text's ids end, for texts of ``counts`` words whose ids have ``lengths``."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return ends[np.cumsum(counts)] if len(counts) else ends[:0]
