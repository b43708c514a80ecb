"""Word codes: the words of a batch of texts as 64-bit numbers, computed on whole byte buffers.

Operators that compare texts word by word (near duplicates, benchmark passages, language pieces) need no strings,
only equality.  ``word_codes`` maps each word of an Arrow text column to a 64-bit code with a handful of numpy passes
over the column's UTF-8 bytes, so a task spends nanoseconds per byte and no Python object per word.  Two different
words share a code with probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread each 64-bit code over all its bits (a bijection)."""
    codes = codes ^ (codes >> np.uint64(30))
    codes = codes * np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(27)
    codes *= np.uint64(0x94D049BB133111EB)
    codes ^= codes >> np.uint64(31)
    return codes


@dataclass(frozen=True)
class WordRule:
    """Which bytes make words, and which bytes count as equal; ``values`` is 0 for separators."""
    values: np.ndarray

    @staticmethod
    def of(separators: list[tuple[int, int]], lower_case: bool = True) -> WordRule:
        """Words are runs of bytes outside the inclusive ``separators`` ranges; A-Z equal a-z if ``lower_case``."""
        values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP) | np.uint64(1)
        if lower_case:
            values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
        for first, last in separators:
            values[first:last + 1] = 0
        return WordRule(values)


# Runs of anything but ASCII white space.
SPACED = WordRule.of([(0x20, 0x20), (0x09, 0x0D)])
# Runs of lower-cased letters, digits and all non-ASCII characters.
ALPHANUMERIC = WordRule.of([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])

_tables: list[np.ndarray] = []


def _power_table(n: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, for ``n`` places at least."""
    if not _tables or len(_tables[0]) < n:
        _tables.clear()
        for base in (0xD1342543DE82EF95, pow(0xD1342543DE82EF95, -1, 1 << 64)):
            steps = np.full(max(n, BLOCK_BYTES), np.uint64(base))
            steps[0] = 1
            _tables.append(np.multiply.accumulate(steps))
    return _tables


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Words of several texts in order: text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""
    codes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def word_codes(data: np.ndarray, offsets: np.ndarray, rule: WordRule) -> Words:
    """The words of the texts whose bytes lie between ``offsets`` in ``data``."""
    in_word = rule.values[data] != 0
    begins = in_word.copy()
    begins[1:] &= ~in_word[:-1]
    edges = offsets[offsets < len(data)]
    begins[edges] = in_word[edges]
    starts = np.flatnonzero(begins)
    stops = in_word.copy()
    stops[:-1] &= ~in_word[1:] | begins[1:]
    ends = np.flatnonzero(stops) + 1
    codes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + BLOCK_BYTES)))
        codes[at:to] = run_codes(rule.values[data[starts[at]:ends[to - 1]]], starts[at:to] - starts[at])
        at = to
    return Words(mix(codes), np.searchsorted(starts, offsets), starts, ends)


def run_codes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One code for each run of ``values`` from a start to the next; 0 counts as nothing.

    A run's sum of value * power, moved back to power 0, does not depend on where the run stands.
    """
    powers, inverses = _power_table(len(values))
    return np.add.reduceat(values * powers[:len(values)], starts) * inverses[starts]


def small_batches(batch: pa.RecordBatch, column: str, limit: int = 1 << 20, rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most ``rows`` rows with about ``limit`` bytes of text: temporary arrays stay small."""
    _, offsets = text_bytes(batch[column])
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, min(at + rows, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1))
        yield batch.slice(at, to - at)
        at = to
