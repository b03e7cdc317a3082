"""Texts as flat byte arrays: words, lines and n-word windows of many documents at once in numpy.

Operators that need every word of every document use these helpers inside `mapInArrow`. An Arrow
batch is taken in slices of half a megabyte, so a task's memory does not depend on the batch size,
only on its longest single text. All hashes are 64 bits wide and depend on the bytes alone: equal
words or windows hash equally in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

#: The white space that separates words: blank, and tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(0, 1 << 64, 256, np.uint64)
_BASE, _INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h.astype(np.uint64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        if n > 4 * SLICE_BYTES:
            return tables[0], tables[1]
        _powers = (tables[0], tables[1])
    return _powers


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for each span, independent of where the span lies."""
    up, down = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """The UTF-8 bytes of some documents end to end; document i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def raw(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def codes(self, lower: bool = False) -> np.ndarray:
        """A random 64-bit code per byte; with `lower`, A-Z count as a-z."""
        table = _BYTE_CODES
        if lower:
            table = table.copy()
            table[65:91] = table[97:123]
        return table[self.data]

    def per_text(self, starts: np.ndarray) -> np.ndarray:
        """Offsets of each document's spans in an ascending array of span starts."""
        return np.searchsorted(starts, self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and each document's offsets into them."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~IS_SPACE[self.data]
        begins = inside[1:-1] & ~inside[:-2]
        stops = inside[1:-1] & ~inside[2:]
        edges = self.offsets[:-1][np.diff(self.offsets) > 0]
        begins[edges] = inside[1:-1][edges]
        inner = edges[edges > 0] - 1
        stops[inner] = inside[1:-1][inner]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(stops) + 1, self.per_text(starts)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        r"""Start and end of every \n-separated line; a document has one more line than \n signs."""
        breaks = np.flatnonzero(self.data == 10)
        per = np.searchsorted(breaks, self.offsets)
        counts = np.diff(per) + 1
        line_offsets = np.concatenate([[0], np.cumsum(counts)])
        starts = np.empty(line_offsets[-1], np.int64)
        ends = np.empty(line_offsets[-1], np.int64)
        first = np.zeros(len(starts), bool)
        last = np.zeros(len(starts), bool)
        first[line_offsets[:-1]] = True
        last[line_offsets[1:] - 1] = True
        starts[first], starts[~first] = self.offsets[:-1], breaks + 1
        ends[last], ends[~last] = self.offsets[1:], breaks
        return starts, ends, line_offsets


def window_hashes(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each run of n consecutive words that lies within one document."""
    room = np.diff(offsets) - n + 1
    starts = ranges(offsets[:-1][room > 0], room[room > 0])
    return starts, span_hashes(words, starts, starts + n) if len(starts) else np.zeros(0, np.uint64)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... (count values) for each pair, end to end."""
    if not len(counts):
        return np.zeros(0, np.int64)
    ends = np.cumsum(counts)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - counts), counts)


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """The document number of each item that the offsets divide."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def slices(
    batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Slices of about `size` bytes of text, at least one row each; a null text counts as empty."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_string()).fill_null("")
        if not len(column):
            continue
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1 + column.offset)[column.offset :]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(column):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            part = offsets[at : to + 1]
            yield batch.slice(at, to - at), Texts(data[part[0] : part[-1]], part - part[0])
            at = to
