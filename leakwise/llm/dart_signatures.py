"""Weighted MinHash signatures by throwing darts (DartMinHash).

A text is a weighted set of word shingles: an element's region is as wide as the number of times the
text holds it. Darts fall on the regions as a Poisson process in which width and time come from
hashes of the element alone, so two texts get the same darts wherever their regions overlap. Each
dart belongs to one coordinate of the signature, and the earliest dart per coordinate is kept. Two
texts agree in a coordinate with a probability equal to their weighted Jaccard similarity.

Only the darts up to a time are thrown, late enough for about k ln k + 2k of them per text, so the
work per text hardly depends on the number of coordinates times its length. A text with an empty
coordinate gets twice the time.
"""

from __future__ import annotations

import numpy as np

from leakwise.llm.byte_arrays import Texts, mix, ranges, rows_of, span_hashes, window_hashes

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingle_cells(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, one 64-bit cell for each unit of weight of its n-word shingles, and the offsets.

    The j-th occurrence of a shingle is a cell of its own, so the shared share of two texts' cells
    is their weighted Jaccard similarity. A text of 1 to n - 1 words is a single shingle.
    """
    starts, ends, per = texts.words()
    words = span_hashes(texts.codes(), starts, ends)
    first, hashes = window_hashes(words, per, n)
    lengths = np.diff(per)
    short = np.flatnonzero((lengths > 0) & (lengths < n))
    hashes = np.concatenate([hashes, span_hashes(words, per[short], per[short + 1])])
    rows = np.concatenate([rows_of(per)[first], short])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    begins = np.flatnonzero(new)
    occurrence = np.arange(len(rows)) - np.repeat(begins, np.diff(np.append(begins, len(rows))))
    return mix(hashes + occurrence.astype(np.uint64) * _GOLDEN), np.searchsorted(rows, np.arange(len(texts) + 1))


def _throw(cells: np.ndarray, offsets: np.ndarray, k: int, until: np.ndarray) -> np.ndarray:
    """The earliest dart up to time `until` of each text and coordinate, as time and dart in one number."""
    rows = rows_of(offsets)
    spans = np.ceil(until).astype(np.int64)[rows]
    cells, rows, begin = np.repeat(cells, spans), np.repeat(rows, spans), ranges(np.zeros(len(spans), np.int64), spans)
    earliest = np.full(len(until) * k, EMPTY)
    seeds, time, dart = mix(cells + begin.astype(np.uint64) * _GOLDEN), begin.astype(np.float64), 0
    end = np.minimum(begin + 1, until[rows])
    while len(seeds):
        dart += 1
        draw = mix(seeds + np.uint64(dart * int(_GOLDEN) % (1 << 64)))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53))
        hit = time <= end
        seeds, rows, time, end, draw = seeds[hit], rows[hit], time[hit], end[hit], mix(draw[hit])
        stamped = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | draw >> np.uint64(32)
        np.minimum.at(earliest, rows * k + (draw % np.uint64(k)).astype(np.int64), stamped)
    return earliest.reshape(-1, k)


def signatures(cells: np.ndarray, offsets: np.ndarray, k: int) -> np.ndarray:
    """k coordinates for each text; texts without cells keep EMPTY in all of them."""
    sizes = np.diff(offsets)
    found = np.full((len(sizes), k), EMPTY)
    open_rows, darts = np.flatnonzero(sizes), k * np.log(k) + 2 * k
    while len(open_rows):
        counts = sizes[open_rows]
        own = cells[ranges(offsets[:-1][open_rows], counts)]
        found[open_rows] = _throw(own, np.concatenate([[0], np.cumsum(counts)]), k, darts / counts)
        open_rows, darts = open_rows[(found[open_rows] == EMPTY).any(1)], 2 * darts
    return found
