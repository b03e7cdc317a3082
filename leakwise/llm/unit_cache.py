"""Encode each distinct unit of text once per Python worker and look up the rest.

Tokenizers that never join text across certain boundaries give the same ids for a unit wherever it
stands. Most units of a corpus are frequent words, so a worker meets few new ones after a while.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from leakwise.llm.byte_arrays import Texts, ranges, span_hashes

#: A cache past this many units (some 100 MB) starts afresh.
MAX_UNITS = 2_000_000


class UnitCache:
    """Ids of text units, by the hash of their bytes."""

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.places = np.zeros((0, 2), np.int64)
        self.ids = np.zeros(1 << 20, np.int32)
        self.used = 0

    def _learn(self, keys: np.ndarray, units: list[bytes]) -> None:
        """Add ascending new keys."""
        encoded = self.encode(units)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter((i for ids in encoded for i in ids), np.int32, lengths.sum())
        if self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(flat)), np.int32)])
        self.ids[self.used : self.used + len(flat)] = flat
        places = np.stack([self.used + np.cumsum(lengths) - lengths, lengths], 1)
        self.used += len(flat)
        at = np.searchsorted(self.keys, keys)
        self.keys, self.places = np.insert(self.keys, at, keys), np.insert(self.places, at, places, 0)

    def lookup(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all spans end to end, and how many each span has."""
        keys, first, spans = np.unique(span_hashes(texts.codes(), starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > MAX_UNITS:
            self.clear()
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        new = self.keys[at] != keys if len(self.keys) else np.ones(len(keys), bool)
        if new.any():
            data = texts.data.tobytes()
            self._learn(keys[new], [data[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            at = np.searchsorted(self.keys, keys)
        places, counts = self.places[at][spans].T
        return self.ids[ranges(places, counts)], counts
