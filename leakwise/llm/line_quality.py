"""Line-first cleaning: judge every line, drop the bad ones, then reject texts that lose too much.

A line with words fails when one of these holds:

- punctuation: no sentence ends in it, or exclamation signs and symbols follow many of its words;
- navigation: separators such as `|` or `»` stand between its words;
- boilerplate: it holds a known legal, cookie or site-menu phrase.

A document is rejected when failed lines hold more than `max_lost` of its words, or when it fails
one of two base rules on the whole text: too few words, or too many words in repeated three-word
windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from leakwise.llm.byte_arrays import Texts, mix, rows_of, slices, span_hashes, window_hashes

SYMBOLS = "#*$%&|<>"
BOILERPLATE = (
    r"all rights reserved|licensed under|released under the|cookie policy|accept cookies|privacy policy"
    r"|terms of (use|service)|enable javascript|sign in|log in|subscribe to|click here|lorem ipsum"
    r"|tous droits réservés|alle rechte vorbehalten|todos los derechos reservados"
)

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lost_words long, base_failed boolean, kept boolean, cleaned string"
)


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_IS_SYMBOL, _IS_END, _IS_SEPARATOR = _table(SYMBOLS.encode()), _table(b".!?"), _table(b"|<>")
#: The last two bytes of … 。 ！ ？ in UTF-8.
_WIDE_ENDS = ((0x80, 0xA6), (0x80, 0x82), (0xBC, 0x81), (0xBC, 0x9F))
_IS_NOISE = _table((SYMBOLS + "!").encode())


def _sums(flags: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of those are not the first of their kind."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    many, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    many[order[1:][same]] = many[order[:-1][same]] = True
    return many, later


def failed_lines(texts: Texts, starts: np.ndarray, ends: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Which lines break a line rule; lines without words pass."""
    data = texts.data
    bodies = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))
    )
    boilerplate = pc.match_substring_regex(bodies, BOILERPLATE, ignore_case=True).to_numpy(zero_copy_only=False)
    count = lambda flags: (s := _sums(flags))[ends] - s[starts]
    ending = _IS_END[data]
    for before, byte in _WIDE_ENDS:
        ending[1:] |= (data[1:] == byte) & (data[:-1] == before)
    noisy = 3 * count(_IS_NOISE[data]) > n_words + 3
    navigation = 5 * count(_IS_SEPARATOR[data]) > n_words
    return (n_words > 0) & ((count(ending) == 0) | noisy | navigation | boilerplate)


def without_lines(texts: Texts, starts: np.ndarray, ends: np.ndarray, per: np.ndarray, gone: np.ndarray) -> Texts:
    """The texts' lines but those that are `gone`, with one line break between two."""
    left = _sums(~gone)
    first = left[:-1] == np.repeat(left[per[:-1]], np.diff(per))
    # A line takes the break before it along; the first one that stays has none.
    breaks = np.ones(len(starts), bool)
    breaks[per[:-1]] = False
    steps = np.zeros(len(texts.data) + 1, np.int64)
    steps[starts[gone]] += 1
    steps[ends[gone]] -= 1
    keep = np.cumsum(steps[:-1]) == 0
    keep[starts[breaks & (gone | first)] - 1] = False
    return Texts(texts.data[keep], _sums(keep)[texts.offsets])


def measure(texts: Texts, min_words: int, max_repeat_pct: int, max_lost: float) -> tuple[dict[str, np.ndarray], Texts]:
    """The counts and verdicts of each text, and the texts without their failed lines."""
    data = texts.data
    starts, ends, per = texts.words()
    rows = rows_of(per)
    n_words = np.diff(per)
    codes = texts.codes()
    inside = _sums((data & 0xC0) != 0x80)
    chars = np.bincount(rows, inside[ends] - inside[starts], len(texts)).astype(np.int64)
    symbols = _sums(_IS_SYMBOL[data])

    first, windows = window_hashes(span_hashes(codes, starts, ends), per, 3)
    many, _ = _repeats(mix(windows + rows[first].astype(np.uint64)))
    covered = np.zeros(len(starts) + 2, bool)
    for shift in range(3):
        covered[first[many] + shift] = True
    covered = covered[: len(starts)]
    n_repeat = np.bincount(rows[covered], minlength=len(texts))

    line_starts, line_ends, line_per = texts.lines()
    line_rows = rows_of(line_per)
    line_words = np.searchsorted(starts, line_ends) - np.searchsorted(starts, line_starts)
    filled = line_words > 0
    hashes = span_hashes(codes, line_starts[filled], line_ends[filled])
    _, later = _repeats(mix(hashes + line_rows[filled].astype(np.uint64)))
    n_dup = np.bincount(line_rows[filled][later], minlength=len(texts))

    failed = failed_lines(texts, line_starts, line_ends, line_words)
    cleaned = without_lines(texts, line_starts, line_ends, line_per, failed)
    n_lost = n_words - np.diff(cleaned.words()[2])
    base_failed = (n_words < min_words) | (100 * n_repeat > max_repeat_pct * n_words)
    found = {
        "n_words": n_words, "word_chars": chars, "n_symbols": symbols[texts.offsets[1:]] - symbols[texts.offsets[:-1]],
        "n_dup_lines": n_dup, "n_repeat_words": n_repeat, "n_lost_words": n_lost, "base_failed": base_failed,
        "kept": ~base_failed & (n_lost <= max_lost * n_words),
    }
    return found, cleaned


def judge_documents(docs: DataFrame, min_words: int = 50, max_repeat_pct: int = 50, max_lost: float = 0.5) -> DataFrame:
    """One row per row of `docs` (doc_id, text; other columns are ignored) with counts, verdict and `cleaned`.

    `cleaned` is the text without its failed lines, also where the document is rejected. A null text
    counts as an empty one: no words, `base_failed` true and `kept` false. A null doc_id
    stays null. Repeated rows are judged alike, each on its own.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            found, cleaned = measure(texts, min_words, max_repeat_pct, max_lost)
            offsets, data = pa.py_buffer(cleaned.offsets.astype(np.int32)), pa.py_buffer(cleaned.data)
            columns = [*map(pa.array, found.values()), pa.StringArray.from_buffers(len(texts), offsets, data)]
            yield pa.RecordBatch.from_arrays([rows.column(0), *columns], ["doc_id", *found, "cleaned"])

    return docs.select(docs.doc_id.cast("long").alias("doc_id"), "text").mapInArrow(judge, SCHEMA)
