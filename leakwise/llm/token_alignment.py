"""Which tokens of two tokenizers cover the same text, and how often each pair does so in a corpus.

Both tokenizers cut the same bytes. Where a token of each ends at one byte, a group ends, and all tokens
of one side in a group are linked to all of the other. Most groups are one token on each side with the
same bytes. These need no pair: an array made beforehand gives, for each id of the first tokenizer, the
id of the second with the same bytes, and their counts are vectors as long as the first vocabulary. Only
pairs with different bytes are counted by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakwise.llm.byte_arrays import Texts, ranges, rows_of, slices
from leakwise.llm.packing import bpe_cache, bpe_spans
from leakwise.llm.sentencepiece_codec import Vocabulary
from leakwise.llm.unit_cache import UnitCache
from leakwise.session import checkpoint_root

ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "same array<int>, same_links array<int>, pairs array<long>, pair_links array<int>"
)
#: Bytes of text, and links between different ids, that a task works on at once.
SLICE_BYTES, CHUNK = 1 << 19, 1 << 20
#: A pair of ids is one number: the first id times this, plus the second.
PAIR = 1 << 32


def _entry_bytes(entry: str) -> bytes:
    """The bytes of a byte-level BPE entry: visible Latin-1 signs stand for themselves, others for 256 and up."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = {256 + i: b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    return bytes(moved.get(ord(sign), ord(sign) & 255) for sign in entry)


@dataclass
class Aligner:
    """Two tokenizers with their caches, the byte length of each id, and the ids that have the same bytes."""

    first: UnitCache
    second: UnitCache
    lengths_a: np.ndarray
    lengths_b: np.ndarray
    same: np.ndarray


@cache
def _aligner(definition: str, model: bytes) -> Aligner:
    from tokenizers import Tokenizer

    entries = Tokenizer.from_str(definition).get_vocab()
    surfaces = [b""] * (max(entries.values()) + 1)
    for entry, i in entries.items():
        surfaces[i] = _entry_bytes(entry)
    pieces = Vocabulary(model)
    # Where a character has a piece of its own and a byte piece, the first is used.
    by_bytes = {bytes([b]): i for b, i in enumerate(pieces.byte_ids)} | {t.encode(): i for t, (_, i) in pieces.scores.items()}
    return Aligner(
        bpe_cache(definition),
        UnitCache(lambda units: [[*pieces.stream(unit.decode())] for unit in units]),
        np.fromiter(map(len, surfaces), np.int64, len(surfaces)),
        pieces.surface_lengths,
        np.array([by_bytes.get(surface, -1) for surface in surfaces]),
    )


def _with_blank(texts: Texts) -> Texts:
    """Each text with one blank before it; none for empty texts and those with U+2581, which the pieces read as a blank."""
    data, offsets = texts.data, texts.offsets
    marks = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)) if len(data) > 2 else np.zeros(0, int)
    filled = (np.diff(np.searchsorted(marks, offsets)) == 0) & (np.diff(offsets) > 0)
    lengths = np.diff(offsets)
    heads = np.concatenate([[0], np.cumsum(np.where(filled, lengths, 0))])
    data = np.insert(data[np.repeat(filled, lengths)], heads[:-1][filled], 0x20)
    return Texts(data, heads + np.concatenate([[0], np.cumsum(filled)]))


def _piece_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Spans that no piece crosses: words with the blanks before them, and line breaks."""
    data = texts.data
    cut = np.zeros(len(data), bool)
    cut[1:] = (data[1:] == 0x20) & (data[:-1] != 0x20) | (data[1:] == 0x0A) | (data[:-1] == 0x0A)
    cut[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data))[: len(starts)]


def _totals(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct `keys` in ascending order with the sums of their weights."""
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], weights[order]
    heads = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[heads], np.add.reduceat(weights, heads) if len(heads) else weights


def _written(ids_a: np.ndarray, ids_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The groups as text, `;1,2|3;4|5`, as bytes, with the place at which each token of either side ends."""
    n_groups = group_a[-1] + 1 if len(group_a) else 0
    n_a, n_b = np.bincount(group_a, minlength=n_groups), np.bincount(group_b, minlength=n_groups)
    at_a = np.arange(len(ids_a)) + (np.cumsum(n_b) - n_b)[group_a]
    at_b = np.arange(len(ids_b)) + np.cumsum(n_a)[group_b]
    ids, signs = np.empty(len(ids_a) + len(ids_b), np.int64), np.full(len(ids_a) + len(ids_b), ord(","), np.uint8)
    ids[at_a], ids[at_b] = ids_a, ids_b
    signs[at_a[np.diff(group_a, prepend=-1) > 0]] = ord(";")
    signs[at_b[np.diff(group_b, prepend=-1) > 0]] = ord("|")
    digits = 1 + sum((ids >= 10**i).astype(np.int64) for i in range(1, 10))
    ends = np.cumsum(digits + 1)
    out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    out[ends - digits - 1] = signs
    for i in range(digits.max(initial=0)):
        has = digits > i
        out[ends[has] - 1 - i] = ids[has] // 10**i % 10 + ord("0")
    return out, ends[at_a], ends[at_b]


def _lists(owner: np.ndarray, n: int, *values: np.ndarray) -> list[pa.Array]:
    """One list per row for values whose rows ascend."""
    ends = pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32))
    return [pa.ListArray.from_arrays(ends, pa.array(v)) for v in values]


def _align(texts: Texts, known: Aligner) -> list[pa.Array]:
    """The columns of ALIGNED after the first for some texts."""
    n = len(texts)
    texts = _with_blank(texts)
    ids_a, _ = known.first.lookup(texts, *(bpe_spans(texts) if len(texts.data) else _piece_spans(texts)))
    ids_b, _ = known.second.lookup(texts, *_piece_spans(texts))
    ends_a, ends_b = np.cumsum(known.lengths_a[ids_a]), np.cumsum(known.lengths_b[ids_b])
    is_a, is_b = np.zeros(len(texts.data) + 1, bool), np.zeros(len(texts.data) + 1, bool)
    is_a[ends_a] = is_b[ends_b] = True
    closes_a, closes_b = is_b[ends_a], is_a[ends_b]
    group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    doc = np.searchsorted(texts.offsets, ends_a[closes_a], "left") - 1
    n_a, n_b = np.bincount(group_a, minlength=len(doc)), np.bincount(group_b, minlength=len(doc))

    # Groups of one token on each side, with the same bytes: the fast path.
    single = (n_a == 1) & (n_b == 1)
    of_a, of_b = ids_a[closes_a], ids_b[closes_b]
    single &= known.same[of_a] == of_b
    same_keys, same_links = [doc[single] * PAIR + of_a[single]], [np.ones(single.sum(), np.int64)]

    # In other groups each distinct id counts once, with its number of tokens.
    pair_keys, pair_links = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    odd_a, odd_b = ~single[group_a], ~single[group_b]
    left, times = _totals(group_a[odd_a] * PAIR + ids_a[odd_a], np.ones(odd_a.sum(), np.int64))
    right, right_times = _totals(group_b[odd_b] * PAIR + ids_b[odd_b], np.ones(odd_b.sum(), np.int64))
    edges = np.searchsorted(right // PAIR, left // PAIR), np.searchsorted(right // PAIR, left // PAIR, "right")
    partners = edges[1] - edges[0]
    total, at = np.cumsum(partners), 0
    while at < len(left):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + CHUNK, "right")))
        i = np.repeat(np.arange(at, to), partners[at:to])
        j = ranges(edges[0][at:to], partners[at:to])
        rows, a, b = doc[left[i] // PAIR], left[i] % PAIR, right[j] % PAIR
        links, same = times[i] * right_times[j], known.same[a] == b
        same_keys.append(rows[same] * PAIR + a[same])
        same_links.append(links[same])
        # Both ids and the row fit in one number: vocabularies have fewer than 2^20 ids.
        keys, links = _totals((rows[~same] << 40) + (a[~same] << 20) + b[~same], links[~same])
        pair_keys.append(keys)
        pair_links.append(links)
        at = to
    same, same_links = _totals(np.concatenate(same_keys), np.concatenate(same_links))
    pairs, pair_links = _totals(np.concatenate(pair_keys), np.concatenate(pair_links))

    written, cuts_a, cuts_b = _written(ids_a, ids_b, group_a, group_b)
    per_doc = lambda ends: np.searchsorted(ends, texts.offsets, "right")
    tokens_a, tokens_b = per_doc(ends_a), per_doc(ends_b)
    # A text ends where its last token of the second side does; the sign before its first group goes.
    cuts = np.concatenate([[0], cuts_b])[tokens_b]
    raw = written.tobytes()
    groups = [raw[a + 1 : b].decode() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
    count = lambda values: pa.array(np.bincount(doc, values, n).astype(np.int64))
    return [
        *(pa.array(np.diff(tokens).astype(np.int64)) for tokens in (tokens_a, tokens_b)),
        count(np.ones(len(doc))),
        count(n_a * n_b),
        pa.array(groups, pa.string()),
        *_lists(same // PAIR, n, (same % PAIR).astype(np.int32), same_links.astype(np.int32)),
        *_lists(pairs >> 40, n, (pairs >> 20 & 0xFFFFF) * PAIR + (pairs & 0xFFFFF), pair_links.astype(np.int32)),
    ]


def align(docs: DataFrame, bpe_path: str, piece_path: str) -> DataFrame:
    """How the byte-level BPE tokens and the SentencePiece tokens of each text line up.

    The first tokenizer gets the text with a blank before it, which the second adds itself. One row per
    row of `docs`: doc_id, the numbers of tokens, groups and links, `groups` (`a1,a2|b1;a3|b2,b3`: the ids
    of each group in order), `same` (distinct first ids linked to the id with the same bytes), `pairs`
    (other linked ids, as first id * 2^32 + second id), and the links of each of these. Null and empty
    texts, and those with the sign U+2581, have no tokens. Other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    with open(bpe_path, encoding="utf-8") as bpe, open(piece_path, "rb") as pieces:
        files = context.broadcast((bpe.read(), pieces.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _aligner(*files.value)
        names = [column.split()[0] for column in ALIGNED.split(", ")]
        for batch, texts in slices(batches, "text", SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column(0), *_align(texts, known)], names)

    return docs.select(docs.doc_id.cast("long").alias("doc_id"), "text").mapInArrow(run, ALIGNED)


def _same_counts(aligned: DataFrame) -> np.ndarray:
    """By first id, in how many rows it is linked to the id with the same bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(total))
            found[: len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["a", "docs"])

    # One row per id of the first vocabulary at most.
    found = aligned.select("same").mapInArrow(count, "a long, docs long").groupBy("a").agg(F.sum("docs").alias("docs")).toPandas()
    counts = np.zeros(int(found.a.max()) + 1 if len(found) else 0, np.int64)
    counts[found.a.to_numpy()] = found.docs
    return counts


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """`aligned` (as `align` gives it, other columns allowed) with n_best and count_sum in place of its lists.

    The count of a pair of ids is the number of rows that hold it linked. count_sum adds it up over
    the row's links; n_best says how many links have a count that no other pair of their first id exceeds.
    """
    spark = aligned.sparkSession
    checkpoint_root(spark)
    aligned = aligned.drop("n_best", "count_sum").withColumn("__row", F.monotonically_increasing_id()).checkpoint()
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs")).checkpoint()
    same = _same_counts(aligned)
    # One row per id of the first vocabulary at most.
    best = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("docs").alias("docs")).toPandas()
    highest = np.zeros(max(len(same), int(best.a.max()) + 1 if len(best) else 0), np.int64)
    highest[: len(same)] = same
    highest[best.a.to_numpy()] = np.maximum(highest[best.a.to_numpy()], best.docs)
    vectors = spark.sparkContext.broadcast((same, same == highest[: len(same)]))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, is_best = vectors.value
        for batch in batches:
            row, ids, links = batch.columns
            owner = rows_of(np.concatenate([[0], np.cumsum(ids.value_lengths())]))
            ids, links = ids.flatten().to_numpy(), links.flatten().to_numpy().astype(np.int64)
            sums = []
            for values in (links * is_best[ids], links * docs[ids]) if len(ids) else (links, links):
                total = np.zeros(len(row), np.int64)
                np.add.at(total, owner, values)
                sums.append(pa.array(total))
            yield pa.RecordBatch.from_arrays([row, *sums], ["__row", "n_best", "count_sum"])

    sums = aligned.select("__row", "same", "same_links").mapInArrow(add_up, "__row long, n_best long, count_sum long")
    highest = spark.createDataFrame([(i, n) for i, n in enumerate(highest.tolist()) if n], "a long, highest long")
    counts = counts.join(F.broadcast(highest), F.shiftright("pair", 32) == F.col("a")).select("pair", "docs", (F.col("docs") == F.col("highest")).alias("best"))
    links = aligned.select("__row", F.explode(F.arrays_zip("pairs", "pair_links")).alias("link")).select("__row", "link.*")
    links = links.join(counts, links.pairs == counts.pair).select(
        "__row", F.when(F.col("best"), F.col("pair_links")).otherwise(0).cast("long").alias("n_best"), (F.col("pair_links") * F.col("docs")).alias("count_sum")
    )
    sums = sums.union(links).groupBy("__row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("same", "same_links", "pairs", "pair_links").join(sums, "__row").drop("__row")
