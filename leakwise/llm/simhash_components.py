"""Groups of documents whose SimHash fingerprints differ in at most three bits, found by Golay codes.

A 64-bit fingerprint is cut into three segments. Each word of 23 bits lies within three bits of one
codeword of the binary Golay code, and within four bits of one or of six. Two words that differ in at most
two bits have such a codeword in common, because the word between them is within three bits of it.

Of three wrong bits, either some segment has none, and then one with none is followed (in a circle) by
one with two at most; or each segment has exactly one, and then one half of each has none. So a
fingerprint gets, for each segment, the segment itself with every codeword near the next one; and, for each
choice of halves, those halves. Two fingerprints that differ in three bits or fewer share a key of 32
bits or more, and hardly any others do. Fingerprints with a common key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakwise.llm.byte_arrays import Texts, ranges, slices
from leakwise.llm.components import connected_components
from leakwise.session import checkpoint_root

#: Fingerprints link at this many differing bits or fewer; the keys below are made for it.
MOST_APART = 3
#: First bit and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the Golay code of 23 bits, 12 of them free.
GENERATOR, CODE_BITS, CHECK_BITS = 0b110001110101, 23, 11
SEED = 42
#: Shingles whose bits are counted at once; their counts fit in 16 bits.
CHUNK = (1 << 16) - 1
#: Fingerprints of one key that are compared in one group; more are dealt out in pairs of blocks.
BLOCK = 4096


def shingle_hashes(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every run of n words joined by blanks (a shorter text: of all its words), and how many each text has.

    A-Z count as a-z. Repeated shingles are all listed.
    """
    from xxhash import xxh64_intdigest

    data = np.where((texts.data >= 65) & (texts.data <= 90), texts.data + 32, texts.data).astype(np.uint8)
    starts, ends, offsets = texts.words()
    lengths = ends - starts + 1
    joined = data[np.minimum(ranges(starts, lengths), max(len(data) - 1, 0))]
    ends = np.cumsum(lengths)
    joined[ends - 1] = 0x20
    words = np.diff(offsets)
    counts = np.where(words > 0, np.maximum(words - n + 1, 1), 0)
    first = ranges(offsets[:-1], counts)
    last = np.minimum(first + n, np.repeat(offsets[1:], counts)) - 1
    raw, starts = joined.tobytes(), ends - lengths
    spans = zip(starts[first].tolist(), (ends[last] - 1).tolist())
    return np.fromiter((xxh64_intdigest(raw[a:b], SEED) for a, b in spans), np.uint64, len(first)), counts


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each group of `hashes`, the number whose bits are those set in over half of the group; 0 for an empty one."""
    owner = np.repeat(np.arange(len(counts)), counts)
    ones = np.zeros((len(counts), 64), np.int64)
    lanes = np.uint64(0x0001000100010001)
    for at in range(0, len(hashes), CHUNK):
        part, rows = hashes[at : at + CHUNK], owner[at : at + CHUNK]
        heads = np.flatnonzero(np.diff(rows, prepend=-1))
        for bit in range(16):
            # Four bits are counted at once, each in 16 bits of a sum.
            sums = np.add.reduceat(part >> np.uint64(bit) & lanes, heads)
            ones[rows[heads], bit::16] += sums.astype("<u8").view("<u2").reshape(-1, 4)
    return np.packbits(2 * ones > counts[:, None], axis=1, bitorder="little").view("<u8").ravel().astype(np.uint64)


def fingerprints(docs: DataFrame, n: int = 3) -> DataFrame:
    """doc_id and `fingerprint` (its 64 bits as a long) for each row of `docs`; 0 for texts without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            found = majority_bits(*shingle_hashes(texts, n)).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "fingerprint"])

    return docs.select(docs.doc_id.cast("long").alias("doc_id"), "text").mapInArrow(sign, "doc_id long, fingerprint long")


def _remainder(words: np.ndarray) -> np.ndarray:
    """What is left of each word of 23 bits after division by the generator."""
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit & 1) * (GENERATOR << (bit - CHECK_BITS)))
    return words


@cache
def _near_errors() -> np.ndarray:
    """By remainder, the bits that separate a word from the codewords within four bits, nearest first, repeated up to six."""
    wrong = [sum(1 << bit for bit in bits) for size in range(5) for bits in combinations(range(CODE_BITS), size)]
    table = [[] for _ in range(1 << CHECK_BITS)]
    for error, rest in zip(wrong, _remainder(np.array(wrong)).tolist()):
        table[rest].append(error)
    return np.array([(row * 6)[:6] for row in table])


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Six numbers of codewords within four bits of each word; repeated if there is only one."""
    return (words[:, None] ^ _near_errors()[_remainder(words)]) >> CHECK_BITS


def fuzzy_keys(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the fingerprints `found`, and the place in `found` that each belongs to."""
    found = found.view(np.uint64)
    parts = [(found >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in SEGMENTS]
    keys = []
    for i, part in enumerate(parts):
        near = near_codewords(parts[(i + 1) % 3])
        keys.append((i << 56) + (part[:, None] << 12) + near)
    for i, high in enumerate(product((0, 1), repeat=3)):
        halves = [part >> 11 if top else part & 2047 for part, top in zip(parts, high)]
        keys.append(((i + 3 << 56) + (halves[0] << 22) + (halves[1] << 11) + halves[2])[:, None])
    keys = np.concatenate(keys, 1)
    # A word with a single codeword nearby has it six times.
    once = np.ones(keys.shape, bool)
    for i in range(3):
        once[:, 6 * i + 1 : 6 * i + 6] = (keys[:, 6 * i + 1] != keys[:, 6 * i])[:, None]
    return keys[once], np.repeat(np.arange(len(once)), once.sum(1))


def spanning_links(group: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all fingerprints of `group` that chains of near ones join: fewer links than fingerprints."""
    links, left, open_ = [], group, []
    while len(left):
        if not open_:
            open_, left = [left[0]], left[1:]
        one = open_.pop()
        # Of a negative number, the ones of its absolute value would be counted.
        near = np.bitwise_count((left ^ one).view(np.uint64)) <= MOST_APART
        links += [(one, other) for other in left[near]]
        open_ += [*left[near]]
        left = left[~near]
    return links


def _links(distinct: DataFrame) -> DataFrame:
    """a and b for pairs of near fingerprints that connect all that chains of near ones connect."""

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy()
            keys, rows = fuzzy_keys(found)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(found[rows])], ["key", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for group in batch.column(0):
                links += spanning_links(group.values.to_numpy())
            pairs = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    keys = distinct.mapInArrow(list_keys, "key long, fingerprint long")
    keys = keys.withColumn("size", F.count("*").over(Window.partitionBy("key"))).where("size > 1")
    groups = keys.where(F.col("size") <= BLOCK).groupBy("key").agg(F.collect_list("fingerprint").alias("group"))
    # Every two blocks of a large group meet in a group of their own.
    last = F.ceil(F.col("size") / BLOCK).cast("int") - 1
    large = keys.where(F.col("size") > BLOCK).withColumn("block", F.pmod(F.xxhash64("fingerprint"), last + 1).cast("int"))
    large = large.withColumn("other", F.explode(F.sequence(F.lit(0), last))).where("block != other")
    large = large.select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "fingerprint")
    large = large.repartition("key", "low", "high").groupBy("key", "low", "high").agg(F.collect_list("fingerprint").alias("group"))
    return groups.select("group").union(large.select("group")).mapInArrow(compare, "a long, b long")


def simhash_components(docs: DataFrame, n: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id for each row of `docs` (doc_id, text).

    Documents whose fingerprints differ in at most three bits are linked, and component_id is the smallest
    doc_id that links lead to, the document's own included. Texts without words (null, empty or blank)
    have the fingerprint 0 and link like others. Repeated rows are kept. A row without a doc_id is
    linked too but names no component: it is null where no other row is reached. Other columns are
    ignored.
    """
    checkpoint_root(docs.sparkSession)
    signed = fingerprints(docs, n).checkpoint()
    distinct = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    labels = connected_components(_links(distinct.select("fingerprint")))
    linked = distinct.join(labels, distinct.fingerprint == labels.node).select("fingerprint", "first", "component")
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    linked = linked.join(smallest, "component").select("fingerprint", "smallest")
    known = distinct.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("smallest", "first").alias("component_id"))
    return signed.join(known, "fingerprint").select("doc_id", "fingerprint", "component_id")
