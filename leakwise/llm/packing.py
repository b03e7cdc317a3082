"""Tokenize documents and pack their ids into sequences of one length with little padding.

Packing is shortest-pack-first over the histogram of piece lengths. The histogram has at most
`capacity` rows, so the plan is made on the driver: lengths are placed longest first, each into the
packing patterns with the most room left, and only the number of sequences per pattern is kept.
Spark then joins the patterns back to the pieces by length and by rank within the length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakwise.llm.byte_arrays import IS_SPACE, Texts, slices
from leakwise.llm.unit_cache import UnitCache
from leakwise.session import checkpoint_root

END_ID = 0
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
#: Pieces of one length are ranked in groups of about this many.
RANK_GROUP = 500_000


@cache
def bpe_cache(definition: str) -> UnitCache:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True

    def encode(units: list[bytes]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast([u.decode() for u in units], add_special_tokens=False)]

    return UnitCache(encode)


def bpe_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    r"""Spans that byte-level BPE encodes on their own.

    Its split pattern starts a new token at a blank before a visible character and on both sides of
    a line break between visible characters. Some white space outside ASCII starts with the bytes
    C2, E1, E2 and E3, so there is no cut beside those.
    """
    data = texts.data
    visible = ~IS_SPACE[data] & (data > 0x20) & (data != 0x7F) & ~np.isin(data, (0xC2, 0xE1, 0xE2, 0xE3))
    plain = visible & (data < 0x80)
    cut = np.zeros(len(data) + 1, bool)
    cut[:-2] = (data[:-1] == 0x20) & visible[1:]
    lone = np.flatnonzero(plain[:-2] & (data[1:-1] == 0x0A) & visible[2:]) + 1
    cut[lone] = cut[lone + 1] = True
    cut[texts.offsets[:-1]] = True
    starts = np.flatnonzero(cut[:-1])
    return starts, np.append(starts[1:], len(data))


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024) -> DataFrame:
    """The token ids of each document and an end id, cut into pieces of at most `capacity` ids.

    One row per piece: doc_id, start (ids of the document before it), length, doc_tokens (ids of the
    whole document) and ids (little-endian unsigned 32-bit numbers). A null text counts as empty and
    gives one piece with the end id alone. Repeated rows each give their own pieces. Columns of
    `docs` other than doc_id and text are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = bpe_cache(definition.value)
        for batch, texts in slices(batches, "text"):
            starts, ends = bpe_spans(texts) if len(texts.data) else (np.zeros(0, np.int64),) * 2
            ids, counts = known.lookup(texts, starts, ends)
            unit_ends = np.concatenate([[0], np.cumsum(counts)])
            tokens = np.diff(unit_ends[np.searchsorted(starts, texts.offsets)])
            flat = np.full(len(ids) + len(texts), END_ID, "<u4")
            flat[np.arange(len(ids)) + np.repeat(np.arange(len(texts)), tokens)] = ids
            tokens += 1
            n_pieces = -(-tokens // capacity)
            rows = np.repeat(np.arange(len(texts)), n_pieces)
            number = np.arange(len(rows)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
            lengths = np.minimum(tokens[rows] - number * capacity, capacity)
            offsets = np.concatenate([[0], np.cumsum(lengths)]) * 4
            pieces = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(flat)]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), *map(pa.array, (number * capacity, lengths, tokens[rows])), pieces.cast(pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    return docs.select(docs.doc_id.cast("long").alias("doc_id"), "text").mapInArrow(encode, PIECE_SCHEMA)


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns (the lengths in one sequence) and how many sequences follow each."""
    open_packs: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    done: list[tuple[tuple[int, ...], int]] = []

    def put(room: int, pattern: tuple[int, ...], count: int) -> None:
        (open_packs.setdefault(room, []) if room else done).append((pattern, count))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max(open_packs, default=0)
            if room < length:
                put(capacity - length, (length,), left)
                break
            pattern, count = open_packs[room].pop()
            moved = min(left, count)
            if count > moved:
                open_packs[room].append((pattern, count - moved))
            if not open_packs[room]:
                del open_packs[room]
            put(room - length, (*pattern, length), moved)
            left -= moved
    return done + [pack for packs in open_packs.values() for pack in packs]


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """`pieces` plus sequence_id and offset, its place in a sequence of at most `capacity` ids.

    `pieces` has doc_id, start and length (1 to `capacity`); other columns are passed through, and
    ones already called sequence_id or offset are replaced. Offsets in a sequence are gapless from
    0. Equal rows get places of their own. An empty table gives an empty table.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    # The histogram and the joins below must see the same rows, and tokenizing them again is dear.
    pieces = pieces.drop("sequence_id", "offset").withColumn("__row", F.monotonically_increasing_id()).checkpoint()
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}

    slots: dict[int, list[tuple[int, int, int]]] = {length: [] for length in histogram}
    ranked, sequences = dict.fromkeys(histogram, 0), 0
    for pattern, count in plan_packs(histogram, capacity):
        offset = 0
        for length in pattern:
            slots[length].append((ranked[length], sequences, offset))
            ranked[length] += count
            offset += length
        sequences += count
    # At most one row per length.
    places = spark.createDataFrame(
        list(slots.items()), "length long, slots array<struct<rank: long, sequence_id: long, offset: long>>"
    )

    groups = 1 + sum(histogram.values()) // RANK_GROUP
    in_group = Window.partitionBy("length", "__group")
    # Only keys are ranked: one length may hold most of the ids, and a task sorts up to RANK_GROUP rows of it.
    keys = pieces.select("__row", "doc_id", "start", "length")
    keys = keys.withColumn("__group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = keys.groupBy("length", "__group").count()
    sizes = sizes.select("length", "__group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    slot = F.element_at(F.filter("slots", lambda s: s["rank"] <= F.col("__rank")), -1)
    placed = (
        keys.withColumn("__rank", F.row_number().over(in_group.orderBy("doc_id", "start")) - 1)
        .join(sizes, ["length", "__group"])
        .join(F.broadcast(places), "length")
        .withColumn("__rank", F.col("__rank") + F.col("__before"))
        .withColumn("__slot", slot)
        .select(
            "__row",
            (F.col("__slot.sequence_id") + F.col("__rank") - F.col("__slot.rank")).alias("sequence_id"),
            F.col("__slot.offset").alias("offset"),
        )
    )
    # Hashing the few bytes of each place spares a sort of the pieces with their ids.
    return pieces.join(placed.hint("shuffle_hash"), "__row").drop("__row")
