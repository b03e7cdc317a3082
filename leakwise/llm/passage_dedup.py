"""Remove passages that an earlier document already holds, found behind a count-min sketch.

A window is `n` consecutive words of one document. A word goes when a window that covers it also
starts in a document with a smaller doc_id. Three passes over the texts find those windows:

1. Every window has an anchor, the smallest hash among the half-windows in it. Equal windows have
   equal anchors, and neighbouring windows mostly share theirs, so a document has few. Each task
   counts its anchors in a count-min sketch, Spark sums the sketches cell by cell, and the cells
   reached by two or more documents become two bitmaps of fixed size.
2. The count of an anchor's cells is never below the number of documents with the window. Windows
   whose cells are both set are grouped exactly by their own 64-bit hash; all others are unique.
3. Words in the windows that the grouping found are cut from the texts.

The sketch never loses a repeat. Its size is fixed, so it can be broadcast. When a corpus outgrows
it, more unique windows pass to the exact grouping and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakwise.llm.byte_arrays import Texts, mix, rows_of, slices, span_hashes, window_hashes

#: Cells per sketch row. A bitmap of so many bits takes 16 MB.
CELLS = 1 << 27
ROWS = 2


def _cells(anchors: np.ndarray, row: int) -> np.ndarray:
    return (anchors >> np.uint64(32 * row)).astype(np.int64) & (CELLS - 1)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each `width` neighbouring values, by doubling."""
    step, low = 1, values
    while 2 * step <= width:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    rest = width - step
    return np.minimum(low[: len(low) - rest], low[rest:])


def windows(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each window's first word, document row and anchor, with the hashes of all words."""
    starts, ends, per = texts.words()
    words = span_hashes(texts.codes(), starts, ends)
    half = max(1, n // 2)
    first = window_hashes(words, per, n)[0]
    if not len(first):
        return first, first, np.zeros(0, np.uint64), words
    parts = span_hashes(words, np.arange(len(words) - half + 1), np.arange(half, len(words) + 1))
    return first, rows_of(per)[first], _sliding_min(parts, n - half + 1)[first], words


def _suspects(texts: Texts, n: int, bitmaps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, document row and exact hash of the windows whose sketch count is two or more."""
    first, rows, anchors, words = windows(texts, n)
    repeated = np.ones(len(first), bool)
    for row, bits in enumerate(bitmaps):
        cell = _cells(anchors, row)
        repeated &= (bits[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
    first, rows = first[repeated], rows[repeated]
    return first, rows, span_hashes(words, first, first + n) if len(first) else np.zeros(0, np.uint64)


def repeated_cells(docs: DataFrame, n: int) -> list[np.ndarray]:
    """Per sketch row, a bitmap of the cells that two or more documents reach."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices(batches, "text"):
            _, rows, anchors, _ = windows(texts, n)
            new = np.ones(len(rows), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
            _, once = np.unique(mix(anchors[new] + rows[new].astype(np.uint64)), return_index=True)
            for row in range(ROWS):
                cells, counts = np.unique(_cells(anchors[new][once], row), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells + row * CELLS), pa.array(np.minimum(counts, 2).astype(np.int32))], ["cell", "n"]
                )

    sketch = docs.select("text").mapInArrow(count, "cell long, n int").groupBy("cell").agg(F.sum("n").alias("n"))
    found = (
        sketch.where("n >= 2")
        .groupBy(F.expr("cell div 32768").alias("part"))
        .agg(F.expr("bitmap_construct_agg(cell % 32768)").alias("bits"))
    )
    bitmaps = [np.zeros(CELLS >> 3, np.uint8) for _ in range(ROWS)]
    # At most ROWS * CELLS / 32768 rows of 4 KB, whatever the corpus.
    for part, bits in found.toLocalIterator():
        row, at = divmod(part * 4096, CELLS >> 3)
        bitmaps[row][at : at + 4096] = np.frombuffer(bytes(bits), np.uint8)
    return bitmaps


def repeated_windows(docs: DataFrame, bitmaps, n: int) -> DataFrame:
    """doc_id and `firsts`, the first words of its windows that a smaller doc_id also holds."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            first, rows, hashes = _suspects(texts, n, bitmaps.value)
            at = first - texts.words()[2][rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch.column(0).take(pa.array(rows)), pa.array(at.astype(np.int32))],
                ["window", "doc_id", "first"],
            )

    found = docs.where("doc_id is not null").select("doc_id", "text")
    found = found.mapInArrow(find, "window long, doc_id long, first int")
    owners = found.groupBy("window").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
    return (
        found.join(owners.where("owner < last").drop("last"), "window")
        .where("doc_id > owner")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("first")).alias("firsts"))
    )


def _kept_text(raw: bytes, texts: Texts, firsts: np.ndarray, n: int) -> tuple[bytes, int]:
    """The text without the words in its repeated windows, and how many those are."""
    starts, ends, _ = texts.words()
    marks = np.zeros(len(starts) + 1, np.int64)
    firsts = firsts[firsts + n <= len(starts)]
    marks[firsts] += 1
    marks[firsts + n] -= 1
    gone = np.cumsum(marks[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    kept, at = [], 0
    for a, b in edges.reshape(-1, 2):
        kept.append(raw[at : starts[a]])
        at = starts[b] if b < len(starts) else ends[b - 1]
    return b"".join([*kept, raw[at:]]), int(gone.sum())


def drop_repeated_passages(docs: DataFrame, n: int = 50) -> DataFrame:
    """`docs` with repeated passages cut from `text`, plus `n_removed`, the number of words cut.

    White space around the kept words stays as it was. Null and shorter texts come back unchanged,
    and so do rows without a doc_id: they own no passage. Rows with the same doc_id count as one
    document and lose the same words. Every other column is passed through; one that is already
    called n_removed is replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_removed").withColumn("doc_id", F.col("doc_id").cast("long"))
    bitmaps = spark.sparkContext.broadcast(repeated_cells(docs, n))
    cuts = repeated_windows(docs, bitmaps, n)

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            flags = np.zeros(len(texts), bool)
            flags[_suspects(texts, n, bitmaps.value)[1]] = True
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(flags)], [*batch.schema.names, "__suspect"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            kept, removed = batch.column(batch.schema.get_field_index("text")).to_pylist(), [0] * len(texts)
            firsts = batch.column(batch.schema.get_field_index("__firsts"))
            for i in np.flatnonzero(firsts.is_valid().to_numpy(zero_copy_only=False)):
                raw = texts.raw(i)
                one = Texts(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
                found = firsts[int(i)].values.to_numpy(zero_copy_only=False)
                text, removed[i] = _kept_text(raw, one, found, n)
                kept[i] = text.decode()
            columns = dict(zip(batch.schema.names, batch.columns)) | {"text": pa.array(kept, pa.string())}
            del columns["__firsts"]
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(removed, pa.int64())], [*columns, "n_removed"])

    # Only texts that may change are shuffled; the others need no join.
    flagged = docs.mapInArrow(suspect, docs.limit(0).withColumn("__suspect", F.lit(True)).schema)
    changed = flagged.where("__suspect").drop("__suspect").join(cuts.withColumnRenamed("firsts", "__firsts"), "doc_id", "left")
    result = docs.limit(0).withColumn("n_removed", F.lit(0).cast("long"))
    changed = changed.select(*docs.columns, "__firsts").mapInArrow(cut, result.schema)
    return flagged.where("not __suspect").drop("__suspect").withColumn("n_removed", F.lit(0).cast("long")).unionByName(changed)
