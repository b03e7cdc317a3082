"""SentencePiece ids in the model's merge order, and texts back from ids.

A text starts as single characters. The two neighbours that make the piece of the highest score are
joined, the leftmost of equals first, until no two make a piece. A piece holds a blank only at its start
or is all blanks, so none crosses the start of a word; words are therefore split one by one, each
distinct one once.

Long stretches without such a start are read once, with the last `longest piece` positions in view. Two
pieces can be neighbours in a split exactly if their joint text splits into these two, so the last piece
before each position follows from the pieces before it. Whenever all paths back from the positions in
view pass through one boundary, the ids before it are final and are handed out.

Characters without a piece become byte pieces, which makes the round trip exact for every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from leakwise.llm.byte_arrays import Texts, ranges, slices
from leakwise.llm.unit_cache import UnitCache

BLANK = "▁"
#: Characters up to which a stretch is merged as a whole.
SHORT = 48
#: No piece: its score is below all others.
NO_PIECE = (float("-inf"), None)
#: Bytes of text, and ids, that a task works on at once; encoder and decoder often share an executor.
SLICE_BYTES, SLICE_IDS = 1 << 19, 1 << 17


class Vocabulary:
    """Pieces, scores and byte pieces of a SentencePiece model file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        self.scores: dict[str, tuple[float, int]] = {}
        self.surface = [b""] * len(processor)
        self.byte_ids = [0] * 256
        for i, piece in enumerate(map(processor.id_to_piece, range(len(processor)))):
            if processor.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.surface[i] = bytes([int(piece[1:-1], 16)])
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                text = piece.replace(BLANK, " ")
                self.scores[text] = (processor.get_score(i), i)
                self.surface[i] = text.encode()
        self.longest = max(map(len, self.scores), default=1)
        #: Whether two pieces stay as they are next to each other; with "" before it, whether a piece stays whole.
        self.fits = lru_cache(1 << 16)(lambda before, piece: self.merge(before + piece) == [*filter(None, (before, piece))])
        lengths = np.fromiter(map(len, self.surface), np.int64, len(self.surface))
        self.surface_lengths, self.surface_starts = lengths, np.cumsum(lengths) - lengths
        self.surface_bytes = np.frombuffer(b"".join(self.surface), np.uint8)

    def merge(self, text: str) -> list[str]:
        """The pieces of `text`, and its characters without a piece."""
        get, parts = self.scores.get, [*text]
        scores = [get(a + b, NO_PIECE)[0] for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > NO_PIECE[0]:
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = get(parts[i - 1] + parts[i], NO_PIECE)[0]
            if i < len(scores):
                scores[i] = get(parts[i] + parts[i + 1], NO_PIECE)[0]
        return parts

    def stream(self, text: str) -> Iterator[int]:
        """The ids of `text`, each as soon as it is certain."""
        if len(text) <= SHORT:
            yield from self._ids(self.merge(text))
            return
        done, longest = 0, self.longest
        # For each boundary, the last piece before it.
        last = {0: ""}
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - longest), end):
                piece = text[start:end]
                if (piece in self.scores or end - start == 1) and start in last and self.fits(last[start], piece):
                    last[end] = piece
                    break
            if end - done >= 3 * longest and end % longest == 0:
                alive = set(range(end - longest + 1, end + 1))
                while len(alive) > 1:
                    latest = max(alive)
                    alive.remove(latest)
                    alive.add(latest - len(last[latest]))
                (shared,) = alive
                if shared > done:
                    yield from self._ids(self._path(last, done, shared))
                    for gone in range(done, shared):
                        del last[gone]
                    done = shared
        yield from self._ids(self._path(last, done, len(text)))

    def _path(self, last: dict[int, str], start: int, end: int) -> list[str]:
        pieces = []
        while end > start:
            pieces.append(last[end])
            end -= len(last[end])
        return pieces[::-1]

    def _ids(self, pieces: list[str]) -> Iterator[int]:
        for piece in pieces:
            if piece in self.scores:
                yield self.scores[piece][1]
            else:
                yield from (self.byte_ids[b] for b in piece.encode())


@lru_cache(2)
def _loaded(model: bytes) -> tuple[Vocabulary, UnitCache]:
    vocabulary = Vocabulary(model)
    return vocabulary, UnitCache(lambda units: [list(vocabulary.stream(u.decode())) for u in units])


def _broadcast(context: SparkContext, model_path: str) -> Broadcast:
    with open(model_path, "rb") as file:
        return context.broadcast(file.read())


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id and `ids` (array of int) for each row of `docs`, from its `text`.

    As the format asks, a text is encoded with one blank before it. Null and empty texts have no
    ids. Repeated rows and null doc_ids are kept; other columns are ignored.
    """
    model = _broadcast(docs.sparkSession.sparkContext, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _loaded(model.value)[1]
        for batch, texts in slices(batches, "text", SLICE_BYTES):
            filled = np.diff(texts.offsets) > 0
            data = np.insert(texts.data, texts.offsets[:-1][filled], 0x20)
            texts = Texts(data, texts.offsets + np.concatenate([[0], np.cumsum(filled)]))
            cut = np.zeros(len(data) + 1, bool)
            cut[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20) | (data[1:] == 0x0A) | (data[:-1] == 0x0A)
            cut[texts.offsets[:-1]] = True
            starts = np.flatnonzero(cut[:-1])
            ids, counts = known.lookup(texts, starts, np.append(starts[1:], len(data))[: len(starts)])
            ends = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, texts.offsets)]
            arrays = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column(0), arrays], ["doc_id", "ids"])

    return docs.select(docs.doc_id.cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """`encoded` plus `text`, restored from `ids`. Null ids give a null text."""
    model = _broadcast(encoded.sparkSession.sparkContext, model_path)
    encoded = encoded.drop("text")

    def texts_of(words: Vocabulary, lists: pa.ListArray) -> pa.Array:
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        lengths = words.surface_lengths[ids] if len(ids) else np.zeros(0, np.int64)
        data = words.surface_bytes[ranges(words.surface_starts[ids], lengths)] if len(ids) else np.zeros(0, np.uint8)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        texts = [data[a + 1 : b].tobytes().decode() if b > a else "" for a, b in zip(ends[:-1], ends[1:])]
        return pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _loaded(model.value)[0]
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("ids"))
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            at = 0
            while at < len(batch):
                before = ends[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(ends, before + SLICE_IDS, "right")))
                part = batch.slice(at, to - at)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, texts_of(words, lists.slice(at, to - at))], [*batch.schema.names, "text"]
                )
                at = to

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("text", StringType())]))
