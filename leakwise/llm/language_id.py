"""Language of a text by string kernels.

The kernel of two texts is the number of distinct byte n-grams (n = 1 to 3) that both hold, divided
by the geometric mean of their own numbers: a blended-spectrum presence kernel. A bounded sample of
labelled texts is compared with a few landmark texts among them (Nyström), and one ridge regression
per language against the rest is solved on those values. The kernel is linear in the presence
vectors, so landmarks and regressions fold into one matrix, and a batch of texts is scored by one
matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakwise.llm.byte_arrays import Texts, rows_of, slices

ORDERS = 3
COLUMNS = 1 << 13
UNKNOWN = "und"
#: Texts scored in one matrix product.
BLOCK = 256

#: Letters in lower case; every other ASCII byte counts as a blank.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 32
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)


def presence(texts: Texts) -> np.ndarray:
    """One row per text with a 1 for each hashed n-gram in it."""
    data, rows = _FOLD[texts.data], rows_of(texts.offsets)
    found = np.zeros((len(texts), ORDERS * COLUMNS), np.float32)
    gram = np.zeros(len(data), np.uint32)
    for n in range(ORDERS):
        gram = gram[: len(data) - n] * np.uint32(257) + data[n:]
        inside = rows[: len(gram)] == rows[n:]
        column = (gram * np.uint32(2654435761)) >> np.uint32(19)
        found[rows[: len(gram)][inside], n * COLUMNS + column[inside].astype(np.int64)] = 1
    return found


def _unit(found: np.ndarray) -> np.ndarray:
    return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))


def has_letter(texts: Texts) -> np.ndarray:
    """Which texts hold a letter of any script."""
    ascii_letters = np.concatenate([[0], np.cumsum(_FOLD[texts.data] - 32 * (texts.data < 128) > 0)])
    found = (ascii_letters[texts.offsets[1:]] - ascii_letters[texts.offsets[:-1]]) > 0
    for i in np.flatnonzero(found):
        raw = texts.data[texts.offsets[i] : texts.offsets[i + 1]]
        if not (_FOLD[raw[raw < 128]] > 32).any():
            found[i] = any(map(str.isalpha, texts.raw(i).decode()))
    return found


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: Texts) -> np.ndarray:
        parts = [np.zeros((0, len(self.languages)), np.float32)]
        for at in range(0, len(texts), BLOCK):
            edges = texts.offsets[at : at + BLOCK + 1]
            part = Texts(texts.data[edges[0] : edges[-1]], edges - edges[0])
            parts.append(_unit(presence(part)) @ self.weights)
        return np.concatenate(parts)


def fit(samples: list[tuple[str, bytes]], n_landmarks: int, ridge: float) -> LanguageModel:
    """Solve the regressions from (language, packed presence bits) pairs."""
    languages = sorted({language for language, _ in samples})
    if not samples:
        return LanguageModel([UNKNOWN], np.zeros((ORDERS * COLUMNS, 1), np.float32))
    unpack = lambda rows: _unit(np.unpackbits(np.stack([np.frombuffer(samples[i][1], np.uint8) for i in rows]), axis=1).astype(np.float32))
    targets = np.array([[language == known for known in languages] for language, _ in samples], np.float64)
    landmarks = unpack(np.random.Generator(np.random.PCG64(7)).permutation(len(samples))[:n_landmarks])
    # Block by block, for the unpacked sample would fill the driver's memory.
    blocks = [range(at, min(at + BLOCK, len(samples))) for at in range(0, len(samples), BLOCK)]
    kernel = np.concatenate([unpack(rows) @ landmarks.T for rows in blocks]).astype(np.float64)
    own = (landmarks @ landmarks.T).astype(np.float64)
    left = kernel.T @ kernel + ridge * len(samples) * own + 1e-6 * len(samples) * np.eye(len(own))
    return LanguageModel(languages, (landmarks.T @ np.linalg.solve(left, kernel.T @ targets)).astype(np.float32))


def train(
    labelled: DataFrame, per_language: int = 800, n_landmarks: int = 400, ridge: float = 1e-4, max_languages: int = 500
) -> LanguageModel:
    """Learn from about `per_language` rows of each value of `lang` in `labelled` (doc_id, text, lang).

    Only the `max_languages` most frequent languages are learned. Rows with a null in one of the three columns teach nothing. Which rows are taken depends on
    their doc_id alone.
    """
    labelled = labelled.where("doc_id is not null and text is not null and lang is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("__size")).orderBy(F.desc("__size"), "lang").limit(max_languages)
    share = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.join(F.broadcast(sizes), "lang").where(share * F.col("__size") < per_language).select("lang", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            for at in range(0, len(texts), BLOCK):
                edges = texts.offsets[at : at + BLOCK + 1]
                bits = np.packbits(presence(Texts(texts.data[edges[0] : edges[-1]], edges - edges[0])) > 0, axis=1)
                packed = pa.array([row.tobytes() for row in bits], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, BLOCK), packed], ["lang", "bits"])

    rows = sample.mapInArrow(describe, "lang string, bits binary").collect()
    return fit(sorted((r["lang"], bytes(r["bits"])) for r in rows), n_landmarks, ridge)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` plus lang_pred and score (0 to 1); earlier columns of those names are replaced.

    A text that is null or has no letter gets `und` with score 0.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch, texts in slices(batches, "text"):
            scores = shared.value.scores(texts)
            known = has_letter(texts)
            best = np.where(known, scores.argmax(1), len(names) - 1)
            score = np.where(known, np.clip(scores.max(1), 0, 1), 0).astype(np.float64)
            columns = [*batch.columns, pa.array(names[best].tolist(), pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    schema = docs.limit(0).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(run, schema)


def fold_of(doc_id: Column, folds: int) -> Column:
    """A document's fold: the checksum of its id as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
