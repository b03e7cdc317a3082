"""Log-probabilities of texts under a log-bilinear neural model.

Every token belongs to one of `CLASSES` output classes. The end of a text and the most frequent words
have a class of their own; every other word falls into a class by its last letters. The model gives

    P(token | context) = P(class | context) * (count + 1) / (tokens + words + 1 of the class)

so its probabilities sum to one over all known words and one unknown word per class. The class part
is log-bilinear: the vectors of the last `CONTEXT` classes, weighted by position, add up to a
prediction, whose products with all class vectors pass through one normalised exponential.

Word counts come from all training texts. The vectors are trained by noise-contrastive estimation on
all of them too: in each round every task runs gradient steps over its own texts, and the results are
averaged, weighted by tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakwise.llm.byte_arrays import SLICE_BYTES, Texts, rows_of, slices, span_hashes
from leakwise.session import checkpoint_root

FREQUENT, ENDINGS = 223, 160
#: Class 0 is the end of a text, then the frequent words, then the endings.
CLASSES = 1 + FREQUENT + ENDINGS
CONTEXT, WIDTH = 5, 24
NOISE, STEP_TOKENS = 64, 2048
#: Tokens per matrix product in scoring, few enough for the processor's cache.
SCORED_TOKENS = 512
ROUNDS = 3
#: Words whose counts every task holds; the counts of rarer ones are joined.
SHARED_WORDS = 1 << 17
SLOTS = 1 << 20
END_WORD = 0


@dataclass
class WordTable:
    """Counts of the most frequent words, by hash, in a table that one look-up answers."""

    words: np.ndarray
    counts: np.ndarray

    def __post_init__(self) -> None:
        slots = (self.words & np.uint64(SLOTS - 1)).astype(np.int64)
        # Two words for one slot: the first, more frequent one has it, the other counts as rare.
        _, first = np.unique(slots, return_index=True)
        self.keys, self.values, self.ranks = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int32)
        self.keys[slots[first]], self.values[slots[first]], self.ranks[slots[first]] = self.words[first], self.counts[first], first

    def __reduce__(self):
        return WordTable, (self.words, self.counts)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0: not in the table) and frequency rank of each word."""
        slots = (words & np.uint64(SLOTS - 1)).astype(np.int64)
        known = self.keys[slots] == words
        return np.where(known, self.values[slots], 0), np.where(known, self.ranks[slots], SLOTS)


@dataclass
class Weights:
    """context: class vectors as context; place: weight of each position; target, bias: classes as output."""

    context: np.ndarray
    place: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [self.context, self.place, self.target, self.bias]

    @staticmethod
    def start(frequency: np.ndarray) -> Weights:
        random = np.random.Generator(np.random.PCG64(11))
        draw = lambda *shape: (0.1 * random.standard_normal(shape)).astype(np.float32)
        place = np.ones((CONTEXT, WIDTH), np.float32)
        return Weights(draw(CLASSES, WIDTH), place, draw(CLASSES, WIDTH), np.log(frequency).astype(np.float32))

    @staticmethod
    def unpack(flat: np.ndarray) -> Weights:
        shapes = [(CLASSES, WIDTH), (CONTEXT, WIDTH), (CLASSES, WIDTH), (CLASSES,)]
        parts = np.split(flat, np.cumsum([np.prod(s) for s in shapes])[:-1])
        return Weights(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def pack(self) -> np.ndarray:
        return np.concatenate([a.ravel() for a in self.arrays()])


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending number of each word, A-Z in lower case, and each text's offsets into them."""
    starts, ends, per = texts.words()
    codes = texts.codes(lower=True)
    last = span_hashes(codes, np.maximum(starts, ends - 3), ends) % np.uint64(ENDINGS)
    return np.maximum(span_hashes(codes, starts, ends), np.uint64(1)), last.astype(np.int32), per


def classes_of(ranks: np.ndarray, endings: np.ndarray, per: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of every token with an end after each text, and the position of each word among them."""
    texts = len(per) - 1
    at = np.arange(len(ranks)) + rows_of(per)
    classes = np.zeros(len(ranks) + texts, np.int32)
    classes[at] = np.where(ranks < FREQUENT, 1 + ranks, 1 + FREQUENT + endings)
    return classes, at


def contexts(classes: np.ndarray, per: np.ndarray) -> np.ndarray:
    """The classes before each token, nearest first; class 0 stands before a text."""
    lengths = np.diff(per) + 1
    place = np.arange(len(classes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    before = np.zeros((CONTEXT, len(classes)), np.int32)
    for i in range(CONTEXT):
        before[i, i + 1 :] = classes[: -i - 1]
        before[i, place <= i] = 0
    return before


def count_words(docs: DataFrame) -> DataFrame:
    """word (64-bit hash), ending and n for every distinct token of the texts, the end included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices(batches, "text", 4 * SLICE_BYTES):
            words, endings, _ = word_hashes(texts)
            words, first, counts = np.unique(words, return_index=True, return_counts=True)
            columns = (np.append(words, np.uint64(END_WORD)).view(np.int64), np.append(endings[first], -1), np.append(counts, len(texts)))
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(t)) for c, t in zip(columns, ("i8", "i4", "i8"))], ["word", "ending", "n"])

    counted = docs.select("text").mapInArrow(count, "word long, ending int, n long")
    return counted.groupBy("word", "ending").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame) -> tuple[WordTable, np.ndarray]:
    """The most frequent words, at most SHARED_WORDS, and their endings; found without sorting all."""
    level = F.floor(F.log2("n") * 16)
    sizes = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    room, least = SHARED_WORDS, None
    for row in sizes:
        room -= row["count"]
        if room < 0:
            break
        least = row["level"]
    if least is None:
        return WordTable(np.zeros(0, np.uint64), np.zeros(0, np.int64)), np.zeros(0, np.int64)
    found = counts.where((level >= least) & (F.col("word") != END_WORD)).select("word", "ending", "n").toPandas()
    found = found.sort_values(["n", "word"], ascending=[False, True])
    words = found.word.to_numpy(np.int64).view(np.uint64).copy()
    return WordTable(words, found.n.to_numpy(np.int64).copy()), found.ending.to_numpy(np.int64)


def nce_steps(weights: Weights, classes: np.ndarray, before: np.ndarray, frequency: np.ndarray, rate: float, memory: list, random) -> None:
    """Gradient steps over tokens in order, with noise classes drawn anew for each step."""
    offset = np.log(NOISE * frequency).astype(np.float32)
    edges = np.cumsum(frequency)[:-1]

    column = np.arange(WIDTH)

    def add(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The sum of the values of each class."""
        return np.bincount((rows[:, None] * WIDTH + column).ravel(), values.ravel(), CLASSES * WIDTH).reshape(CLASSES, WIDTH)

    for at in range(0, len(classes), STEP_TOKENS):
        true, past = classes[at : at + STEP_TOKENS], before[:, at : at + STEP_TOKENS]
        vectors = weights.context[past]
        guess = np.einsum("inw,iw->nw", vectors, weights.place)
        noise = np.searchsorted(edges, random.random(NOISE), "right")
        up = 1 / (1 + np.exp(np.clip((guess * weights.target[true]).sum(1) + weights.bias[true] - offset[true], -30, 30)))
        down = -1 / (1 + np.exp(-np.clip(guess @ weights.target[noise].T + weights.bias[noise] - offset[noise], -30, 30)))
        pull = up[:, None] * weights.target[true] + down @ weights.target[noise]
        target = add(true, up[:, None] * guess)
        np.add.at(target, noise, down.T @ guess)
        bias = np.bincount(true, up, CLASSES) + np.bincount(noise, down.sum(0), CLASSES)
        context = add(past.ravel(), (pull * weights.place[:, None]).reshape(-1, WIDTH))
        place = np.einsum("inw,nw->iw", vectors, pull)
        for value, gradient, seen in zip(weights.arrays(), (context, place, target, bias), memory):
            gradient = (gradient / len(true)).astype(np.float32)
            seen += gradient * gradient
            value += rate * gradient / (np.sqrt(seen) + 1e-6)


def _train_round(docs: DataFrame, weights: Weights, table, frequency: np.ndarray, rate: float) -> Weights:
    """One round of steps in every task over `docs`, and the mean of the results."""
    start = weights.pack()

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, tokens = Weights.unpack(start.copy()), 0
        memory, random = [np.full_like(a, 1e-6) for a in own.arrays()], np.random.Generator(np.random.PCG64(5))
        for _, texts in slices(batches, "text", 4 * SLICE_BYTES):
            words, endings, per = word_hashes(texts)
            classes, _ = classes_of(table.value.find(words)[1], endings, per)
            nce_steps(own, classes, contexts(classes, per), frequency, rate, memory, random)
            tokens += len(classes)
        if tokens:
            yield from _weighted(own.pack().astype(np.float64) * tokens, tokens)

    def _weighted(total: np.ndarray, tokens: int) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([tokens])], ["total", "tokens"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, tokens = np.zeros(len(start)), 0
        for batch in batches:
            for row in batch.to_pylist():
                total += np.frombuffer(row["total"])
                tokens += row["tokens"]
        if tokens:
            yield from _weighted(total, tokens)

    schema = "total binary, tokens long"
    results = docs.select("text").mapInArrow(steps, schema)
    # Added up in two steps, so that no task and not the driver gets the results of all tasks.
    results = results.repartition(F.col("tokens")).mapInArrow(add_up, schema)
    rows = results.repartition(16).mapInArrow(add_up, schema).collect()
    if not rows:
        return weights
    total = sum(np.frombuffer(bytes(r["total"])) for r in rows) / sum(r["tokens"] for r in rows)
    return Weights.unpack(total.astype(np.float32))


def class_log_probabilities(weights: Weights, classes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """log10 P(class | context) of each token, normalised over all classes."""
    found = np.empty(len(classes))
    scaled = [weights.context * place for place in weights.place]
    # The bias is one more column of the product. No score is above `top`, so none overflows.
    target = np.ascontiguousarray(np.column_stack([weights.target, weights.bias]).T)
    longest = np.sqrt((weights.target**2).sum(1)).max()
    guess = np.ones((SCORED_TOKENS, WIDTH + 1), np.float32)
    scores = np.empty((SCORED_TOKENS, CLASSES), np.float32)
    for at in range(0, len(classes), SCORED_TOKENS):
        true, past = classes[at : at + SCORED_TOKENS], before[:, at : at + SCORED_TOKENS]
        n = len(true)
        guess[:n, :WIDTH] = scaled[0][past[0]]
        for vectors, classes_before in zip(scaled[1:], past[1:]):
            guess[:n, :WIDTH] += vectors[classes_before]
        part = np.matmul(guess[:n], target, out=scores[:n])
        top = longest * np.sqrt((guess[:n, :WIDTH] ** 2).sum(1).max()) + weights.bias.max()
        if top > 80:
            part -= part.max(1, keepdims=True)
        own = part[np.arange(n), true]
        found[at : at + n] = own - np.log(np.exp(part, out=part).sum(1))
    return found / np.log(10)


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of `docs` (doc_id, text) with a model learned from the texts of `training`.

    Returns doc_id, n_tokens, n_known (tokens that training holds), train_tokens, base_score (log10
    probability under add-one word counts) and score (log10 probability under the model). The end
    of a text counts as a token, so null and empty texts have one. Repeated rows and null doc_ids
    are kept; other columns are ignored. Without training texts every token is unknown.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    context = spark.sparkContext
    counts = count_words(training).checkpoint()
    sums = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    n_all, n_words = int(sums.n.sum()), int(sums.words.sum())
    words, word_endings = _frequent(counts)
    table = context.broadcast(words)

    n_texts = int(sums.n[sums.ending < 0].sum())
    sizes = np.zeros((ENDINGS, 2), np.int64)
    by_ending = sums[sums.ending >= 0]
    sizes[by_ending.ending.to_numpy(np.int64)] = by_ending[["n", "words"]].to_numpy(np.int64)
    # Words with a class of their own are not part of their ending's class.
    frequent = np.zeros(FREQUENT, np.int64)
    own = np.flatnonzero(words.find(words.words[:FREQUENT])[1] == np.arange(min(FREQUENT, len(words.words))))
    frequent[own] = words.counts[own]
    np.subtract.at(sizes, word_endings[own], np.stack([frequent[own], np.ones_like(own)], 1))
    frequency = np.concatenate([[n_texts], frequent, sizes[:, 0]]) + 1.0
    frequency /= frequency.sum()
    ending_log = np.log10(sizes.sum(1) + 1.0)
    base_log = np.log10(n_all + n_words + 1.0)

    weights = Weights.start(frequency)
    for number in range(ROUNDS):
        part = training.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == number)
        weights = _train_round(part, weights, table, frequency, 0.1 / (1 + number))
    model = context.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text", 4 * SLICE_BYTES):
            words, endings, per = word_hashes(texts)
            found, ranks = table.value.find(words)
            classes, at = classes_of(ranks, endings, per)
            model_log = class_log_probabilities(model.value, classes, contexts(classes, per))
            rows = rows_of(per)
            known_log = np.log10(found + 1.0)
            shared = ranks >= FREQUENT
            add = lambda values, keep=slice(None): np.bincount(rows[keep], values[keep], len(texts))
            tokens = np.diff(per) + 1
            token_rows = np.repeat(np.arange(len(texts)), tokens)
            total = np.bincount(token_rows, model_log, len(texts)) + add(known_log - ending_log[endings], shared)
            base = add(known_log) + np.log10(n_texts + 1.0) - tokens * base_log
            rare = found == 0
            ends = np.concatenate([[0], np.cumsum(rare)])[per].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(words[rare].view(np.int64)))
            known = (add(~rare * 1.0) + (n_texts > 0)).astype(np.int64)
            columns = [batch.column(0), *map(pa.array, (tokens, known, base, total)), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    scored = docs.select(docs.doc_id.cast("long").alias("doc_id"), "text").mapInArrow(score, schema)
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts.select("word", "n"), "word")
        .groupBy("row")
        .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    )
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
