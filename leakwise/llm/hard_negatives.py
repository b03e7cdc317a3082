"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives are.

Candidates are found by Fagin's threshold algorithm, for many anchors at once. A block of candidates is
sorted along every dimension, and these lists are read from both ends. What turns up is scored in full, by
one matrix product for all anchors. The last values read bound the score of all that has not turned up,
and an anchor is done once that bound lies below the last place of its results, or below all scores that
a result may have.

Anchors and candidates are dealt out in groups. Each pair of groups meets in one task, which holds a bounded
number of both. Results are merged by score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakwise.session import checkpoint_root

#: Candidates in a block and anchors that search it at once, and the most of such blocks and sets in a task.
BLOCK, ANCHORS, MOST_BLOCKS, MOST_SETS = 4096, 512, 32, 64
#: Parts into which the candidates are dealt at least, if they fill as many blocks, to keep many cores busy.
SPREAD = 32
#: Entries read from each end of a list at first; then four times as many.
FIRST_DEPTH = 16
NO_LIMIT = 1 << 62
FOUND = "anchor_id long, window long, rank int, other_id long, score long"


class Vectors:
    """Rows with vec_id, label and a vector of `size` numbers."""

    def __init__(self, rows: pa.Table, size: int):
        self.ids, self.labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
        self.vectors = rows.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size)


class Results:
    """For each anchor the k highest scores within its limits, smaller ids first among equals.

    Limits are in hundredths of a score.
    """

    def __init__(self, anchors: Vectors, low: np.ndarray, high: np.ndarray, k: int, same_label: bool):
        self.anchors, self.k, self.same_label = anchors, k, same_label
        #: No score below `least` can enter any more.
        self.least, self.most = -(-low // 100), high // 100
        self.rows, self.ids, self.scores = (np.zeros(0, np.int64) for _ in range(3))
        self.places = self.rows

    def search(self, block: Vectors) -> None:
        """Take in all vectors of `block` that can enter."""
        n, depth = len(block.ids), 0
        lists = np.argsort(block.vectors, axis=0, kind="stable")
        seen, left = np.zeros(n, bool), np.arange(len(self.least))
        while len(left) and not seen.all():
            depth = min(n, max(FIRST_DEPTH, depth * 4))
            new = np.zeros(n, bool)
            new[lists[:depth]] = new[lists[n - depth :]] = True
            new &= ~seen
            seen |= new
            self._offer(left, block, np.flatnonzero(new))
            lowest, highest = (np.take_along_axis(block.vectors, lists[[at]], 0)[0] for at in (depth - 1, n - depth))
            anchors = self.anchors.vectors[left]
            # Negative components prefer small values.
            bounds = np.maximum(anchors, 0) @ highest + np.minimum(anchors, 0) @ lowest
            left = left[bounds >= self.least[left]]

    def _offer(self, rows: np.ndarray, block: Vectors, others: np.ndarray) -> None:
        scores = self.anchors.vectors[rows] @ block.vectors[others].T
        fits = (scores >= self.least[rows, None]) & (scores <= self.most[rows, None])
        row, other = np.nonzero(fits)
        scores, row, other = scores[row, other].astype(np.int64), rows[row], others[other]
        fits = (self.anchors.labels[row] == block.labels[other]) == self.same_label
        fits &= self.anchors.ids[row] != block.ids[other]
        row, ids, scores = (
            np.append(a, b[fits]) for a, b in ((self.rows, row), (self.ids, block.ids[other]), (self.scores, scores))
        )
        order = np.lexsort((ids, -scores, row))
        places = np.arange(len(row)) - np.searchsorted(row[order], row[order])
        order, self.places = order[places < self.k], places[places < self.k]
        self.rows, self.ids, self.scores = row[order], ids[order], scores[order]
        last = self.places == self.k - 1
        self.least[self.rows[last]] = self.scores[last]


def _search(anchors: DataFrame, vectors: DataFrame, n_vectors: int, n_anchors: int, size: int, k: int, same_label: bool) -> DataFrame:
    """The first k vectors for each row of `anchors`, as FOUND; it has vec_id, label, vector, window, low and high."""
    n_blocks = max(1, -(-n_vectors // BLOCK))
    n_parts = max(min(n_blocks, SPREAD), -(-n_blocks // MOST_BLOCKS))
    n_groups = max(1, -(-n_anchors // (ANCHORS * MOST_SETS)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Each group of anchors meets each part of the candidates once. Both sides are shuffled: as a join,
    # Spark might broadcast the repeated anchors, whose size it does not foresee.
    anchors = anchors.withColumn("group", dealt(n_groups)).withColumn("part", each(n_parts))
    vectors = vectors.select("vec_id", "label", "vector", dealt(n_parts).alias("part"), each(n_groups).alias("group"))
    # Columns of its own: Spark loses those that both sides of a cogroup take from one table.
    vectors = vectors.toDF(*vectors.columns)

    def search(asking: pa.Table, others: pa.Table) -> pa.Table:
        blocks = [Vectors(others.slice(at, BLOCK), size) for at in range(0, len(others), BLOCK)]
        found = []
        for at in range(0, len(asking), ANCHORS):
            some = asking.slice(at, ANCHORS)
            window, low, high = (some.column(name).to_numpy() for name in ("window", "low", "high"))
            results = Results(Vectors(some, size), low, high, k, same_label)
            for block in blocks:
                results.search(block)
            rows = results.rows
            found.append((results.anchors.ids[rows], window[rows], results.places + 1, results.ids, results.scores))
        columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 5
        names = [column.split()[0] for column in FOUND.split(", ")]
        return pa.table({name: pa.array(c.astype(np.int32) if name == "rank" else c) for name, c in zip(names, columns)})

    tiles = anchors.groupBy("group", "part").cogroup(vectors.groupBy("group", "part"))
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "other_id")
    return tiles.applyInArrow(search, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def whole_vectors(vectors: DataFrame, is_anchor: Column, scale: int = 256) -> DataFrame:
    """vec_id, label, `vector` (each component x as floor(scale * x)) and is_anchor, one row per vec_id.

    Rows without a vec_id, label or vector, or with a component that is null or not finite, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    row = F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    return kept.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: int = 256,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    `vectors` has vec_id, label and embedding; `is_anchor` picks the anchors. Scores are inner products
    of whole components (see `whole_vectors`), exact up to 2^53. An anchor's positives are the
    `n_positives` other rows of its label with the highest scores. The negatives of a positive are the first
    `n_negatives` rows of other labels that have `least_percent` to `most_percent` of its score. Smaller
    vec_ids come first among equal scores. A vector shorter than others counts as filled up with zeros.
    Of rows that repeat a vec_id, the one with the smallest label and vector counts. Other columns are
    ignored; an empty table gives an empty one.
    """
    checkpoint_root(vectors.sparkSession)
    rows = whole_vectors(vectors, is_anchor, scale).checkpoint()
    found = rows.agg(F.count("*").alias("n"), F.count_if("is_anchor").alias("anchors"), F.max(F.size("vector")).alias("size")).first()
    size = max(found["size"] or 0, 1)
    zeros = F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector"))
    rows = rows.withColumn("vector", F.concat("vector", zeros))

    anchors = rows.where("is_anchor").drop("is_anchor")
    limits = lambda window, low, high: [c.cast("long").alias(n) for c, n in ((window, "window"), (low, "low"), (high, "high"))]
    any_score = anchors.select("*", *limits(F.lit(0), F.lit(-NO_LIMIT), F.lit(NO_LIMIT)))
    positives = _search(any_score, rows, found["n"], found["anchors"], size, n_positives, True).checkpoint()

    score = F.col("score")
    between = positives.select(F.col("anchor_id").alias("vec_id"), *limits(F.col("other_id"), score * least_percent, score * most_percent))
    negatives = _search(anchors.join(between, "vec_id"), rows, found["n"], found["anchors"] * n_positives, size, n_negatives, False)
    positives = positives.select("anchor_id", F.col("other_id").alias("positive_id"), score.alias("positive_score"))
    negatives = negatives.select(
        "anchor_id", F.col("window").alias("positive_id"), "rank", F.col("other_id").alias("negative_id"), score.alias("negative_score")
    )
    return negatives.join(positives, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
