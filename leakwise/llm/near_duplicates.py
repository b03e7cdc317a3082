"""Groups of documents that are copies of one another or nearly so.

Exact copies are grouped by a digest first and go on as one text. Texts whose dart signatures agree
in a whole band meet in a bucket, and a link needs an exact weighted Jaccard similarity of the
shingles. Linked texts become one class.

Every member of a bucket is compared with its leader, the member that shares most buckets with
others. That joins most of a large group at a small cost per member. The texts of buckets that still hold
several classes are then compared in groups of bounded size, which return only the links that join classes.
No link within a bucket is lost, and no list of all its pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakwise.llm.byte_arrays import mix, slices
from leakwise.llm.components import connected_components
from leakwise.llm.dart_signatures import EMPTY, shingle_cells, signatures
from leakwise.session import checkpoint_root

#: 25 bands of 5 coordinates find a pair of similarity 0.8 with a probability above 0.9999.
BANDS, BAND_ROWS = 25, 5
#: Texts of one leader that are compared in one group; more are dealt out in pairs of blocks.
BLOCK = 1024


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def band_keys(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, `copy` (digest of the text) and `bands`, one key per band; none for a text without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, BAND_ROWS + 1)) | np.uint64(1)
        for batch, texts in slices(batches, "text"):
            found = signatures(*shingle_cells(texts, n), BANDS * BAND_ROWS)
            filled = found[:, 0] != EMPTY
            keys = (found[filled].reshape(-1, BANDS, BAND_ROWS) * factors).sum(2, dtype=np.uint64)
            keys = mix(keys + mix(np.arange(BANDS))).view(np.int64).ravel()
            bands = _lists(keys, np.concatenate([[0], np.cumsum(filled * BANDS)]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), bands], ["doc_id", "copy", "bands"])

    digest = F.md5(F.coalesce("text", F.lit("")))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest.alias("copy"), "text")
    return docs.mapInArrow(sign, "doc_id long, copy string, bands array<long>")


def _cells(docs: DataFrame, n: int) -> DataFrame:
    """doc_id and the cells of its shingles, shortened to 32 bits."""

    def list_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            cells, offsets = shingle_cells(texts, n)
            short = (cells >> np.uint64(32)).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(short, offsets)], ["doc_id", "cells"])

    return docs.select("doc_id", "text").mapInArrow(list_cells, "doc_id long, cells array<int>")


def _similar(pairs: DataFrame, cells: DataFrame, similarity: float) -> DataFrame:
    """Those of `pairs` (a, b) whose texts are similar."""
    common = F.size(F.array_intersect("cells", "others"))
    both = pairs.join(cells.withColumnRenamed("doc_id", "a"), "a").join(cells.toDF("b", "others"), "b")
    return both.where(common >= similarity * (F.size("cells") + F.size("others") - common)).select("a", "b")


def _with_leaders(members: DataFrame) -> DataFrame:
    """`members` (doc_id, band, size) with the leader of each band."""
    ranks = members.groupBy("doc_id").agg((-F.sum("size")).alias("rank"))
    leaders = members.join(ranks, "doc_id").groupBy("band").agg(F.min(F.struct("rank", "doc_id")).alias("first"))
    return members.join(leaders.select("band", F.col("first.doc_id").alias("leader")), "band")


def _unsettled(members: DataFrame, classes: DataFrame) -> DataFrame:
    """leader, doc_id and class of texts in buckets of several classes; in buckets of two, all is compared."""
    known = members.where("size > 2").join(classes, members.doc_id == classes.node, "left")
    known = known.select("band", "leader", "doc_id", F.coalesce("component", "doc_id").alias("class"))
    several = known.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    return known.join(several.select("band"), "band").where("doc_id != leader").select("leader", "doc_id", "class").distinct()


def _joining_links(classes: np.ndarray, cells: pa.ListArray, similarity: float) -> list[tuple[int, int]]:
    """Places of similar texts whose links join all classes that similar texts connect: fewer links than texts."""
    sizes = cells.value_lengths().to_numpy(zero_copy_only=False)
    heads = np.cumsum(sizes) - sizes
    _, codes = np.unique(cells.flatten().to_numpy(), return_inverse=True)
    links, open_, left = [], [], np.ones(len(classes), bool)
    while left.any():
        if not open_:
            open_ = [*np.flatnonzero(left & (classes == classes[left.argmax()]))]
            left[open_] = False
        one = open_.pop()
        has = np.zeros(len(codes), np.int32)
        has[codes[heads[one] : heads[one] + sizes[one]]] = 1
        common = np.add.reduceat(has[codes], heads)
        similar = np.flatnonzero(left & (common >= similarity * (sizes + sizes[one] - common)))
        links += [(one, other) for other in similar]
        joined = np.flatnonzero(left & np.isin(classes, classes[similar]))
        left[joined] = False
        open_ += [*joined]
    return links


def _links_between_classes(texts: DataFrame, cells: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of similar `texts` (leader, doc_id, class) of one leader that join all classes which similar ones connect.

    The texts of a leader are compared in one group, or in one for every two blocks if there are many.
    """

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        columns = [group.column(name).combine_chunks() for name in ("doc_id", "class", "cells")]
        ids = columns[0].to_numpy()
        pairs = np.array(_joining_links(columns[1].to_numpy(), columns[2], similarity), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    sizes = texts.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = texts.join(sizes, "leader").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("block != other or blocks = 1")
    dealt = dealt.select("leader", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc_id", "class")
    return dealt.join(cells, "doc_id").groupBy("leader", "low", "high").applyInArrow(compare, "a long, b long")


def _classes(members: DataFrame, cells: DataFrame, similarity: float) -> DataFrame:
    """node and component for every text that is linked to another one in its buckets.

    `members` has doc_id, band and size (of the bucket).
    """
    members = _with_leaders(members).checkpoint()
    pairs = members.where("doc_id != leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct()
    links = _similar(pairs, cells, similarity).checkpoint()
    classes = connected_components(links)
    texts = _unsettled(members, classes).checkpoint()
    found = _links_between_classes(texts, cells, similarity).checkpoint()
    return classes if found.isEmpty() else connected_components(links.union(found))


def near_duplicate_classes(docs: DataFrame, n: int = 5, similarity: float = 0.8) -> DataFrame:
    """doc_id and class_id, the smallest doc_id of its group, for each row of `docs` (doc_id, text).

    Texts without words (null, empty or blank) are near nothing and stay alone, and so do rows
    without a doc_id, whose class_id is null. Rows with the same doc_id share a class. Other columns
    are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    signed = band_keys(docs, n).checkpoint()
    filled = signed.where("doc_id is not null and size(bands) > 0")
    firsts = filled.groupBy("copy").agg(F.min("doc_id").alias("first"))
    texts = filled.join(firsts.select("copy", F.col("first").alias("doc_id")), ["copy", "doc_id"])
    buckets = texts.select("doc_id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = buckets.join(shared, "band").checkpoint()
    cells = _cells(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), n).checkpoint()

    classes = _classes(members, cells, similarity)
    result = signed.select("doc_id", "copy", F.size("bands").alias("filled")).join(firsts, "copy", "left")
    first = F.when(F.col("filled") > 0, F.col("first")).otherwise(F.col("doc_id"))
    result = result.select("doc_id", F.when(F.col("doc_id").isNotNull(), first).alias("first"))
    result = result.join(classes, result["first"] == classes.node, "left")
    return result.select("doc_id", F.coalesce("component", "first").alias("class_id"))


def keep_one_of_each(docs: DataFrame, n: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows of `docs` with the smallest doc_id of each near-duplicate class, all columns unchanged.

    Of rows with the same doc_id one stays. Rows without a doc_id all stay.
    """
    kept = near_duplicate_classes(docs, n, similarity).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))
