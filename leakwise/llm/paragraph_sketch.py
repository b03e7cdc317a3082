"""Fingerprints that tell how many paragraphs two texts share, without keeping the paragraphs.

A fingerprint is an invertible Bloom lookup table. Each distinct paragraph digest is added to one
cell in each of three rows; a cell holds how many digests it got, their exclusive-or, and that of
their checksums. Subtracting the tables of two texts cancels what both have. A cell with one digest
left then gives it away, taking it out of its other cells may free more, and once all cells are
empty the difference is known.

One table of 24 cells can give back about 15 digests. When more differ, the digests are dealt into
a larger table, made of such small tables side by side. A small table that can't be emptied, mostly as
two of its digests share all their cells, is dealt anew into 4 tables, then 16, and so on. All of it
consists of column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakwise.session import checkpoint_root

ROWS, ROW_CELLS = 3, 8
#: Passes over a table; one that is not empty by then counts as failed.
PASSES = 10
#: Digests that a small table of a larger one gets on average.
LOAD = 8
#: Times that a failed small table is dealt anew, into four times as many tables each time.
RETRIES = 5

#: Neighbouring ids whose documents are brought together.
SPAN = 64

#: One bit for each cell of a small table.
BITS = [1 << cell for cell in range(ROWS * ROW_CELLS)]


def _shifted(key: Column, bits: int) -> Column:
    return F.call_function("shiftrightunsigned", key, F.lit(bits))


def _cells_of(key: Column) -> Column:
    """The bits of a digest's cells, one in each row; each row looks at other bits of the digest."""
    bits = [F.call_function("shiftleft", F.lit(1 << row * ROW_CELLS), F.pmod(_shifted(key, 9 * row), F.lit(ROW_CELLS)).cast("int")) for row in range(ROWS)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])


def _digest(n: Column, key: Column) -> Column:
    """A digest with its sign, checksum and cells."""
    return F.struct(n.alias("n"), key.alias("key"), F.hash(key).alias("check"), _cells_of(key).alias("cells"))


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of a text's lines, each with its cells and checksum; a line is cut after each sentence."""
    parts = F.filter(F.split(text, r"\n|(?<=[.!?]) "), lambda part: part != "")
    keys = F.array_distinct(F.transform(parts, lambda part: F.xxhash64(part)))
    return F.transform(keys, lambda key: _digest(F.lit(1), key))


def _cell(n: Column, key: Column, check: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), key.alias("key"), check.alias("check"))


def _in_cell(digests: Column, bit: Column) -> Column:
    return F.filter(digests, lambda digest: digest.cells.bitwiseAND(bit) != 0)


def table(digests: Column) -> Column:
    """The cells of a small table with all `digests`."""
    none = _cell(F.lit(0), F.lit(0).cast("long"), F.lit(0))
    add = lambda sums, one: _cell(sums.n + one.n, sums.key.bitwiseXOR(one.key), sums.check.bitwiseXOR(one.check))
    return F.transform(F.array(*map(F.lit, BITS)), lambda bit: F.aggregate(_in_cell(digests, bit), none, add))


def _take_out(cells: Column, found: Column) -> Column:
    """`cells` without the digests that `found` holds, each with the sign of its text in n."""
    take = lambda left, one: _cell(left.n - one.n, left.key.bitwiseXOR(one.key), left.check.bitwiseXOR(one.check))
    return F.zip_with(cells, F.array(*map(F.lit, BITS)), lambda cell, bit: F.aggregate(_in_cell(found, bit), cell, take))


def _let(value: Column, use) -> Column:
    """use(value) with `value` worked out once."""
    return F.transform(F.array(value), use)[0]


def differing(mine: Column, other: Column) -> Column:
    """Number of digests in only one of two tables' sets, or null if they can't be recovered."""
    return recovered(F.zip_with(mine, other, lambda a, b: _cell(a.n - b.n, a.key.bitwiseXOR(b.key), a.check.bitwiseXOR(b.check))))


def recovered(left: Column) -> Column:
    """Number of digests that a difference of tables gives back, or null if it can't be emptied."""

    def peel(state: Column, _: Column) -> Column:
        pure = F.array_distinct(F.filter(state.cells, lambda cell: (F.abs(cell.n) == 1) & (cell.check == F.hash(cell.key))))
        found = F.transform(pure, lambda cell: _digest(cell.n, cell.key))
        state_of = lambda cells, n, stuck: F.struct(cells.alias("cells"), n.alias("found"), stuck.alias("stuck"))
        # The last pass finds nothing and leaves the cells as they are.
        step = lambda out: F.when(F.size(out) == 0, state_of(state.cells, state.found, F.lit(True))).otherwise(
            state_of(_take_out(state.cells, out), state.found + F.size(out), F.lit(False))
        )
        return F.when(state.stuck, state).otherwise(_let(found, step))

    start = F.struct(left.alias("cells"), F.lit(0).alias("found"), F.lit(False).alias("stuck"))
    is_empty = lambda state: ~F.exists(state.cells, lambda cell: (cell.n != 0) | (cell.key != 0))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PASSES)), start, peel, lambda state: F.when(is_empty(state), state.found))


def _dealt_anew(digests: Column) -> Column:
    """Number of digests that don't cancel, from ever more small tables and new cells each time."""

    def deal(attempt: Column) -> Column:
        tables = F.pow(F.lit(4), attempt).cast("int")
        again = F.transform(digests, lambda one: _digest(one.n, F.xxhash64(one.key, attempt)))
        own = lambda sets, number: F.filter(sets, lambda one: F.pmod(_shifted(one.key, 44), tables) == number)
        add = lambda sets: F.aggregate(F.sequence(F.lit(0), tables - 1), F.lit(0), lambda total, i: total + recovered(table(own(sets, i))))
        return _let(again, add)

    attempts = F.sequence(F.lit(1), F.lit(RETRIES))
    return F.aggregate(attempts, F.lit(None).cast("int"), lambda done, attempt: F.when(done.isNotNull(), done).otherwise(deal(attempt)))


def _differing_in_larger(mine: Column, other: Column, side: Column) -> Column:
    """As `differing`, with the digests dealt over side * side small tables, each of them retried on its own."""
    numbers = F.sequence(F.lit(0), side - 1)
    own = lambda digests, shift, number: F.filter(digests, lambda one: F.pmod(_shifted(one.key, shift), side) == number)

    def one(digests: Column) -> Column:
        return F.when(F.size(digests) < 2, F.size(digests)).otherwise(F.coalesce(recovered(table(digests)), _dealt_anew(digests)))

    def row(digests: Column) -> Column:
        return F.aggregate(numbers, F.lit(0), lambda total, j: total + _let(own(digests, 44, j), one))

    # Adding the other text's digests with a negative sign subtracts its table.
    taken = F.transform(other, lambda d: F.struct((-d.n).alias("n"), d.key, d.check, d.cells))
    deal = lambda digests: F.aggregate(numbers, F.lit(0), lambda total, i: total + _let(own(digests, 30, i), row))
    return _let(F.concat(mine, taken), deal)


def likeness(mine: Column, other: Column, my_table: Column, other_table: Column) -> Column:
    """Shared digests among all digests of two sets (0 to 1), by their tables; 1 if both are empty."""
    total = F.size(mine) + F.size(other)
    side = F.ceil(F.sqrt(total / LOAD)).cast("int")
    exact = F.size(F.array_except(mine, other)) + F.size(F.array_except(other, mine))
    differ = F.coalesce(
        F.when(F.abs(F.size(mine) - F.size(other)) <= ROWS * ROW_CELLS, differing(my_table, other_table)),
        _differing_in_larger(mine, other, side),
        # A small table failed six times, which next to never happens.
        exact,
    )
    return F.when(total == 0, 1.0).otherwise(_let(differ, lambda d: (total - d) / (total + d)))


def fingerprint(cells: Column) -> Column:
    """A table as text: count, digests and checksums of each cell in hexadecimal."""
    return F.array_join(F.transform(cells, lambda c: F.concat_ws(".", F.hex(c.n), F.hex(c.key), F.hex(c.check))), " ")


def _readers(spans: DataFrame) -> DataFrame:
    """For each span, the `reader` whose smallest document comes just before the span's largest; the last one's is the first."""
    checkpoint_root(spans.sparkSession)
    # Rows are numbered within each sorted partition; what lies before a partition is added.
    spans = spans.distinct().orderBy(F.desc("span")).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part, place = F.expr("at >> 33").alias("part"), F.expr("at & ((1L << 33) - 1)")
    sizes = spans.groupBy(part).count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per sorted partition.
    sizes = sizes.select("part", before.alias("before"), F.sum("count").over(Window.partitionBy()).alias("all"))
    ranked = spans.select("span", part, place.alias("place")).join(sizes, "part")
    ranked = ranked.select("span", (F.col("before") + F.col("place")).alias("rank"), "all")
    readers = ranked.select(F.col("span").alias("reader"), F.pmod(F.col("rank") + 1, F.col("all")).alias("rank"))
    return ranked.join(readers, "rank").select("span", "reader")


def with_next_text(docs: DataFrame) -> DataFrame:
    """doc_id, text and next_text, that of the next smaller doc_id; after the smallest comes the largest.

    Null texts become empty. A row without a doc_id has an empty next text. Of several rows with the
    next doc_id, the greatest text counts. Texts are shuffled into spans of `SPAN` ids. Each task also passes on
    the text of the largest id that it reads of a span: few texts, if documents are stored by doc_id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    known = docs.where("doc_id is not null").withColumn("span", F.floor(F.col("doc_id") / SPAN))
    newest = F.max(F.struct("doc_id", "text"))
    smaller = Window.partitionBy("span").orderBy("doc_id").rangeBetween(Window.unboundedPreceding, -1)
    borders = known.groupBy("span").agg(newest.getField("text").alias("border")).join(_readers(known.select("span")), "span")
    borders = borders.select(F.col("reader").alias("span"), "border")
    found = known.withColumn("inside", newest.over(smaller).getField("text")).join(borders, "span", "left")
    found = found.select("doc_id", "text", F.coalesce("inside", "border").alias("next_text"))
    return found.unionByName(docs.where("doc_id is null").withColumn("next_text", F.lit("")))


def compare_versions(pairs: DataFrame, versions: list[str]) -> DataFrame:
    """Fingerprints of `text` and of each text column in `versions`, and how like they are to it.

    Adds `fingerprint`, and `<version>_fingerprint` and `<version>_likeness` for each version. The
    texts themselves are left out of the result, and so are columns of `pairs` with the name of an added
    one. Null texts count as empty, and repeated rows are kept.
    """
    names = ["text", *versions]
    added = {"fingerprint", *(f"{name}_{kind}" for name in versions for kind in ("fingerprint", "likeness"))}
    rest = [c for c in pairs.columns if c not in names and c not in added]
    sets = pairs.select(*rest, *(paragraph_digests(F.coalesce(name, F.lit(""))).alias(f"__{name}_set") for name in names))
    tables = sets.withColumns({f"__{name}_table": table(F.col(f"__{name}_set")) for name in names})
    new = [fingerprint(F.col("__text_table")).alias("fingerprint")]
    for name in versions:
        columns = (F.col(f"__{n}_{kind}") for kind in ("set", "table") for n in ("text", name))
        new += [fingerprint(F.col(f"__{name}_table")).alias(f"{name}_fingerprint"), likeness(*columns).alias(f"{name}_likeness")]
    return tables.select(*rest, *new)
