"""Run priority: impact, frequency, trend and preventability scores, and the priority level.

The trend score is a least-squares slope of `total_leakage` over the runs of the run's
machine-product pair. Two windows are offered:

* ``lookahead`` (the default score): the pair's runs dated on or after the run's date minus 90
  days, with no upper bound, numbered by ascending run_id.
* ``trailing``: the pair's runs dated within the 90 days up to the run's date, numbered by date
  then run_id, leaving out runs with null leakage.

Both depend on a run only through its (pair, day), so the job builds one statistics row per
(pair, day) and joins it back once. For positions x = 0..n-1 and T = sum(x * y):

    slope = (T - (n - 1) / 2 * sum(y)) / (n * (n^2 - 1) / 12)

T needs each run's rank by run_id inside the window, which changes with every cutoff. It is
assembled from counts per day. Number the runs of a pair 0, 1, 2, ... by run_id. Two of them first
differ at exactly one bit b of that number, where they share `block = number >> (b + 1)` and the
earlier one has bit b clear and the later one has it set. So T over a window = sum over (b, block)
of [count of bit-clear runs] x [leakage of bit-set runs], both restricted to the window.

A pair may hold a large share of all runs, so it is numbered in two steps. The range of run_id is
cut into `ID_SPANS` equal spans. Runs are first numbered inside their pair and span, which takes one
shuffle of the runs, and summed to one row per (pair, span, day). Those rows go to their pair in a
second shuffle, where the spans are numbered in turn. Tasks sort their rows and pass through them group
by group, one bit level at a time, so they never hold a row once per level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakwise.config import PRIORITY_LEVELS, PriorityConfig
from leakwise.functions.columns import nan_to_null

PAIR = ("machine_id", "product_id")
#: Equal parts of the range of run_id. One pair has at most so many rows a day in the second step,
#: and in the first a task gets at most one part's runs of a pair at a time.
ID_SPANS = 4096
#: Rows that a task sums at once, unless one group has more.
ROWS_AT_ONCE = 100_000
_UNBOUNDED = Window.unboundedPreceding


def _id_bounds(runs: DataFrame, floor: Column | None, ceiling: Column | None):
    if floor is None or ceiling is None:
        bounds = runs.agg(F.struct(F.min("run_id").alias("lo"), F.max("run_id").alias("hi"))).scalar()
        floor = bounds.getField("lo") if floor is None else floor
        ceiling = bounds.getField("hi") if ceiling is None else ceiling
    return floor, ceiling


def _products(part: np.ndarray, order: np.ndarray, taken: np.ndarray, sy: np.ndarray) -> np.ndarray:
    """Per row, its products with the rows above it that are in the same part.

    A product is the `taken` of the row that is earlier in `order` times the `sy` of the later one. Rows
    that are equal in `order` have none. `part` gives the first row of each row's part; parts are contiguous.
    """
    by_order = np.lexsort((order, part))
    ranked, parts = order[by_order], part[by_order]
    steps = np.cumsum(np.append(0, ranked[1:] != ranked[:-1]))
    place = np.empty(len(part), np.int64)
    place[by_order] = steps - steps[parts]
    starts = np.flatnonzero(part == np.arange(len(part)))
    last = np.repeat(np.maximum.reduceat(place, starts), np.diff(np.append(starts, len(part))))

    products, bit, rows = np.zeros(len(part)), 0, np.flatnonzero(last)
    while len(rows):
        later = (place[rows] >> bit) & 1 == 1
        # No part has more blocks than rows, so these numbers are unique.
        block = part[rows] + (place[rows] >> (bit + 1))
        sides = pd.DataFrame({"taken": np.where(later, 0, taken[rows]), "sy": np.where(later, sy[rows], 0.0)})
        above = sides.groupby(block).cumsum()
        products[rows] += np.where(later, sy[rows] * above["taken"], taken[rows] * above["sy"])
        bit += 1
        rows = rows[last[rows] >> bit > 0]
    return products


def _whole_groups(batches: Iterator[pa.RecordBatch], group: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in tables that hold whole groups, with a flag at the first row of each group."""
    held, n_held = [], 0

    def firsts(table: pa.Table) -> np.ndarray:
        keys = [table.column(c).to_numpy() for c in group]
        return np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0))

    for batch in batches:
        held, n_held = [*held, batch], n_held + len(batch)
        if n_held >= ROWS_AT_ONCE and len(batch):
            table = pa.Table.from_batches(held)
            first = firsts(table)
            end = int(np.flatnonzero(first)[-1])
            if end:
                yield table.slice(0, end), first[:end]
            held, n_held = table.slice(end).to_batches(), 0
    if sum(map(len, held)):
        table = pa.Table.from_batches(held)
        yield table, firsts(table)


def _sum_ordered(rows: DataFrame, group: list[str], order: str, mode: str) -> DataFrame:
    """Sum `rows` to one per (group, day), adding to `dt` the products of rows in different places.

    Places follow `order` inside each group; rows that are equal in it share one. `rows` has day,
    n_all (runs), n_day (runs with leakage), sy (their leakage), taken (runs that hold a position)
    and dt, the products counted so far. A product is the earlier row's `taken` times the later
    one's `sy`. In lookahead mode it counts for the older of the two days; in trailing mode only
    products within a day are added, as whole days are put in order afterwards.
    """
    sums = ["n_all", "n_day", "sy", "dt"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in _whole_groups(batches, group):
            day, places, taken, sy = (table.column(c).to_numpy() for c in ("day", order, "taken", "sy"))
            new_day = first | np.append(True, day[1:] != day[:-1])
            part = np.maximum.accumulate(np.where(first if mode == "lookahead" else new_day, np.arange(len(day)), 0))
            values = {c: table.column(c).to_numpy() for c in sums}
            values["dt"] = values["dt"] + _products(part, places, taken, sy)
            at = np.flatnonzero(new_day)
            columns = [table.column(c).to_numpy()[at] for c in (*group, "day")]
            columns += [np.add.reduceat(values[c], at) for c in sums]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*group, "day", *sums])

    # Newest day first, so that of two runs the one on the older day finds the other above it.
    ready = rows.repartition(*group).sortWithinPartitions(*group, F.desc("day"), order)
    return ready.mapInArrow(add_up, rows.select(*group, "day", *sums).schema)


def _day_sums(runs: DataFrame, floor: Column, ceiling: Column, mode: str) -> DataFrame:
    """Per (pair, day): n_all, n_day, sy and dt, as `_sum_ordered` gives them."""
    taken = F.col("n_all") if mode == "lookahead" else F.col("n_day")
    leak = nan_to_null(F.col("total_leakage"))
    width = F.floor((ceiling - floor) / ID_SPANS) + 1
    rows = runs.dropna(subset=[*PAIR, "run_id", "date"]).select(
        *PAIR,
        "run_id",
        F.unix_date("date").alias("day"),
        F.floor((F.col("run_id") - floor) / width).alias("span"),
        F.lit(1).cast("long").alias("n_all"),
        leak.isNotNull().cast("long").alias("n_day"),
        F.coalesce(leak, F.lit(0.0)).alias("sy"),
        F.lit(0.0).alias("dt"),
    )
    spans = _sum_ordered(rows.withColumn("taken", taken), [*PAIR, "span"], "run_id", mode)
    return _sum_ordered(spans.withColumn("taken", taken), list(PAIR), "span", mode)


def _slope(t: Column, n: Column, sy: Column) -> Column:
    nd = n.cast("double")
    return (t - (nd - 1.0) / 2.0 * sy) / (nd * (nd * nd - 1.0) / 12.0)


def trend_stats(
    runs: DataFrame,
    cfg: PriorityConfig = PriorityConfig(),
    mode: str = "lookahead",
    id_floor: Column | None = None,
    id_ceiling: Column | None = None,
) -> DataFrame:
    """One row per (machine_id, product_id, day): trend_n, trend_slope and pair_runs.

    `runs` needs run_id, machine_id, product_id, date and total_leakage; rows that lack one of the first
    four are left out. `day` is `unix_date(date)`. `id_floor` / `id_ceiling` may bound run_id from outside (for example from
    the raw log, which is cheaper than re-deriving the input); by default they are scalar
    subqueries over `runs`.
    """
    if mode not in ("lookahead", "trailing"):
        raise ValueError(f"unknown trend mode {mode!r}")
    floor, ceiling = _id_bounds(runs, id_floor, id_ceiling)
    days = cfg.trend_days
    stats = _day_sums(runs, floor, ceiling, mode)
    pair_w = Window.partitionBy(*PAIR)

    if mode == "lookahead":
        # Cutoff day - 90 onward: in ascending -day order that is everything up to -day + 90.
        win = Window.partitionBy(*PAIR).orderBy(F.col("_neg")).rangeBetween(_UNBOUNDED, days)
        stats = stats.withColumn("_neg", -F.col("day")).select(
            *PAIR,
            "day",
            F.sum("n_all").over(win).alias("trend_n"),
            F.sum(F.col("n_all") - F.col("n_day")).over(win).alias("_nulls"),
            F.sum("sy").over(win).alias("_sy"),
            F.sum("dt").over(win).alias("_t"),
            F.sum("n_all").over(pair_w).alias("pair_runs"),
        )
        ok = (F.col("trend_n") >= cfg.trend_min_rows) & (F.col("_nulls") == 0)
        slope = F.when(ok, _slope(F.col("_t"), F.col("trend_n"), F.col("_sy")))
        return stats.select(*PAIR, "day", "trend_n", slope.alias("trend_slope"), "pair_runs")

    # Trailing: runs with null leakage are left out; those of earlier days come first.
    asc = Window.partitionBy(*PAIR).orderBy("day")
    stats = stats.withColumn(
        "_before", F.coalesce(F.sum("n_day").over(asc.rowsBetween(_UNBOUNDED, -1)), F.lit(0))
    ).withColumn("_a", F.col("sy") * F.col("_before"))
    win = asc.rangeBetween(-days, 0)
    n = F.sum("n_day").over(win)
    sy = F.sum("sy").over(win)
    sxy = F.sum("_a").over(win) - F.min("_before").over(win) * sy + F.sum("dt").over(win)
    stats = stats.select(
        *PAIR,
        "day",
        n.alias("trend_n"),
        sy.alias("_sy"),
        sxy.alias("_t"),
        F.sum("n_all").over(pair_w).alias("pair_runs"),
    )
    slope = F.when(F.col("trend_n") >= cfg.trend_min_rows, _slope(F.col("_t"), F.col("trend_n"), F.col("_sy")))
    return stats.select(*PAIR, "day", "trend_n", slope.alias("trend_slope"), "pair_runs")


def trend_score(slope: Column, cfg: PriorityConfig = PriorityConfig()) -> Column:
    """gain x slope + base clamped to [0, 100]; the base score when there is no slope."""
    clamped = F.least(F.greatest(slope * cfg.trend_gain + cfg.trend_base, F.lit(0.0)), F.lit(100.0))
    # `greatest` skips nulls, so the missing slope is handled before clamping.
    return F.when(slope.isNull(), F.lit(cfg.trend_base)).otherwise(clamped)


def with_trend(
    runs: DataFrame,
    cfg: PriorityConfig = PriorityConfig(),
    mode: str = "lookahead",
    id_floor: Column | None = None,
    id_ceiling: Column | None = None,
) -> DataFrame:
    """Add trend_n, trend_slope, trend_score and pair_runs to every run."""
    stats = trend_stats(runs, cfg, mode, id_floor, id_ceiling)
    return (
        runs.withColumn("day", F.unix_date("date"))
        .join(stats, [*PAIR, "day"], "left")
        .drop("day")
        .withColumn("trend_score", trend_score(F.col("trend_slope"), cfg))
    )


def priority_level(score: Column, cfg: PriorityConfig = PriorityConfig()) -> Column:
    """Right-closed bins over the score; null outside them."""
    e = cfg.level_edges
    level = None
    for i, name in enumerate(PRIORITY_LEVELS):
        cond = (score > e[i]) & (score <= e[i + 1])
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    return level


def with_priority(
    leak: DataFrame,
    cfg: PriorityConfig = PriorityConfig(),
    id_floor: Column | None = None,
    id_ceiling: Column | None = None,
) -> DataFrame:
    """Add impact, frequency, trend and preventability scores, the weighted score and its level.

    `leak` is the enriched run table (needs total_leakage, machine_id, product_id, date, run_id,
    downtime_reason). Scores are computed over every row of `leak`; filter afterwards.
    """
    c = F.col
    df = with_trend(leak, cfg, "lookahead", id_floor, id_ceiling)
    impact = F.coalesce(
        F.least(F.lit(100.0), c("total_leakage") / cfg.impact_cap * 100.0), F.lit(100.0)
    )
    frequency = F.least(F.lit(100.0), c("pair_runs") / cfg.frequency_cap * 100.0)
    prevent = F.when(
        c("downtime_reason").isin(*cfg.preventable_reasons), F.lit(cfg.preventable_score)
    ).otherwise(F.lit(cfg.other_score))
    df = df.withColumns(
        {
            "impact_score": impact,
            "frequency_score": frequency,
            "preventability_score": prevent,
        }
    )
    score = (
        c("impact_score") * cfg.weight_impact
        + c("frequency_score") * cfg.weight_frequency
        + c("trend_score") * cfg.weight_trend
        + c("preventability_score") * cfg.weight_preventability
    )
    return df.withColumn("priority_score", score).withColumn(
        "priority_level", priority_level(c("priority_score"), cfg)
    )


SCORE_COLUMNS = (
    "run_id",
    "total_leakage",
    "impact_score",
    "frequency_score",
    "trend_score",
    "preventability_score",
    "priority_score",
    "priority_level",
)


def filter_priority(scored: DataFrame, levels=("Critical", "High")) -> DataFrame:
    """Scored runs whose level is in `levels`; a null level never matches."""
    return scored.where(F.col("priority_level").isin(*levels))
