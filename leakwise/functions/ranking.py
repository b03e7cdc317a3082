"""Global ranks and positions without moving a whole table into one task.

A window with no partition key sorts everything in one task. These helpers split the order into
quantile buckets instead: the bucket bounds come from `percentile_approx` (a scalar subquery), a
window numbers rows inside each bucket, and a small per-bucket total (one row per bucket, so its
size is fixed by `buckets`) supplies the offset of each bucket. Everything stays deterministic, so
a lost task recomputes the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def _bucket_of(key: Column, bounds: Column) -> Column:
    """Number of bounds strictly below `key`: monotone in `key`, so buckets keep the order."""
    return F.size(F.filter(bounds, lambda b: b < key))


def _with_offsets(
    df: DataFrame, key: str, order: list[Column], weight: Column, buckets: int
) -> DataFrame:
    """Add `_before`: the summed weight of all rows that come before this one in `order`.

    `key` is the leading numeric sort column, `order` the full (total) sort order.
    """
    fracs = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    bounds = df.agg(F.percentile_approx(F.col(key).cast("double"), fracs, 10_000)).scalar()
    # The bounds are attached as a column first: a subquery may not sit inside `filter`.
    with_b = (
        df.withColumn("_bounds", bounds)
        .withColumn("_bucket", _bucket_of(F.col(key).cast("double"), F.col("_bounds")))
        .drop("_bounds")
        .withColumn("_w", weight)
    )
    inside = Window.partitionBy("_bucket").orderBy(*order)
    local = with_b.withColumn(
        "_local", F.coalesce(F.sum("_w").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    totals = with_b.groupBy("_bucket").agg(F.sum("_w").alias("_tot"))
    # One row per bucket: bounded by `buckets`, so broadcasting it is safe.
    offsets = totals.select(
        "_bucket",
        F.coalesce(
            F.sum("_tot").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    return (
        local.join(F.broadcast(offsets), "_bucket")
        .withColumn("_before", F.col("_local") + F.col("_off"))
        .drop("_bucket", "_w", "_local", "_off")
    )


def average_rank(
    df: DataFrame,
    value: str,
    out: str,
    descending: bool = True,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add `out`: the 1-based rank of `value`, tied rows sharing the mean of their positions.

    Totals 5, 5, 1 ranked descending give 1.5, 1.5, 3. Null values get a null rank.
    """
    key = F.col(value).cast("double")
    signed = -key if descending else key
    distinct = (
        df.where(F.col(value).isNotNull())
        .groupBy(signed.alias("_key"))
        .agg(F.count("*").alias("_cnt"))
    )
    ranked = _with_offsets(distinct, "_key", [F.col("_key")], F.col("_cnt"), buckets)
    ranked = ranked.select(
        "_key", (F.col("_before") + (F.col("_cnt") + 1) / 2.0).cast("double").alias(out)
    )
    return (
        df.withColumn("_key", signed)
        .join(ranked, "_key", "left")
        .drop("_key")
    )


def position(df: DataFrame, order_col: str, out: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add `out`: 1-based position of each row when ordered by `order_col` (must be unique)."""
    numbered = _with_offsets(df, order_col, [F.col(order_col)], F.lit(1), buckets)
    return numbered.withColumn(out, (F.col("_before") + 1).cast("bigint")).drop("_before")
