"""Data-quality and driver diagnostics over the run log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakwise.functions.columns import pearson


def null_profile(raw: DataFrame) -> DataFrame:
    """Per column: records where the value is null (or NaN for a double column), and all records.

    One aggregate over the raw log computes every count; the result is unpivoted.
    """
    exprs = []
    for f in raw.schema.fields:
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(f.name)
        exprs.append(F.count_if(missing).alias(f.name))
    agg = raw.agg(F.count("*").alias("_records"), *exprs)
    rows = F.array(
        *[F.struct(F.lit(f.name).alias("column"), F.col(f.name).alias("missing")) for f in raw.schema.fields]
    )
    return agg.select(F.inline(rows), F.col("_records").alias("records"))


def downtime_outliers(runs: DataFrame, q: float = 0.98, accuracy: int = 100_000) -> DataFrame:
    """Every run with the approximate q-quantile of downtime and whether it lies above it.

    The quantile is one scalar subquery (a mergeable sketch per task), so no run is dropped and
    nothing but the sketch crosses the network. The rank error is at most 1 / accuracy.
    """
    threshold = runs.agg(F.percentile_approx("downtime_hrs", q, accuracy)).scalar()
    return runs.select(
        "run_id",
        "downtime_hrs",
        threshold.cast("double").alias("threshold"),
        F.coalesce(F.col("downtime_hrs") > threshold, F.lit(False)).alias("is_outlier"),
    )


def driver_correlations(leak: DataFrame) -> DataFrame:
    """Pearson correlation and pair count for downtime~leakage and overtime~rejection."""
    c = F.col
    agg = leak.agg(
        pearson(c("downtime_hrs"), c("total_leakage")).alias("c1"),
        F.count_if(c("downtime_hrs").isNotNull() & c("total_leakage").isNotNull()).alias("n1"),
        pearson(c("overtime_hours"), c("rejection_rate")).alias("c2"),
        F.count_if(c("overtime_hours").isNotNull() & c("rejection_rate").isNotNull()).alias("n2"),
    )
    rows = F.array(
        F.struct(F.lit("downtime_hrs~total_leakage").alias("pair"), c("c1").alias("correlation"), c("n1").alias("n")),
        F.struct(F.lit("overtime_hours~rejection_rate").alias("pair"), c("c2").alias("correlation"), c("n2").alias("n")),
    )
    return agg.select(F.inline(rows))


def orphan_keys(runs: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Run keys no dimension row matches: (key_column, key_value, runs).

    `dims` maps a key column to its dimension table. All keys of a run are counted in one pass over
    the runs, so the anti join sees one row per distinct key instead of every run.
    """
    keys = F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(k).alias("key_value")) for k in dims])
    counts = runs.select(F.inline(keys)).where("key_value is not null")
    counts = counts.groupBy("key_column", "key_value").agg(F.count("*").alias("runs"))
    known = [dim.select(F.lit(k).alias("key_column"), F.col(k).alias("key_value")) for k, dim in dims.items()]
    return counts.join(reduce(DataFrame.unionByName, known), ["key_column", "key_value"], "left_anti")
