"""The dashboard's measures, evaluated under any slicing.

`measures(table, by)` is a single `groupBy(*by).agg(...)` over a table holding leakage, priority
and cascade columns per run, so slicing by month and machine costs one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakwise.config import Savings
from leakwise.functions.columns import sum0

MEASURE_COLUMNS = (
    "total_leakage",
    "production_cost",
    "leakage_ratio",
    "material_leakage",
    "energy_leakage",
    "quality_loss",
    "downtime_loss",
    "priority_score",
    "cascade_loss",
    "recoverable_savings",
)


def measure_exprs(savings: Savings = Savings()) -> list[Column]:
    lvl = F.col("priority_level")
    share = F.when(lvl.isin(*savings.severe_levels), F.lit(savings.severe_share)).otherwise(
        F.lit(savings.mild_share)
    )
    return [
        sum0("total_leakage").alias("total_leakage"),
        sum0("total_production_cost").alias("production_cost"),
        sum0("material_leakage").alias("material_leakage"),
        sum0("energy_leakage").alias("energy_leakage"),
        sum0("quality_leakage").alias("quality_loss"),
        (sum0("downtime_hrs") * 200.0).alias("downtime_loss"),
        F.avg("priority_score").alias("priority_score"),
        sum0("total_cascade_loss").alias("cascade_loss"),
        sum0(F.col("total_leakage") * share).alias("recoverable_savings"),
    ]


def measures(table: DataFrame, by: Sequence[str] = (), savings: Savings = Savings()) -> DataFrame:
    """The ten measures over `table`, one row per combination of `by` (one row when empty)."""
    grouped = table.groupBy(*by) if by else table.groupBy()
    agg = grouped.agg(*measure_exprs(savings))
    ratio = F.coalesce(
        F.try_divide(F.col("total_leakage"), F.when(F.col("production_cost") != 0, F.col("production_cost"))),
        F.lit(0.0),
    )
    return agg.select(*by, *[ratio.alias(m) if m == "leakage_ratio" else F.col(m) for m in MEASURE_COLUMNS])
