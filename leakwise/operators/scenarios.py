"""What-if savings: every scenario priced from one scan of the runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakwise.config import DEFAULT_SCENARIOS, Savings, Scenario
from leakwise.functions.columns import sum0


def what_if_savings(runs: DataFrame, scenarios: Sequence[Scenario] = DEFAULT_SCENARIOS) -> DataFrame:
    """(scenario, saving) rows: one global aggregate, then an unpivot."""
    agg = runs.agg(*[sum0(s.column).alias(f"_s{i}") for i, s in enumerate(scenarios)])
    rows = [
        F.struct(
            F.lit(s.name).alias("scenario"),
            (F.col(f"_s{i}") * s.cut * s.unit_value).cast("double").alias("saving"),
        )
        for i, s in enumerate(scenarios)
    ]
    return agg.select(F.inline(F.array(*rows)))


def downtime_savings_curve(
    leak: DataFrame, pcts: Sequence[int] = tuple(range(51)), savings: Savings = Savings()
) -> DataFrame:
    """Saving from cutting downtime by each percentage, knock-on effects included."""
    total = leak.agg(sum0("downtime_leakage").alias("_l"))
    return total.select(
        F.explode(F.array(*[F.lit(int(p)) for p in pcts])).alias("pct"), "_l"
    ).select(
        "pct", (F.col("_l") * F.col("pct") / 100.0 * savings.downtime_knock_on).alias("saving")
    )
