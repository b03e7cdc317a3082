"""Top-k reports and the action list.

`orderBy(...).limit(n)` plans as TakeOrderedAndProject: each task keeps its own n best rows and
only those are merged, so no full sort happens. Every order carries a tie-break key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakwise.config import ACTIONS, DEFAULT_ACTION, PRIORITY_LEVELS, Savings
from leakwise.functions.columns import sum0
from leakwise.session import checkpoint_root

PROBLEM_KEY = ("machine_id", "product_id", "shift", "downtime_reason")


def top_by_sum(df: DataFrame, key: str, col: str, n: int, out: str | None = None) -> DataFrame:
    """The n keys with the largest null-skipping sum of `col`, ties by the smaller key."""
    out = out or col
    return (
        df.groupBy(key)
        .agg(F.sum(col).alias(out))
        .orderBy(F.desc_nulls_last(out), F.asc(key))
        .limit(n)
    )


def top_machines(leak: DataFrame, n: int = 5) -> DataFrame:
    return top_by_sum(leak, "machine_id", "total_leakage", n)


def top_products(leak: DataFrame, n: int = 10) -> DataFrame:
    return top_by_sum(leak, "product_id", "total_leakage", n)


def top_material_variance(runs: DataFrame, n: int = 10) -> DataFrame:
    """Products whose summed actual material use most exceeds the summed standard use."""
    return (
        runs.groupBy("product_id")
        .agg(
            F.sum("actual_material_usage").alias("actual_usage"),
            F.sum("standard_material_usage").alias("standard_usage"),
        )
        .withColumn("variance", F.col("actual_usage") - F.col("standard_usage"))
        .orderBy(F.desc_nulls_last("variance"), F.asc("product_id"))
        .limit(n)
    )


def top_rework_products(runs: DataFrame, n: int = 10) -> DataFrame:
    return (
        runs.groupBy("product_id")
        .agg(sum0("rework_cost").alias("rework_cost"))
        .orderBy(F.desc("rework_cost"), F.asc("product_id"))
        .limit(n)
    )


def top_critical_runs(scored: DataFrame, n: int = 3) -> DataFrame:
    """The n highest-scoring Critical runs; empty when no run is Critical."""
    return (
        scored.where(F.col("priority_level") == "Critical")
        .orderBy(F.desc("priority_score"), F.asc("run_id"))
        .limit(n)
        .select("run_id", "machine_id", "product_id", "shift", "total_leakage", "priority_score")
    )


def top_with_ties(df: DataFrame, value: str, n: int) -> DataFrame:
    """Every row whose value is exceeded by fewer than n rows (keeps ties at the cut).

    The n-th largest value is found with a top-k (no full sort) and used as a scalar threshold.
    """
    nth = df.select(value).orderBy(F.desc(value)).limit(n).agg(F.min(value)).scalar()
    return df.where(F.col(value) >= nth)


def top_sources_with_ties(leak: DataFrame, n: int = 5) -> DataFrame:
    """Machines whose loss fewer than n others exceed.

    The sums are checkpointed: added up a second time, in another order, a sum of doubles could
    fall below the threshold that it set itself.
    """
    checkpoint_root(leak.sparkSession)
    per_machine = leak.groupBy("machine_id").agg(sum0("total_leakage").alias("loss")).checkpoint()
    return top_with_ties(per_machine, "loss", n)


def recommended_action(reason):
    """The action for a downtime reason; anything else gets the default action."""
    expr = None
    for r, action in ACTIONS:
        expr = F.when(reason == r, F.lit(action)) if expr is None else expr.when(reason == r, F.lit(action))
    return expr.otherwise(F.lit(DEFAULT_ACTION))


def problem_table(scored: DataFrame, savings: Savings = Savings()) -> DataFrame:
    """Per machine, product, shift and reason: leakage, mean score, typical level, action, saving.

    The typical level is the most common non-null level, ties going to the least severe, Low when
    the group has no level.
    """
    agg = scored.groupBy(*PROBLEM_KEY).agg(
        sum0("total_leakage").alias("total_leakage"),
        F.avg("priority_score").alias("priority_score"),
        *[F.count_if(F.col("priority_level") == name).alias(f"_{name}") for name in PRIORITY_LEVELS],
    )
    most = F.greatest(*[F.col(f"_{name}") for name in PRIORITY_LEVELS])
    typical = F.coalesce(*[F.when((most > 0) & (F.col(f"_{name}") == most), F.lit(name)) for name in PRIORITY_LEVELS], F.lit("Low"))
    return agg.select(
        *PROBLEM_KEY,
        "total_leakage",
        "priority_score",
        typical.alias("priority_level"),
        recommended_action(F.col("downtime_reason")).alias("recommended_action"),
        (F.col("total_leakage") * savings.action_share).alias("potential_saving"),
    )


def _problem_order():
    return [F.desc("total_leakage"), *[F.asc_nulls_first(k) for k in PROBLEM_KEY]]


def top_problems(scored: DataFrame, n: int = 10) -> DataFrame:
    return (
        problem_table(scored)
        .orderBy(*_problem_order())
        .limit(n)
        .select(
            *PROBLEM_KEY,
            "total_leakage",
            "priority_level",
            "recommended_action",
            "potential_saving",
        )
    )


def fix_first(scored: DataFrame, n: int = 3) -> DataFrame:
    """The first n problems numbered 1..n. The window runs over the n kept rows only."""
    top = problem_table(scored).orderBy(*_problem_order()).limit(n)
    w = Window.orderBy(*_problem_order())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        *PROBLEM_KEY,
        "total_leakage",
        "recommended_action",
        "potential_saving",
    )
