"""Knock-on ("cascade") losses: direct leakage plus rule-based indirect losses per run.

A rule (cause, effect, coefficient, unit cost) adds cause x coefficient x unit cost when the
effect column is positive. Every rule reads the run's own values, so the rules fold into one
column expression with no shuffle. A null effect switches its rule off; a null cause makes the
indirect loss null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakwise.config import DEFAULT_CASCADE_RULES, CascadeRule
from leakwise.functions.columns import sum0
from leakwise.functions.ranking import average_rank, position
from leakwise.session import checkpoint_root

CASCADE_COLUMNS = (
    "run_id",
    "machine_id",
    "product_id",
    "shift",
    "direct_loss",
    "indirect_loss",
    "total_cascade_loss",
    "downtime_reason",
)


def indirect_loss(rules: Sequence[CascadeRule] = DEFAULT_CASCADE_RULES) -> Column:
    """Sum over rules of cause x coefficient x (unit cost when the effect is positive, else 0)."""
    total: Column = F.lit(0.0)
    for r in rules:
        gate = F.when(F.col(r.effect) > 0, F.lit(r.unit_cost)).otherwise(F.lit(0.0))
        total = total + F.col(r.cause) * r.coefficient * gate
    return total


def compute_cascade(
    leak: DataFrame, rules: Sequence[CascadeRule] = DEFAULT_CASCADE_RULES
) -> DataFrame:
    """Per run: direct loss (total leakage, or 0 without that column), indirect and total loss."""
    direct = F.col("total_leakage") if "total_leakage" in leak.columns else F.lit(0.0)
    return leak.select(
        "run_id",
        "machine_id",
        "product_id",
        "shift",
        direct.alias("direct_loss"),
        indirect_loss(rules).alias("indirect_loss"),
        "downtime_reason",
    ).select(
        *CASCADE_COLUMNS[:6],
        (F.col("direct_loss") + F.col("indirect_loss")).alias("total_cascade_loss"),
        "downtime_reason",
    )


def direct_only_cascade(leak: DataFrame) -> DataFrame:
    """The cascade rows when no rule applies: indirect loss 0, total = direct."""
    return compute_cascade(leak, rules=())


def aggregate_cascade(cascade: DataFrame) -> DataFrame:
    """Per machine: summed direct, indirect and total loss and the average-tie descending rank."""
    per_machine = cascade.groupBy("machine_id").agg(
        sum0("direct_loss").alias("direct_loss"),
        sum0("indirect_loss").alias("indirect_loss"),
        sum0("total_cascade_loss").alias("total_cascade_loss"),
    )
    return average_rank(checkpointed(per_machine), "total_cascade_loss", "cascade_rank")


def top_cascade_machines(by_machine: DataFrame, n: int = 5) -> DataFrame:
    """The n machines with the largest total cascade loss, ties by smaller machine_id."""
    return by_machine.orderBy(F.desc("total_cascade_loss"), F.asc("machine_id")).limit(n)


def cascade_machines(cascade: DataFrame) -> DataFrame:
    """Distinct machines with their first run and 1-based position in order of first run."""
    firsts = cascade.groupBy("machine_id").agg(F.min("run_id").alias("first_run_id"))
    return position(checkpointed(firsts), "first_run_id", "position")


def first_machine(cascade: DataFrame) -> Column:
    """Scalar: the machine whose first run comes first."""
    return (
        cascade.groupBy("machine_id")
        .agg(F.min("run_id").alias("first_run_id"))
        .orderBy("first_run_id", "machine_id")
        .limit(1)
        .select("machine_id")
        .scalar()
    )


def cascade_breakdown(cascade: DataFrame, machine_id: int | Column) -> DataFrame:
    """One row for one machine: its summed direct and indirect loss and their sum.

    A global aggregate always returns one row, so a machine with no runs gives zeros.
    """
    mid = machine_id if isinstance(machine_id, Column) else F.lit(machine_id).cast("bigint")
    return (
        cascade.where(F.col("machine_id") == mid)
        .agg(sum0("direct_loss").alias("direct_loss"), sum0("indirect_loss").alias("indirect_loss"))
        .select(
            mid.alias("machine_id"),
            "direct_loss",
            "indirect_loss",
            (F.col("direct_loss") + F.col("indirect_loss")).alias("total"),
        )
    )


def cascade_detail(cascade: DataFrame, machine_id: int | Column) -> DataFrame:
    """The cascade rows of one machine."""
    mid = machine_id if isinstance(machine_id, Column) else F.lit(machine_id).cast("bigint")
    return cascade.where(F.col("machine_id") == mid).select(
        "run_id", "direct_loss", "indirect_loss", "total_cascade_loss"
    )


def checkpointed(per_key: DataFrame) -> DataFrame:
    """A per-key aggregate written to the session's checkpoint folder, lineage cut.

    Ranking reads its input several times (quantile bounds, bucket totals, the rows); reading
    the small written aggregate avoids recomputing the whole plan below it each time.
    """
    checkpoint_root(per_key.sparkSession)
    return per_key.checkpoint(eager=True)


def cascade_rank_change(by_machine: DataFrame) -> DataFrame:
    """How indirect loss moves each machine: ratio to direct loss and the change in rank."""
    df = average_rank(by_machine, "direct_loss", "direct_rank")
    df = average_rank(df, "total_cascade_loss", "total_rank")
    return df.select(
        "machine_id",
        F.try_divide(F.col("indirect_loss"), F.col("direct_loss")).alias("indirect_ratio"),
        "direct_rank",
        "total_rank",
        (F.col("direct_rank") - F.col("total_rank")).alias("rank_change"),
    )

