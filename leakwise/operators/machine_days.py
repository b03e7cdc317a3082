"""What the days of a machine tell: lasting changes of leakage, spells of bad days, time to the next breakdown, typical downtime.

All of it starts from one row per machine and day (or month), so a busy machine is summed up before its rows
come together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakwise.functions.columns import month_string, sum0

SEGMENTS = "machine_id long, first_date date, last_date date, days long, mean_leakage double, previous_mean double"
QUANTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}
#: A KLL sketch of this size is off by less than half a percent of the values, merged or not.
SKETCH_SIZE = 1000


def segment_starts(values: np.ndarray, penalty: float = 3.0) -> list[int]:
    """Where to cut a series into segments of lasting level, by dynamic programming over all cuts.

    The sum of squared distances from the segments' means is smallest, after `penalty` x ln(n) x noise for
    each segment but the first; noise is half the mean squared step between neighbours. Of equals, fewer
    segments win, then earlier cuts.
    """
    n = len(values)
    values = values - values.mean()
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0.0
    price = penalty * np.log(n) * noise
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values**2))
    tolerance = 1e-9 * (squares[-1] + price) + 1e-12
    # From the last value on: cost and number of segments of the best cut of values[start:], and its first cut.
    cost, count, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        inside = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = inside + cost[ends] + price * (ends < n)
        good = total <= total.min() + tolerance
        least = count[ends][good].min()
        pick = np.flatnonzero(good & (count[ends] == least))[0]
        cost[start], count[start], following[start] = total[pick], least + 1, ends[pick]
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(following[at])
    return starts


def leakage_change_points(leak: DataFrame, penalty: float = 3.0) -> DataFrame:
    """Per machine, the stretches of days on which its mean leakage per run keeps one level."""

    def segments(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date", ignore_index=True)
        values = days.leakage.to_numpy()
        starts = segment_starts(values, penalty)
        ends = [*starts[1:], len(values)]
        means = [values[a:b].mean() for a, b in zip(starts, ends)]
        return pd.DataFrame(
            {
                "machine_id": days.machine_id[0],
                "first_date": days.date[starts].to_numpy(),
                "last_date": days.date[[end - 1 for end in ends]].to_numpy(),
                "days": np.diff([*starts, len(values)]),
                "mean_leakage": means,
                "previous_mean": pd.Series([None, *means[:-1]], dtype="float64"),
            }
        )

    # A machine's series has one row per day, however many runs it has.
    days = leak.where(F.col("total_leakage").isNotNull()).groupBy("machine_id", "date").agg(F.avg("total_leakage").alias("leakage"))
    return days.groupBy("machine_id").applyInPandas(segments, SEGMENTS)


def downtime_episodes(leak: DataFrame, factor: float = 1.5) -> DataFrame:
    """Each machine's spells of days in a row with more than `factor` times its mean downtime of a day.

    Days without runs don't end a spell.
    """
    days = leak.groupBy("machine_id", "date").agg(sum0("downtime_hrs").alias("downtime_hrs"), sum0("total_leakage").alias("total_leakage"))
    machine = Window.partitionBy("machine_id")
    days = days.withColumn("bad", F.col("downtime_hrs") > factor * F.avg("downtime_hrs").over(machine))
    # All bad days of a spell have the same number of good days before them.
    spell = F.count_if(~F.col("bad")).over(machine.orderBy("date"))
    return (
        days.withColumn("spell", spell)
        .where("bad")
        .groupBy("machine_id", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("bad_days"),
            F.sum("downtime_hrs").alias("downtime_hrs"),
            F.sum("total_leakage").alias("total_leakage"),
        )
        .drop("spell")
    )


def breakdown_survival(runs: DataFrame, dim_machine: DataFrame, min_hours: float = 4.0) -> DataFrame:
    """By machine age in years: the share of machines that ran a number of days without a serious breakdown.

    A spell starts on a machine's first day and on each day with a breakdown of `min_hours` or more. It
    ends at the next such day, or unfailed on the machine's last day; unfailed spells count as at risk as
    long as they lasted (Kaplan-Meier).
    """
    serious = (F.col("downtime_reason") == "Breakdown") & (F.col("downtime_hrs") >= min_hours)
    days = runs.groupBy("machine_id", "date").agg(F.coalesce(F.bool_or(serious), F.lit(False)).alias("broken"))
    machine = Window.partitionBy("machine_id")
    days = days.withColumns({"first": F.min("date").over(machine), "last": F.max("date").over(machine)})
    starts = days.where(F.col("broken") | (F.col("date") == F.col("first")))
    starts = starts.withColumn("failure", F.lead("date").over(machine.orderBy("date")))

    installed = dim_machine.groupBy("machine_id").agg(F.collect_set("installation_date").alias("installed"))
    latest = F.array_max(F.filter("installed", lambda day: day <= F.col("date")))
    age = F.floor(F.datediff("date", latest) / 365).cast("int")
    length = F.datediff(F.coalesce("failure", "last"), "date")
    spells = starts.join(installed, "machine_id", "left").groupBy(age.alias("age_years"), length.alias("days"))
    spells = spells.agg(F.count("*").alias("spells"), F.count("failure").alias("failed"))
    # One row per age and length by now.
    ages = Window.partitionBy("age_years")
    spells = spells.withColumn("at_risk", F.sum("spells").over(ages.orderBy(F.desc("days")))).where("failed > 0")
    surviving = F.product(1 - F.col("failed") / F.col("at_risk")).over(ages.orderBy("days"))
    return spells.select("age_years", "days", "at_risk", "failed", surviving.alias("surviving"))


def downtime_summaries(runs: DataFrame) -> DataFrame:
    """Per month and machine: a mergeable sketch of its runs' downtime, and how many of them have one."""
    return runs.groupBy(month_string(F.col("date")).alias("month"), "machine_id").agg(
        F.count("downtime_hrs").alias("measured"), F.kll_sketch_agg_double("downtime_hrs", SKETCH_SIZE).alias("sketch")
    )


def downtime_quantiles(summaries: DataFrame) -> DataFrame:
    """Quantiles of downtime per month and machine, per month, per machine and over all, from stored summaries alone."""
    known = F.when(F.col("measured") > 0, F.col("sketch"))

    def level(*keys: str) -> DataFrame:
        merged = summaries.groupBy(*keys).agg(F.sum("measured").alias("measured"), F.kll_merge_agg_double(known).alias("sketch"))
        merged = merged.where("measured is not null")
        quantiles = {
            name: F.when(F.col("measured") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))) for name, q in QUANTILES.items()
        }
        names = {"month": "string", "machine_id": "long"}
        slots = [F.col(n) if n in keys else F.lit(None).cast(t).alias(n) for n, t in names.items()]
        return merged.select(*slots, "measured", *[c.alias(n) for n, c in quantiles.items()])

    return level("month", "machine_id").union(level("month")).union(level("machine_id")).union(level())
