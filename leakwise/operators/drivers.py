"""What may drive losses: the age of machines, the skill of operators, and how late records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakwise.functions.columns import canonical_label, month_start, month_string, utc_day

SKILL_LEVELS = ("Low", "Medium", "High")


def machine_age_downtime(leak: DataFrame, dim_machine: DataFrame) -> DataFrame:
    """Per machine: mean age of its runs in days, and their downtime, maintenance cost and leakage.

    A run's age counts from the machine's latest installation on or before the run's date; runs
    without one count everywhere but in the mean age. Runs are summed per machine and day before the
    join, so the join does not grow with a busy machine's runs.
    """
    measures = ("downtime_hrs", "maintenance_cost", "total_leakage")
    sums = [F.sum(m).alias(m) for m in measures] + [F.count(m).alias(f"n_{m}") for m in measures]
    days = leak.groupBy("machine_id", "date").agg(F.count("*").alias("runs"), *sums)
    installed = dim_machine.groupBy("machine_id").agg(F.collect_set("installation_date").alias("installed"))
    latest = F.array_max(F.filter("installed", lambda day: day <= F.col("date")))
    days = days.join(installed, "machine_id", "left").withColumn("age", F.datediff("date", latest))
    aged = F.sum(F.when(F.col("age").isNotNull(), F.col("runs")))
    mean = lambda m: F.try_divide(F.sum(m), F.sum(f"n_{m}"))
    return days.groupBy("machine_id").agg(
        F.sum("runs").alias("runs"),
        F.try_divide(F.sum(F.col("age") * F.col("runs")), aged).alias("age_days"),
        F.coalesce(F.sum("downtime_hrs"), F.lit(0.0)).alias("downtime_hrs"),
        F.coalesce(F.sum("maintenance_cost"), F.lit(0.0)).alias("maintenance_cost"),
        mean("downtime_hrs").alias("downtime_per_run"),
        mean("maintenance_cost").alias("maintenance_per_run"),
        mean("total_leakage").alias("leakage_per_run"),
    )


def operator_performance(runs: DataFrame, dim_operator: DataFrame) -> DataFrame:
    """Per skill level: operators, runs, units per production hour and mean rejection rate.

    Runs of unknown operators, or of operators with another skill level, form a row of their own
    with a null skill level.
    """
    levels = dim_operator.select("operator_id", canonical_label(F.col("skill_level"), SKILL_LEVELS).alias("skill_level"))
    per_operator = runs.groupBy("operator_id").agg(
        F.count("*").alias("runs"),
        F.sum("actual_quantity").alias("units"),
        F.sum("production_time_hrs").alias("hours"),
        F.sum("rejection_rate").alias("rejection"),
        F.count("rejection_rate").alias("rated"),
    )
    return per_operator.join(levels, "operator_id", "left").groupBy("skill_level").agg(
        F.count("operator_id").alias("operators"),
        F.sum("runs").alias("runs"),
        F.try_divide(F.sum("units"), F.sum("hours")).alias("units_per_hr"),
        F.try_divide(F.sum("rejection"), F.sum("rated")).alias("rejection_rate"),
    )


def late_record_profile(raw: DataFrame) -> DataFrame:
    """Per month and lag in days: late records, corrections among them, and the share that had arrived by then."""
    records = raw.groupBy("run_id", "recorded_at").agg(F.min("date").alias("date"))
    first = F.min("recorded_at").over(Window.partitionBy("run_id"))
    records = records.withColumn("correction", F.col("recorded_at") > first).where("date is not null")
    lag = F.greatest(F.datediff(utc_day(F.col("recorded_at")), "date"), F.lit(0))
    counts = records.groupBy(month_string(F.col("date")).alias("month"), lag.alias("lag_days")).agg(
        F.count("*").alias("records"), F.count_if("correction").alias("corrections")
    )
    # One row per month and lag by now.
    month = Window.partitionBy("month")
    so_far = F.sum("records").over(month.orderBy("lag_days"))
    return counts.withColumn("share_within", so_far / F.sum("records").over(month)).where("lag_days >= 1")


def monthly_maintenance_transport_variance(runs: DataFrame) -> DataFrame:
    """Per month: planned-quantity expected cost against actual cost for maintenance and transport."""
    planned = F.col("planned_quantity")
    months = runs.groupBy(month_start(F.col("date")).alias("month")).agg(
        F.sum(planned * 0.5).alias("expected_maintenance"),
        F.sum("maintenance_cost").alias("actual_maintenance"),
        F.sum(planned * 0.1).alias("expected_transport"),
        F.sum("transportation_cost").alias("actual_transport"),
    )
    return months.select(
        "month",
        "expected_maintenance",
        "actual_maintenance",
        (F.col("actual_maintenance") - F.col("expected_maintenance")).alias("maintenance_leakage"),
        "expected_transport",
        "actual_transport",
        (F.col("actual_transport") - F.col("expected_transport")).alias("transport_leakage"),
    )
