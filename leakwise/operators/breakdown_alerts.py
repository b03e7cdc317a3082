"""Days on which a machine lost too many hours to breakdowns, with the moment at which that was first known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Exact, so that sums do not depend on the order of the records.
HOURS = "decimal(28,9)"


def breakdown_hours() -> Column:
    """What a normalised record with an `is_valid` flag adds to the breakdown hours of its machine and date."""
    counts = F.col("is_valid") & (F.col("downtime_reason") == "Breakdown")
    return F.when(counts, F.coalesce("downtime_hrs", F.lit(0.0))).otherwise(0.0).cast(HOURS)


def breakdown_alerts(versions: DataFrame, limit_hrs: float = 4.0) -> DataFrame:
    """One row per machine and date whose breakdown hours reached `limit_hrs` (above 0) at some moment.

    `versions` holds every record of a run: run_id, recorded_at, machine_id, date and breakdown_hrs. A
    record counts from its recorded_at until the run's next one. `alert_at` is the first moment at the
    limit, `alert_hrs` the hours then known, `final_hrs` the hours once all records count.

    Repeated records end the moment they begin, so they need no removal. Hours are summed per machine,
    date and moment before they are put in order.
    """
    follow = F.lead("recorded_at").over(Window.partitionBy("run_id").orderBy("recorded_at"))
    lived = versions.withColumn("_until", follow).where("breakdown_hrs <> 0")
    begins = F.struct(F.col("recorded_at").alias("at"), F.col("breakdown_hrs").alias("hrs"))
    ends = F.struct(F.col("_until").alias("at"), (-F.col("breakdown_hrs")).alias("hrs"))
    steps = lived.select("machine_id", "date", F.inline(F.array(begins, ends))).where("at is not null")
    steps = steps.groupBy("machine_id", "date", "at").agg(F.sum("hrs").alias("hrs"))
    so_far = F.sum("hrs").over(Window.partitionBy("machine_id", "date").orderBy("at"))
    known = steps.select("machine_id", "date", "at", F.round(so_far, 3).cast("double").alias("hrs"))
    reached = F.when(F.col("hrs") >= limit_hrs, F.struct("at", "hrs"))
    days = known.groupBy("machine_id", "date").agg(F.min(reached).alias("alert"), F.max_by("hrs", "at").alias("final_hrs"))
    return days.where("alert is not null").select(
        "machine_id", "date", F.col("alert.at").alias("alert_at"), F.col("alert.hrs").alias("alert_hrs"), "final_hrs"
    )
