"""Reports with SQL null rules: a row-wise expression with a null input is null and skipped, and
a sum or mean over nothing is null.

Reports that join a dimension aggregate the runs by the dimension key first and join afterwards,
so the run table is never shuffled for the join: only one partial row per key and task crosses
the network, and the join itself sees one row per key. Means are carried as (sum, count) through
the join and divided at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakwise.functions.columns import month_start
from leakwise.operators.joins import join_dimension


def total_cost(runs: DataFrame) -> DataFrame:
    return runs.agg(F.sum("total_production_cost").alias("total_cost"))


def monthly_cost_variance(runs: DataFrame) -> DataFrame:
    """Per month: planned-quantity expected cost against actual material, labor and energy."""
    c = F.col
    agg = runs.groupBy(month_start(c("date")).alias("month")).agg(
        F.sum(c("planned_quantity") * 10.0).alias("expected_material"),
        F.sum("material_cost").alias("actual_material"),
        F.sum(c("planned_quantity") * 2.0).alias("expected_labor"),
        F.sum(c("overtime_cost") + c("actual_quantity") * 5.0).alias("actual_labor"),
        F.sum(c("planned_quantity") * 1.5).alias("expected_energy"),
        F.sum("energy_cost").alias("actual_energy"),
    )
    return agg.select(
        "month",
        "expected_material",
        "actual_material",
        (c("actual_material") - c("expected_material")).alias("material_leakage"),
        "expected_labor",
        "actual_labor",
        (c("actual_labor") - c("expected_labor")).alias("labor_leakage"),
        "expected_energy",
        "actual_energy",
        (c("actual_energy") - c("expected_energy")).alias("energy_leakage"),
    )


def machine_loss_ranking(runs: DataFrame, dim_machine: DataFrame, n: int = 10) -> DataFrame:
    """Top n registered machines by downtime, maintenance, rework and waste loss.

    Runs count once per run: the dimension is reduced to its distinct ids and used as a semi
    join after aggregating.
    """
    c = F.col
    per_machine = runs.groupBy("machine_id").agg(
        F.sum(c("downtime_hrs") * 200.0).alias("downtime_cost"),
        F.sum("maintenance_cost").alias("maintenance_cost"),
        F.sum("rework_cost").alias("rework_cost"),
        F.sum(c("material_waste") * 15.0).alias("waste_cost"),
        F.sum(
            c("downtime_hrs") * 200.0 + c("maintenance_cost") + c("rework_cost") + c("material_waste") * 15.0
        ).alias("total_leakage"),
    )
    registered = dim_machine.select("machine_id").distinct()
    return (
        join_dimension(per_machine, registered, "machine_id", "left_semi")
        .orderBy(F.desc_nulls_last("total_leakage"), F.asc("machine_id"))
        .limit(n)
    )


def supplier_material_variance(runs: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """Per supplier name as stored: standard and actual material cost at 10 per unit."""
    c = F.col
    per_id = runs.groupBy("supplier_id").agg(
        F.sum(c("standard_material_usage") * 10.0).alias("expected_cost"),
        F.sum(c("actual_material_usage") * 10.0).alias("actual_cost"),
        F.sum((c("actual_material_usage") - c("standard_material_usage")) * 10.0).alias("leakage"),
        F.sum("rejection_rate").alias("_rs"),
        F.count("rejection_rate").alias("_rn"),
    )
    joined = join_dimension(per_id, dim_supplier.select("supplier_id", "supplier_name"), "supplier_id", "inner")
    return (
        joined.groupBy("supplier_name")
        .agg(
            F.sum("expected_cost").alias("expected_cost"),
            F.sum("actual_cost").alias("actual_cost"),
            F.sum("leakage").alias("leakage"),
            F.try_divide(F.sum("_rs"), F.sum("_rn").cast("double")).alias("avg_rejection"),
        )
        .orderBy(F.desc_nulls_last("leakage"), F.asc("supplier_name"))
    )


def supplier_scorecard(runs: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """Per supplier name as stored: runs, waste, rejects, rework cost, rejection rate, rating.

    Runs are aggregated per supplier id before the join, so the join sees one row per id. The
    rating is the mean over the name's ids that have runs. Largest rework cost first.
    """
    per_id = runs.groupBy("supplier_id").agg(
        F.count("*").alias("runs"),
        F.sum("material_waste").alias("_w"),
        F.sum("rejected_units").alias("_r"),
        F.sum("rework_cost").alias("_rc"),
        F.sum("rejection_rate").alias("_rs"),
        F.count("rejection_rate").alias("_rn"),
    )
    dims = dim_supplier.select("supplier_id", "supplier_name", "supplier_rating")
    joined = join_dimension(per_id, dims, "supplier_id", "inner")
    return (
        joined.groupBy("supplier_name")
        .agg(
            F.sum("runs").alias("runs"),
            F.coalesce(F.sum("_w"), F.lit(0.0)).alias("material_waste"),
            F.coalesce(F.sum("_r"), F.lit(0).cast("bigint")).alias("rejected_units"),
            F.coalesce(F.sum("_rc"), F.lit(0.0)).alias("rework_cost"),
            F.try_divide(F.sum("_rs"), F.sum("_rn").cast("double")).alias("rejection_rate"),
            F.avg("supplier_rating").alias("supplier_rating"),
        )
        .orderBy(F.desc("rework_cost"), F.asc("supplier_name"))
    )


def shift_performance(runs: DataFrame) -> DataFrame:
    """Per shift: mean actual/planned ratio (true division), overtime, rejection and downtime."""
    c = F.col
    return (
        runs.groupBy("shift")
        .agg(
            F.avg(F.try_divide(c("actual_quantity").cast("double"), c("planned_quantity").cast("double"))).alias(
                "efficiency"
            ),
            F.sum("overtime_cost").alias("total_overtime"),
            F.avg("rejection_rate").alias("avg_rejection"),
            F.sum("downtime_hrs").alias("total_downtime"),
        )
        .orderBy(F.desc_nulls_last("efficiency"), F.asc("shift"))
    )


def product_quality(runs: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product name as stored: rejected units, rework cost and mean rejection rate."""
    per_id = runs.groupBy("product_id").agg(
        F.sum("rejected_units").alias("total_rejected"),
        F.sum("rework_cost").alias("rework_cost"),
        F.sum("rejection_rate").alias("_rs"),
        F.count("rejection_rate").alias("_rn"),
    )
    joined = join_dimension(per_id, dim_product.select("product_id", "product_name"), "product_id", "inner")
    return (
        joined.groupBy("product_name")
        .agg(
            F.sum("total_rejected").alias("total_rejected"),
            F.sum("rework_cost").alias("rework_cost"),
            F.try_divide(F.sum("_rs"), F.sum("_rn").cast("double")).alias("avg_rejection"),
        )
        .orderBy(F.desc_nulls_last("rework_cost"), F.asc("product_name"))
    )


def department_energy_variance(runs: DataFrame) -> DataFrame:
    c = F.col
    return (
        runs.groupBy("department")
        .agg(
            F.sum("energy_consumption_kwh").alias("actual_energy"),
            F.sum(c("actual_quantity") * 0.8).alias("expected_energy"),
            F.sum(c("energy_consumption_kwh") - c("actual_quantity") * 0.8).alias("energy_variance"),
            F.sum("energy_cost").alias("energy_cost"),
        )
        .orderBy(F.desc_nulls_last("energy_variance"), F.asc("department"))
    )


def monthly_overtime(runs: DataFrame) -> DataFrame:
    return (
        runs.groupBy(month_start(F.col("date")).alias("month"))
        .agg(
            F.sum("overtime_hours").alias("total_ot_hours"),
            F.sum("overtime_cost").alias("total_ot_cost"),
        )
        .orderBy("month")
    )


def department_total_loss(runs: DataFrame) -> DataFrame:
    """Unclipped material overrun + overtime + downtime + rework + maintenance per department."""
    c = F.col
    agg = runs.groupBy("department").agg(
        F.sum(c("material_cost") - c("standard_material_usage") * 10.0).alias("mat"),
        F.sum("overtime_cost").alias("ot"),
        F.sum(c("downtime_hrs") * 200.0).alias("dt"),
        F.sum("rework_cost").alias("rw"),
        F.sum("maintenance_cost").alias("mt"),
    )
    total = c("mat") + c("ot") + c("dt") + c("rw") + c("mt")
    return agg.select("department", total.alias("total_leakage")).orderBy(
        F.desc_nulls_last("total_leakage"), F.asc("department")
    )


def leakage_moving_average(runs: DataFrame, months: int = 3) -> DataFrame:
    """Monthly cost above 8 per planned unit, and its mean over this and the 2 previous months.

    The window has no partition key, but it runs over one row per month (12 per year).
    """
    c = F.col
    monthly = runs.groupBy(month_start(c("date")).alias("month")).agg(
        F.sum(c("total_production_cost") - c("planned_quantity") * 8.0).alias("leakage")
    )
    w = Window.orderBy("month").rowsBetween(-(months - 1), 0)
    return monthly.withColumn("ma_3m", F.avg("leakage").over(w)).orderBy("month")
