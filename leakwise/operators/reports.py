"""Dashboard reports: grouped totals of leakage, cost, output and time.

Every report is one hash aggregation, which Spark splits into a map-side partial step and a final
step; low-cardinality keys (shift, department, month) and the hot machine therefore shuffle only
one partial row per key and task. Sums follow the dashboard's convention: nulls are skipped and an
empty sum is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakwise.config import PRIORITY_LEVELS, Savings
from leakwise.functions.columns import safe_ratio, sum0, sum0_long
from leakwise.operators.leakage import CATEGORY_COLUMNS


def executive_kpis(leak: DataFrame) -> DataFrame:
    """Total production cost, total leakage, and leakage as a percentage of cost."""
    agg = leak.agg(
        sum0("total_production_cost").alias("total_production_cost"),
        sum0("total_leakage").alias("total_leakage"),
    )
    pct = F.when(
        F.col("total_production_cost") > 0,
        F.col("total_leakage") / F.col("total_production_cost") * 100.0,
    ).otherwise(F.lit(0.0))
    return agg.withColumn("leakage_pct", pct)


def recoverable_savings(scored: DataFrame, savings: Savings = Savings()) -> DataFrame:
    """severe share of Critical and High leakage plus mild share of Medium and Low leakage."""
    lvl = F.col("priority_level")
    severe = sum0(F.when(lvl.isin(*savings.severe_levels), F.col("total_leakage")))
    mild = sum0(F.when(lvl.isin(*savings.mild_levels), F.col("total_leakage")))
    return scored.agg(
        (severe * savings.severe_share + mild * savings.mild_share).alias("recoverable")
    )


def _unpivot_one_row(agg: DataFrame, pairs, name_col: str, value_col: str) -> DataFrame:
    """Turn a one-row aggregate into (name, value) rows in the order of `pairs`."""
    stack = F.inline(
        F.array(
            *[
                F.struct(F.lit(label).alias(name_col), F.col(col).alias(value_col))
                for label, col in pairs
            ]
        )
    )
    return agg.select(stack)


def leakage_by_category(leak: DataFrame) -> DataFrame:
    """Six rows (category, leakage): one pass over the runs, then an unpivot."""
    agg = leak.agg(*[sum0(col).alias(col) for _, col in CATEGORY_COLUMNS])
    return _unpivot_one_row(agg, CATEGORY_COLUMNS, "category", "leakage")


def category_share(leak: DataFrame) -> DataFrame:
    """Each category's leakage and its share of the six categories' sum."""
    agg = leak.agg(*[sum0(col).alias(col) for _, col in CATEGORY_COLUMNS])
    total = None
    for _, col in CATEGORY_COLUMNS:
        total = F.col(col) if total is None else total + F.col(col)
    agg = agg.withColumn("_total", total)
    rows = agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(label).alias("category"),
                        F.col(col).alias("leakage"),
                        F.try_divide(F.col(col), F.when(F.col("_total") != 0, F.col("_total"))).alias(
                            "share"
                        ),
                    )
                    for label, col in CATEGORY_COLUMNS
                ]
            )
        )
    )
    return rows


def _sum_by(df: DataFrame, key: str, col: str, out: str | None = None) -> DataFrame:
    return df.groupBy(key).agg(sum0(col).alias(out or col))


def shift_department_matrix(leak: DataFrame) -> DataFrame:
    """Per shift and department: runs, summed leakage and the cell's share of all leakage.

    The share's window has no partition key, but it runs over at most one row per label pair
    (three shifts by four departments).
    """
    cells = leak.groupBy("shift", "department").agg(
        F.count("*").alias("runs"), sum0("total_leakage").alias("total_leakage")
    )
    total = F.sum("total_leakage").over(Window.partitionBy())
    return cells.withColumn(
        "share", F.try_divide(F.col("total_leakage"), F.when(total != 0, total))
    )


def monthly_leakage(leak: DataFrame) -> DataFrame:
    return _sum_by(leak, "month", "total_leakage")


def leakage_by_shift(leak: DataFrame) -> DataFrame:
    return _sum_by(leak, "shift", "total_leakage")


def leakage_by_department(leak: DataFrame) -> DataFrame:
    return _sum_by(leak, "department", "total_leakage")


def expected_vs_actual(leak: DataFrame, labor_per_actual_unit: float = 5.0) -> DataFrame:
    """Unclipped expected and actual cost of material, labor, energy and maintenance."""
    agg = leak.agg(
        sum0("expected_material_cost").alias("em"),
        sum0("material_cost").alias("am"),
        sum0("expected_labor_cost").alias("el"),
        (sum0("overtime_cost") + sum0_long("actual_quantity") * labor_per_actual_unit).alias("al"),
        sum0("expected_energy_cost").alias("ee"),
        sum0("energy_cost").alias("ae"),
        sum0("expected_maintenance_cost").alias("ex"),
        sum0("maintenance_cost").alias("ax"),
    )
    rows = [("Material", "em", "am"), ("Labor", "el", "al"), ("Energy", "ee", "ae"), ("Maintenance", "ex", "ax")]
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("category"),
                        F.col(e).cast("double").alias("expected"),
                        F.col(a).cast("double").alias("actual"),
                    )
                    for n, e, a in rows
                ]
            )
        )
    )


def machine_utilisation(runs: DataFrame) -> DataFrame:
    """Per machine: summed planned and actual quantity and their ratio (null when planned is 0)."""
    return runs.groupBy("machine_id").agg(
        sum0_long("planned_quantity").alias("planned"),
        sum0_long("actual_quantity").alias("actual"),
    ).withColumn("utilisation", safe_ratio(F.col("actual"), F.col("planned")))


def downtime_by_reason(runs: DataFrame) -> DataFrame:
    return _sum_by(runs, "downtime_reason", "downtime_hrs")


def maintenance_vs_downtime(runs: DataFrame) -> DataFrame:
    return runs.groupBy("machine_id").agg(
        sum0("maintenance_cost").alias("maintenance_cost"), sum0("downtime_hrs").alias("downtime_hrs")
    )


def lost_production(unit_value: float = 50.0):
    """Value of output lost against plan; negative when output beats plan."""
    return (F.col("planned_quantity") - F.col("actual_quantity")) * unit_value


def lost_production_by_machine(runs: DataFrame, unit_value: float = 50.0) -> DataFrame:
    return runs.groupBy("machine_id").agg(sum0(lost_production(unit_value)).alias("lost_production"))


def supplier_waste(runs: DataFrame) -> DataFrame:
    """Per supplier id (null and unknown ids included): waste and rejected units."""
    return runs.groupBy("supplier_id").agg(
        sum0("material_waste").alias("material_waste"),
        sum0_long("rejected_units").alias("rejected_units"),
    )


def monthly_rejection_rate(leak: DataFrame) -> DataFrame:
    return leak.groupBy("month").agg(F.avg("rejection_rate").alias("rejection_rate"))


def energy_vs_expected(leak: DataFrame, price_per_kwh: float = 10.0) -> DataFrame:
    """Per department: energy used, expected energy cost, and the kWh that cost implies."""
    return leak.groupBy("department").agg(
        sum0("energy_consumption_kwh").alias("kwh"),
        sum0("expected_energy_cost").alias("expected_energy_cost"),
    ).withColumn("expected_kwh", F.col("expected_energy_cost") / price_per_kwh)


def overtime_by_shift(runs: DataFrame) -> DataFrame:
    return _sum_by(runs, "shift", "overtime_hours")


def monthly_overtime_cost(leak: DataFrame) -> DataFrame:
    return _sum_by(leak, "month", "overtime_cost")


def productivity_by_shift(runs: DataFrame) -> DataFrame:
    """Units produced per production hour, as a ratio of sums."""
    return runs.groupBy("shift").agg(
        safe_ratio(sum0_long("actual_quantity"), sum0("production_time_hrs")).alias("units_per_hr")
    )


def priority_counts(scored: DataFrame) -> DataFrame:
    """Four rows, one per level, empty levels with 0; largest count first."""
    agg = scored.agg(
        *[F.count_if(F.col("priority_level") == lvl).alias(lvl) for lvl in PRIORITY_LEVELS]
    )
    rows = _unpivot_one_row(agg, [(lvl, lvl) for lvl in PRIORITY_LEVELS], "priority_level", "runs")
    return rows.orderBy(F.desc("runs"), F.asc("priority_level"))


def priority_matrix(leak: DataFrame) -> DataFrame:
    """Per machine-product pair: run count and summed leakage."""
    return leak.groupBy("machine_id", "product_id").agg(
        F.count("*").alias("frequency"), sum0("total_leakage").alias("impact")
    )


def downtime_vs_leakage(leak: DataFrame) -> DataFrame:
    return leak.select("run_id", "downtime_hrs", "total_leakage", "shift")


def machine_daily_downtime(runs: DataFrame) -> DataFrame:
    """Per machine: days with runs and the mean of each day's summed downtime."""
    daily = runs.groupBy("machine_id", "date").agg(sum0("downtime_hrs").alias("day_downtime"))
    return daily.groupBy("machine_id").agg(
        F.count("*").alias("active_days"), F.avg("day_downtime").alias("mean_daily_downtime")
    )


def product_supplier_rejection(runs: DataFrame) -> DataFrame:
    return runs.groupBy("product_id", "supplier_id").agg(
        F.count("*").alias("runs"), F.avg("rejection_rate").alias("rejection_rate")
    )


def shift_uplift(runs: DataFrame, base: str = "Morning") -> DataFrame:
    """Mean overtime and rejection per shift, relative to the base shift's means."""
    per_shift = runs.groupBy("shift").agg(
        F.avg("overtime_hours").alias("avg_overtime_hours"),
        F.avg("rejection_rate").alias("avg_rejection_rate"),
    )
    # Base means as scalar subqueries over the (few-row) per-shift table.
    base_rows = per_shift.where(F.col("shift") == base)
    base_ot = base_rows.select(F.max("avg_overtime_hours")).scalar()
    base_rj = base_rows.select(F.max("avg_rejection_rate")).scalar()

    def uplift(v, b):
        return F.when(b != 0, v / b - 1.0)

    return per_shift.select(
        "shift",
        "avg_overtime_hours",
        "avg_rejection_rate",
        uplift(F.col("avg_overtime_hours"), base_ot).alias("overtime_uplift"),
        uplift(F.col("avg_rejection_rate"), base_rj).alias("rejection_uplift"),
    )


def quarterly_leakage_change(leak: DataFrame) -> DataFrame:
    """Leakage per (year, quarter) and its change against the year's first quarter with runs."""
    q = leak.groupBy(F.year("date").alias("year"), F.quarter("date").alias("quarter")).agg(
        sum0("total_leakage").alias("leakage")
    )
    firsts = q.groupBy("year").agg(F.min_by("leakage", "quarter").alias("_first"))
    return q.join(firsts, "year").select(
        "year",
        "quarter",
        "leakage",
        F.when(F.col("_first") != 0, (F.col("leakage") - F.col("_first")) / F.col("_first") * 100.0).alias(
            "change_pct"
        ),
    )
