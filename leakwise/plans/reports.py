"""Report jobs over the current valid runs; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwise.functions.columns import safe_ratio, sum0, sum0_long
from leakwise.operators import drivers, diagnostics, measures, reports, scenarios, sql_reports, topk
from leakwise.operators.cascade import indirect_loss
from leakwise.operators.dimensions import current_machines as _current_machines
from leakwise.operators.dimensions import register_star
from leakwise.operators.dimensions import runs_star_view as _runs_star_view
from leakwise.plans.common import DEFAULT, clean, dimension, leak, raw_runs, scored
from leakwise.session import work_dir

# Dashboard reports -----------------------------------------------------------------------------


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.executive_kpis(leak(spark, data_dir))


def recoverable_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recoverable_savings(scored(spark, data_dir))


def leakage_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.leakage_by_category(leak(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_share(leak(spark, data_dir))


def shift_department_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shift_department_matrix(leak(spark, data_dir))


def monthly_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_leakage(leak(spark, data_dir))


def expected_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.expected_vs_actual(leak(spark, data_dir))


def leakage_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.leakage_by_shift(leak(spark, data_dir))


def leakage_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.leakage_by_department(leak(spark, data_dir))


def machine_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.machine_utilisation(clean(spark, data_dir))


def downtime_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.downtime_by_reason(clean(spark, data_dir))


def maintenance_vs_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.maintenance_vs_downtime(clean(spark, data_dir))


def lost_production_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lost_production_by_machine(clean(spark, data_dir), DEFAULT.savings.lost_unit_value)


def supplier_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.supplier_waste(clean(spark, data_dir))


def monthly_rejection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_rejection_rate(leak(spark, data_dir))


def energy_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.energy_vs_expected(leak(spark, data_dir))


def overtime_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overtime_by_shift(clean(spark, data_dir))


def monthly_overtime_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_overtime_cost(leak(spark, data_dir))


def productivity_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.productivity_by_shift(clean(spark, data_dir))


def priority_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.priority_counts(scored(spark, data_dir))


def priority_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.priority_matrix(leak(spark, data_dir))


def downtime_vs_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.downtime_vs_leakage(leak(spark, data_dir))


def machine_daily_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.machine_daily_downtime(clean(spark, data_dir))


def product_supplier_rejection(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_supplier_rejection(clean(spark, data_dir))


def shift_uplift(spark: SparkSession, data_dir: str, base: str = "Morning") -> DataFrame:
    return reports.shift_uplift(clean(spark, data_dir), base)


def quarterly_leakage_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quarterly_leakage_change(leak(spark, data_dir))


def machine_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per machine: utilisation, downtime, maintenance, lost output, leakage, cascade."""
    runs = compute_cascade_with_leak(spark, data_dir)
    return runs.groupBy("machine_id").agg(
        F.count("*").alias("runs"),
        safe_ratio(sum0_long("actual_quantity"), sum0_long("planned_quantity")).alias("utilisation"),
        sum0("downtime_hrs").alias("downtime_hrs"),
        sum0("maintenance_cost").alias("maintenance_cost"),
        sum0(reports.lost_production(DEFAULT.savings.lost_unit_value)).alias("lost_production"),
        sum0("total_leakage").alias("total_leakage"),
        sum0("total_cascade_loss").alias("total_cascade_loss"),
    )


def compute_cascade_with_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched runs with the cascade columns added in the same projection."""
    df = leak(spark, data_dir)
    return df.withColumn("indirect_loss", indirect_loss(DEFAULT.cascade_rules)).withColumn(
        "total_cascade_loss", F.col("total_leakage") + F.col("indirect_loss")
    )


# Top-k and the action list ---------------------------------------------------------------------


def top_machines(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return topk.top_machines(leak(spark, data_dir), n)


def top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return topk.top_products(leak(spark, data_dir), n)


def top_material_variance(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return topk.top_material_variance(clean(spark, data_dir), n)


def top_rework_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return topk.top_rework_products(clean(spark, data_dir), n)


def top_critical_runs(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return topk.top_critical_runs(scored(spark, data_dir), n)


def problem_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return topk.problem_table(scored(spark, data_dir)).orderBy(
        F.desc("total_leakage"), *[F.asc_nulls_first(k) for k in topk.PROBLEM_KEY]
    )


def top_problems(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return topk.top_problems(scored(spark, data_dir), n)


def fix_first(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return topk.fix_first(scored(spark, data_dir), n)


def top_sources_with_ties(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return topk.top_sources_with_ties(leak(spark, data_dir), n)


# What-if ---------------------------------------------------------------------------------------


def what_if_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.what_if_savings(clean(spark, data_dir), DEFAULT.scenarios)


def downtime_savings_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.downtime_savings_curve(leak(spark, data_dir))


# SQL reports -----------------------------------------------------------------------------------


def total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_reports.total_cost(clean(spark, data_dir))


def monthly_cost_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_reports.monthly_cost_variance(clean(spark, data_dir)).orderBy("month")


def machine_loss_ranking(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return sql_reports.machine_loss_ranking(clean(spark, data_dir), dimension(spark, data_dir, "dim_machine"), n)


def supplier_material_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_reports.supplier_material_variance(clean(spark, data_dir), dimension(spark, data_dir, "dim_supplier"))


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_reports.supplier_scorecard(clean(spark, data_dir), dimension(spark, data_dir, "dim_supplier"))


def shift_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_reports.shift_performance(clean(spark, data_dir))


def product_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_reports.product_quality(clean(spark, data_dir), dimension(spark, data_dir, "dim_product"))


def department_energy_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_reports.department_energy_variance(clean(spark, data_dir))


def monthly_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_reports.monthly_overtime(clean(spark, data_dir))


def department_total_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_reports.department_total_loss(clean(spark, data_dir))


def leakage_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_reports.leakage_moving_average(clean(spark, data_dir))


# BI measures -----------------------------------------------------------------------------------


def _measure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored runs with their cascade loss, the table the BI measures slice."""
    df = scored(spark, data_dir)
    return df.withColumn(
        "total_cascade_loss", F.col("total_leakage") + indirect_loss(DEFAULT.cascade_rules)
    )


def bi_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.measures(_measure_table(spark, data_dir))


def bi_measures_by_month_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.measures(_measure_table(spark, data_dir), by=("month", "machine_id"))


# Diagnostics and dimensions --------------------------------------------------------------------


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.null_profile(raw_runs(spark, data_dir))


def downtime_outliers(spark: SparkSession, data_dir: str, q: float = 0.98) -> DataFrame:
    return diagnostics.downtime_outliers(clean(spark, data_dir), q)


def driver_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.driver_correlations(leak(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    dims = {
        "machine_id": dimension(spark, data_dir, "dim_machine"),
        "product_id": dimension(spark, data_dir, "dim_product"),
        "supplier_id": dimension(spark, data_dir, "dim_supplier"),
        "operator_id": dimension(spark, data_dir, "dim_operator"),
    }
    return diagnostics.orphan_keys(clean(spark, data_dir), dims)


def current_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current_machines(dimension(spark, data_dir, "dim_machine"))


def runs_star_view(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The star view; runs and the three dimensions are also registered as SQL views.

    Unmatched keys are written to `out_dir/orphan_keys` before the views are registered, so the
    report on what the view cannot resolve always exists beside it.
    """
    out_dir = out_dir or work_dir(spark, "runs_star_view")
    orphan_keys(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/orphan_keys")
    runs = clean(spark, data_dir)
    dims = {n: dimension(spark, data_dir, n) for n in ("dim_machine", "dim_product", "dim_supplier")}
    # One row per machine, or a join with the view would count the runs of machines listed twice.
    register_star({"production_runs_clean": runs, **dims, "dim_machine": _current_machines(dims["dim_machine"])})
    return _runs_star_view(runs, dims["dim_machine"], dims["dim_product"], dims["dim_supplier"])



def machine_age_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.machine_age_downtime(leak(spark, data_dir), dimension(spark, data_dir, "dim_machine"))


def operator_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.operator_performance(clean(spark, data_dir), dimension(spark, data_dir, "dim_operator"))


def late_record_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.late_record_profile(raw_runs(spark, data_dir))


def monthly_maintenance_transport_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.monthly_maintenance_transport_variance(clean(spark, data_dir))
