"""Publish every report behind the dashboard's seven pages, all from one stored table of scored runs.

Outputs under `out_dir`: `scored_runs/` (by month), `cascade_rows/` for the view of one machine,
`reports/<name>/` with all columns of each report, and `_MANIFEST/`, emptied before the first write and
filled after the last. Reports run side by side; if one fails, so does the run, and the manifest stays
empty.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from leakwise.config import JobConfig
from leakwise.operators import cascade, reports, scenarios, topk
from leakwise.plans.batch import write_manifest
from leakwise.plans.common import DEFAULT, scored
from leakwise.session import work_dir
from leakwise.sources.files import write_by_month

#: Reports that are written at the same time.
SIDE_BY_SIDE = 4


@dataclass(frozen=True)
class Report:
    """A report of one page: how it follows from the scored runs, and the columns that name its rows."""

    page: int
    name: str
    build: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...] = ()


REPORTS = (
    Report(1, "executive_kpis", reports.executive_kpis),
    Report(1, "recoverable_savings", reports.recoverable_savings),
    Report(1, "top_machines", topk.top_machines, ("machine_id",)),
    Report(1, "leakage_by_category", reports.leakage_by_category, ("category",)),
    Report(1, "monthly_leakage", reports.monthly_leakage, ("month",)),
    Report(2, "expected_vs_actual", reports.expected_vs_actual, ("category",)),
    Report(2, "top_products", topk.top_products, ("product_id",)),
    Report(2, "leakage_by_shift", reports.leakage_by_shift, ("shift",)),
    Report(2, "leakage_by_department", reports.leakage_by_department, ("department",)),
    Report(3, "machine_utilisation", reports.machine_utilisation, ("machine_id",)),
    Report(3, "downtime_by_reason", reports.downtime_by_reason, ("downtime_reason",)),
    Report(3, "maintenance_vs_downtime", reports.maintenance_vs_downtime, ("machine_id",)),
    Report(3, "lost_production_by_machine", reports.lost_production_by_machine, ("machine_id",)),
    Report(4, "top_material_variance", topk.top_material_variance, ("product_id",)),
    Report(4, "supplier_waste", reports.supplier_waste, ("supplier_id",)),
    Report(4, "monthly_rejection_rate", reports.monthly_rejection_rate, ("month",)),
    Report(4, "top_rework_products", topk.top_rework_products, ("product_id",)),
    Report(5, "energy_vs_expected", reports.energy_vs_expected, ("department",)),
    Report(5, "overtime_by_shift", reports.overtime_by_shift, ("shift",)),
    Report(5, "monthly_overtime_cost", reports.monthly_overtime_cost, ("month",)),
    Report(5, "productivity_by_shift", reports.productivity_by_shift, ("shift",)),
    Report(6, "cascade_by_machine", lambda runs: cascade.aggregate_cascade(cascade.compute_cascade(runs)), ("machine_id",)),
    Report(6, "downtime_savings_curve", scenarios.downtime_savings_curve, ("pct",)),
    Report(7, "problem_table", topk.problem_table, ("machine_id", "product_id", "shift", "downtime_reason")),
    Report(7, "priority_matrix", reports.priority_matrix, ("machine_id", "product_id")),
)


def measures_of(report: Report, table: DataFrame) -> DataFrame:
    """One row per row of `table` and numeric column outside the report's key: page, report, item, measure, value."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in report.key]
    numbers = [f.name for f in table.schema if isinstance(f.dataType, NumericType) and f.name not in report.key]
    measures = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in numbers])
    item = F.concat_ws("|", *parts) if parts else F.lit("")
    return table.select(F.lit(report.page).alias("page"), F.lit(report.name).alias("report"), item.alias("item"), F.inline(measures))


def refresh(spark: SparkSession, runs: DataFrame, out_dir: str, wanted: tuple[Report, ...] = REPORTS, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Write the scored `runs`, the cascade rows and all reports, and return the reports' figures."""
    write_manifest(spark, out_dir, [])
    write_by_month(runs, f"{out_dir}/scored_runs")
    runs = spark.read.schema(runs.schema).parquet(f"{out_dir}/scored_runs")
    cascade.compute_cascade(runs, cfg.cascade_rules).write.mode("overwrite").parquet(f"{out_dir}/cascade_rows")

    def publish(report: Report) -> DataFrame:
        path = f"{out_dir}/reports/{report.name}"
        report.build(runs).write.mode("overwrite").parquet(path)
        return measures_of(report, spark.read.parquet(path))

    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        # A failed report raises its error here, before the manifest is filled.
        figures = list(pool.map(inheritable_thread_target(spark)(publish), wanted))
    write_manifest(spark, out_dir, ["scored_runs", "cascade_rows", *[f"reports/{r.name}" for r in wanted]])
    return reduce(DataFrame.union, figures)


def dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All reports of the dashboard over the tables in `data_dir`, published below `out_dir`."""
    return refresh(spark, scored(spark, data_dir), out_dir or work_dir(spark, "dashboard_refresh"))
