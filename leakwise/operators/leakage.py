"""Calendar fields, expected costs and the six leakage categories of each run.

Everything here is a narrow projection: no exchange, one whole-stage-codegen span. Clipping uses
`when` so that a null input keeps a null result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakwise.config import LeakageRates
from leakwise.functions.columns import month_string, pos

CATEGORY_COLUMNS = (
    ("Material", "material_leakage"),
    ("Labor", "labor_leakage"),
    ("Energy", "energy_leakage"),
    ("Maintenance", "maintenance_leakage"),
    ("Quality", "quality_leakage"),
    ("Downtime", "downtime_leakage"),
)

ENRICHED_COLUMNS = (
    "month",
    "week",
    "day_of_week",
    "expected_material_cost",
    "expected_labor_cost",
    "expected_energy_cost",
    "expected_maintenance_cost",
    *[c for _, c in CATEGORY_COLUMNS],
    "total_leakage",
)


def with_calendar(runs: DataFrame) -> DataFrame:
    """month (yyyy-MM), ISO week number and full English weekday name."""
    return runs.withColumns(
        {
            "month": month_string(F.col("date")),
            "week": F.weekofyear("date"),
            "day_of_week": F.date_format("date", "EEEE"),
        }
    )


def with_expected_costs(runs: DataFrame, rates: LeakageRates = LeakageRates()) -> DataFrame:
    """Expected material, labor, energy and maintenance cost of each run."""
    c = F.col
    return runs.withColumns(
        {
            "expected_material_cost": c("standard_material_usage") * rates.material_per_standard_unit,
            "expected_labor_cost": c("planned_quantity") * rates.labor_per_planned_unit,
            "expected_energy_cost": c("planned_quantity") * rates.energy_per_planned_unit,
            "expected_maintenance_cost": c("planned_quantity") * rates.maintenance_per_planned_unit,
        }
    )


def with_leakage(runs: DataFrame, rates: LeakageRates = LeakageRates()) -> DataFrame:
    """Add calendar fields, expected costs, the six categories and their total."""
    c = F.col
    df = with_expected_costs(with_calendar(runs), rates)
    df = df.withColumns(
        {
            "material_leakage": pos(c("material_cost") - c("expected_material_cost")),
            "labor_leakage": pos(
                c("overtime_cost")
                + c("actual_quantity") * rates.labor_per_actual_unit
                - c("expected_labor_cost")
            ),
            "energy_leakage": pos(c("energy_cost") - c("expected_energy_cost")),
            "maintenance_leakage": pos(c("maintenance_cost") - c("expected_maintenance_cost")),
            "quality_leakage": c("rework_cost")
            + c("rejected_units") * rates.quality_per_rejected_unit,
            "downtime_leakage": c("downtime_hrs") * rates.downtime_per_hour,
        }
    )
    total = c(CATEGORY_COLUMNS[0][1])
    for _, name in CATEGORY_COLUMNS[1:]:
        total = total + c(name)
    return df.withColumn("total_leakage", total)


def leakage_table(runs: DataFrame, rates: LeakageRates = LeakageRates()) -> DataFrame:
    """run_id plus the enrichment columns only."""
    return with_leakage(runs, rates).select("run_id", *ENRICHED_COLUMNS)
