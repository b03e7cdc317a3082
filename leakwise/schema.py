"""Explicit schemas of the run log and its dimensions; nothing is inferred on read."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _D, _S = T.LongType(), T.DoubleType(), T.StringType()

PRODUCTION_RUNS = T.StructType(
    [
        T.StructField("run_id", _L, False),
        T.StructField("date", T.DateType()),
        T.StructField("product_id", _L),
        T.StructField("machine_id", _L),
        T.StructField("shift", _S),
        T.StructField("operator_id", _L),
        T.StructField("supplier_id", _L),
        T.StructField("department", _S),
        T.StructField("planned_quantity", _L),
        T.StructField("actual_quantity", _L),
        T.StructField("production_time_hrs", _D),
        T.StructField("standard_material_usage", _D),
        T.StructField("actual_material_usage", _D),
        T.StructField("material_waste", _D),
        T.StructField("material_cost", _D),
        T.StructField("rejected_units", _L),
        T.StructField("rejection_rate", _D),
        T.StructField("rework_units", _L),
        T.StructField("rework_cost", _D),
        T.StructField("downtime_hrs", _D),
        T.StructField("downtime_reason", _S),
        T.StructField("maintenance_cost", _D),
        T.StructField("energy_consumption_kwh", _D),
        T.StructField("energy_cost", _D),
        T.StructField("overtime_hours", _D),
        T.StructField("overtime_cost", _D),
        T.StructField("transportation_cost", _D),
        T.StructField("fuel_consumption", _D),
        T.StructField("total_production_cost", _D),
        T.StructField("remarks", _S),
        T.StructField("recorded_at", T.TimestampType(), False),
    ]
)

RUN_COLUMNS = tuple(f.name for f in PRODUCTION_RUNS.fields)
DOUBLE_COLUMNS = tuple(f.name for f in PRODUCTION_RUNS.fields if isinstance(f.dataType, T.DoubleType))

DIM_MACHINE = T.StructType(
    [
        T.StructField("machine_id", _L, False),
        T.StructField("machine_type", _S),
        T.StructField("installation_date", T.DateType()),
        T.StructField("maintenance_interval_days", _L),
        T.StructField("department", _S),
        T.StructField("plant_code", _S),
    ]
)

DIM_PRODUCT = T.StructType(
    [
        T.StructField("product_id", _L, False),
        T.StructField("product_name", _S),
        T.StructField("product_category", _S),
        T.StructField("standard_cost", _D),
        T.StructField("selling_price", _D),
    ]
)

DIM_SUPPLIER = T.StructType(
    [
        T.StructField("supplier_id", _L, False),
        T.StructField("supplier_name", _S),
        T.StructField("supplier_rating", _D),
        T.StructField("location", _S),
    ]
)

DIM_OPERATOR = T.StructType(
    [
        T.StructField("operator_id", _L, False),
        T.StructField("operator_name", _S),
        T.StructField("skill_level", _S),
        T.StructField("shift_preference", _S),
    ]
)

TABLE_SCHEMAS = {
    "production_runs": PRODUCTION_RUNS,
    "dim_machine": DIM_MACHINE,
    "dim_product": DIM_PRODUCT,
    "dim_supplier": DIM_SUPPLIER,
    "dim_operator": DIM_OPERATOR,
}

CASCADE = T.StructType(
    [
        T.StructField("run_id", _L),
        T.StructField("machine_id", _L),
        T.StructField("product_id", _L),
        T.StructField("shift", _S),
        T.StructField("direct_loss", _D),
        T.StructField("indirect_loss", _D),
        T.StructField("total_cascade_loss", _D),
        T.StructField("downtime_reason", _S),
    ]
)
