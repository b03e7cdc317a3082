-- Calendar fields, expected costs and the six clipped leakage categories.
leak_base AS (
  SELECT *,
    strftime(date, '%Y-%m') AS month,
    CAST(week(date) AS INTEGER) AS week,
    dayname(date) AS day_of_week,
    10.0::DOUBLE * standard_material_usage AS expected_material_cost,
    2.0::DOUBLE * planned_quantity AS expected_labor_cost,
    1.5::DOUBLE * planned_quantity AS expected_energy_cost,
    0.5::DOUBLE * planned_quantity AS expected_maintenance_cost
  FROM runs
),
leak_cat AS (
  SELECT *,
    CASE WHEN material_cost - expected_material_cost < 0 THEN 0.0
      ELSE material_cost - expected_material_cost END AS material_leakage,
    CASE WHEN overtime_cost + 5.0::DOUBLE * actual_quantity - expected_labor_cost < 0 THEN 0.0
      ELSE overtime_cost + 5.0::DOUBLE * actual_quantity - expected_labor_cost END AS labor_leakage,
    CASE WHEN energy_cost - expected_energy_cost < 0 THEN 0.0
      ELSE energy_cost - expected_energy_cost END AS energy_leakage,
    CASE WHEN maintenance_cost - expected_maintenance_cost < 0 THEN 0.0
      ELSE maintenance_cost - expected_maintenance_cost END AS maintenance_leakage,
    rework_cost + 5.0::DOUBLE * rejected_units AS quality_leakage,
    200.0::DOUBLE * downtime_hrs AS downtime_leakage
  FROM leak_base
),
leak AS (
  SELECT *,
    material_leakage + labor_leakage + energy_leakage + maintenance_leakage + quality_leakage
      + downtime_leakage AS total_leakage
  FROM leak_cat
)
