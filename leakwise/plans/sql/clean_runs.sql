-- Current version per run, labels normalised, NaN as null, valid versions only.
current_versions AS (
  SELECT * FROM production_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY recorded_at DESC) = 1
),
normalized AS (
  SELECT
    run_id, date, product_id, machine_id,
    CASE lower(trim(shift)) WHEN 'morning' THEN 'Morning' WHEN 'afternoon' THEN 'Afternoon'
      WHEN 'night' THEN 'Night' END AS shift,
    operator_id, supplier_id,
    CASE lower(trim(department)) WHEN 'assembly' THEN 'Assembly' WHEN 'machining' THEN 'Machining'
      WHEN 'painting' THEN 'Painting' WHEN 'welding' THEN 'Welding' END AS department,
    planned_quantity, actual_quantity,
    CASE WHEN isnan(production_time_hrs) THEN NULL ELSE production_time_hrs END AS production_time_hrs,
    CASE WHEN isnan(standard_material_usage) THEN NULL ELSE standard_material_usage END AS standard_material_usage,
    CASE WHEN isnan(actual_material_usage) THEN NULL ELSE actual_material_usage END AS actual_material_usage,
    CASE WHEN isnan(material_waste) THEN NULL ELSE material_waste END AS material_waste,
    CASE WHEN isnan(material_cost) THEN NULL ELSE material_cost END AS material_cost,
    rejected_units,
    CASE WHEN isnan(rejection_rate) THEN NULL ELSE rejection_rate END AS rejection_rate,
    rework_units,
    CASE WHEN isnan(rework_cost) THEN NULL ELSE rework_cost END AS rework_cost,
    CASE WHEN isnan(downtime_hrs) THEN NULL ELSE downtime_hrs END AS downtime_hrs,
    CASE lower(trim(downtime_reason)) WHEN 'breakdown' THEN 'Breakdown' WHEN 'setup' THEN 'Setup'
      WHEN 'maintenance' THEN 'Maintenance' WHEN 'no power' THEN 'No Power' END AS downtime_reason,
    CASE WHEN isnan(maintenance_cost) THEN NULL ELSE maintenance_cost END AS maintenance_cost,
    CASE WHEN isnan(energy_consumption_kwh) THEN NULL ELSE energy_consumption_kwh END AS energy_consumption_kwh,
    CASE WHEN isnan(energy_cost) THEN NULL ELSE energy_cost END AS energy_cost,
    CASE WHEN isnan(overtime_hours) THEN NULL ELSE overtime_hours END AS overtime_hours,
    CASE WHEN isnan(overtime_cost) THEN NULL ELSE overtime_cost END AS overtime_cost,
    CASE WHEN isnan(transportation_cost) THEN NULL ELSE transportation_cost END AS transportation_cost,
    CASE WHEN isnan(fuel_consumption) THEN NULL ELSE fuel_consumption END AS fuel_consumption,
    CASE WHEN isnan(total_production_cost) THEN NULL ELSE total_production_cost END AS total_production_cost,
    remarks, recorded_at
  FROM current_versions
),
checked AS (
  SELECT *,
    date IS NULL AS missing_date,
    machine_id IS NULL AS missing_machine,
    product_id IS NULL AS missing_product,
    shift IS NULL AS bad_shift,
    department IS NULL AS bad_department,
    downtime_reason IS NULL AS bad_downtime_reason,
    coalesce(planned_quantity <= 0, TRUE) AS bad_planned_quantity,
    coalesce(actual_quantity < 0, FALSE) AS negative_actual_quantity,
    coalesce(downtime_hrs < 0, FALSE) AS negative_downtime,
    coalesce(rejection_rate < 0 OR rejection_rate > 1, FALSE) AS rejection_rate_out_of_range
  FROM normalized
),
runs AS (
  SELECT * EXCLUDE (missing_date, missing_machine, missing_product, bad_shift, bad_department,
    bad_downtime_reason, bad_planned_quantity, negative_actual_quantity, negative_downtime,
    rejection_rate_out_of_range)
  FROM checked
  WHERE NOT (missing_date OR missing_machine OR missing_product OR bad_shift OR bad_department
    OR bad_downtime_reason OR bad_planned_quantity OR negative_actual_quantity OR negative_downtime
    OR rejection_rate_out_of_range)
)
