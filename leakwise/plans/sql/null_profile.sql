SELECT column_name AS "column", missing, records FROM (
  UNPIVOT (
    SELECT count(*) AS records,
      count(*) FILTER (WHERE run_id IS NULL) AS run_id,
      count(*) FILTER (WHERE date IS NULL) AS date,
      count(*) FILTER (WHERE product_id IS NULL) AS product_id,
      count(*) FILTER (WHERE machine_id IS NULL) AS machine_id,
      count(*) FILTER (WHERE shift IS NULL) AS shift,
      count(*) FILTER (WHERE operator_id IS NULL) AS operator_id,
      count(*) FILTER (WHERE supplier_id IS NULL) AS supplier_id,
      count(*) FILTER (WHERE department IS NULL) AS department,
      count(*) FILTER (WHERE planned_quantity IS NULL) AS planned_quantity,
      count(*) FILTER (WHERE actual_quantity IS NULL) AS actual_quantity,
      count(*) FILTER (WHERE production_time_hrs IS NULL OR isnan(production_time_hrs)) AS production_time_hrs,
      count(*) FILTER (WHERE standard_material_usage IS NULL OR isnan(standard_material_usage)) AS standard_material_usage,
      count(*) FILTER (WHERE actual_material_usage IS NULL OR isnan(actual_material_usage)) AS actual_material_usage,
      count(*) FILTER (WHERE material_waste IS NULL OR isnan(material_waste)) AS material_waste,
      count(*) FILTER (WHERE material_cost IS NULL OR isnan(material_cost)) AS material_cost,
      count(*) FILTER (WHERE rejected_units IS NULL) AS rejected_units,
      count(*) FILTER (WHERE rejection_rate IS NULL OR isnan(rejection_rate)) AS rejection_rate,
      count(*) FILTER (WHERE rework_units IS NULL) AS rework_units,
      count(*) FILTER (WHERE rework_cost IS NULL OR isnan(rework_cost)) AS rework_cost,
      count(*) FILTER (WHERE downtime_hrs IS NULL OR isnan(downtime_hrs)) AS downtime_hrs,
      count(*) FILTER (WHERE downtime_reason IS NULL) AS downtime_reason,
      count(*) FILTER (WHERE maintenance_cost IS NULL OR isnan(maintenance_cost)) AS maintenance_cost,
      count(*) FILTER (WHERE energy_consumption_kwh IS NULL OR isnan(energy_consumption_kwh)) AS energy_consumption_kwh,
      count(*) FILTER (WHERE energy_cost IS NULL OR isnan(energy_cost)) AS energy_cost,
      count(*) FILTER (WHERE overtime_hours IS NULL OR isnan(overtime_hours)) AS overtime_hours,
      count(*) FILTER (WHERE overtime_cost IS NULL OR isnan(overtime_cost)) AS overtime_cost,
      count(*) FILTER (WHERE transportation_cost IS NULL OR isnan(transportation_cost)) AS transportation_cost,
      count(*) FILTER (WHERE fuel_consumption IS NULL OR isnan(fuel_consumption)) AS fuel_consumption,
      count(*) FILTER (WHERE total_production_cost IS NULL OR isnan(total_production_cost)) AS total_production_cost,
      count(*) FILTER (WHERE remarks IS NULL) AS remarks,
      count(*) FILTER (WHERE recorded_at IS NULL) AS recorded_at
    FROM production_runs
  ) ON COLUMNS(* EXCLUDE (records)) INTO NAME column_name VALUE missing
)
