SELECT run_id, month, week, day_of_week, expected_material_cost, expected_labor_cost,
  expected_energy_cost, expected_maintenance_cost, material_leakage, labor_leakage, energy_leakage,
  maintenance_leakage, quality_leakage, downtime_leakage, total_leakage
FROM leak
