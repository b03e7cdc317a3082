SELECT CAST(date_trunc('month', date) AS DATE) AS month,
  sum(planned_quantity * 10.0::DOUBLE) AS expected_material, sum(material_cost) AS actual_material,
  sum(material_cost) - sum(planned_quantity * 10.0::DOUBLE) AS material_leakage,
  sum(planned_quantity * 2.0::DOUBLE) AS expected_labor, sum(overtime_cost + actual_quantity * 5.0::DOUBLE) AS actual_labor,
  sum(overtime_cost + actual_quantity * 5.0::DOUBLE) - sum(planned_quantity * 2.0::DOUBLE) AS labor_leakage,
  sum(planned_quantity * 1.5::DOUBLE) AS expected_energy, sum(energy_cost) AS actual_energy,
  sum(energy_cost) - sum(planned_quantity * 1.5::DOUBLE) AS energy_leakage
FROM runs GROUP BY 1 ORDER BY 1
