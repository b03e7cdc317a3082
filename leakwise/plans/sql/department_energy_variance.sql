SELECT department, sum(energy_consumption_kwh) AS actual_energy, sum(actual_quantity * 0.8::DOUBLE) AS expected_energy,
  sum(energy_consumption_kwh - actual_quantity * 0.8::DOUBLE) AS energy_variance, sum(energy_cost) AS energy_cost
FROM runs GROUP BY department ORDER BY energy_variance DESC NULLS LAST, department
