SELECT department, coalesce(sum(energy_consumption_kwh), 0.0) AS kwh,
  coalesce(sum(expected_energy_cost), 0.0) AS expected_energy_cost,
  coalesce(sum(expected_energy_cost), 0.0) / 10.0 AS expected_kwh
FROM leak GROUP BY department
