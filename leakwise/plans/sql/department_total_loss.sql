SELECT department,
  sum(material_cost - standard_material_usage * 10.0::DOUBLE) + sum(overtime_cost) + sum(downtime_hrs * 200.0::DOUBLE)
    + sum(rework_cost) + sum(maintenance_cost) AS total_leakage
FROM runs GROUP BY department ORDER BY total_leakage DESC NULLS LAST, department
