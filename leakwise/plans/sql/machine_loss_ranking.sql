SELECT machine_id, sum(downtime_hrs * 200.0::DOUBLE) AS downtime_cost, sum(maintenance_cost) AS maintenance_cost,
  sum(rework_cost) AS rework_cost, sum(material_waste * 15.0::DOUBLE) AS waste_cost,
  sum(downtime_hrs * 200.0::DOUBLE + maintenance_cost + rework_cost + material_waste * 15.0::DOUBLE) AS total_leakage
FROM runs WHERE machine_id IN (SELECT machine_id FROM dim_machine)
GROUP BY machine_id ORDER BY total_leakage DESC NULLS LAST, machine_id LIMIT 10
