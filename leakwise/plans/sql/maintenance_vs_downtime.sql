SELECT machine_id, coalesce(sum(maintenance_cost), 0.0) AS maintenance_cost,
  coalesce(sum(downtime_hrs), 0.0) AS downtime_hrs
FROM runs GROUP BY machine_id
