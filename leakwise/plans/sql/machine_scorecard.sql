SELECT l.machine_id, count(*) AS runs,
  CASE WHEN coalesce(sum(planned_quantity), 0) <> 0
    THEN coalesce(sum(actual_quantity), 0)::DOUBLE / sum(planned_quantity)::DOUBLE END AS utilisation,
  coalesce(sum(downtime_hrs), 0.0) AS downtime_hrs, coalesce(sum(maintenance_cost), 0.0) AS maintenance_cost,
  coalesce(sum((planned_quantity - actual_quantity) * 50.0::DOUBLE), 0.0) AS lost_production,
  coalesce(sum(l.total_leakage), 0.0) AS total_leakage, coalesce(sum(c.total_cascade_loss), 0.0) AS total_cascade_loss
FROM leak l JOIN cascade_full c USING (run_id) GROUP BY l.machine_id
