SELECT coalesce(sum(s.total_leakage), 0.0) AS total_leakage,
  coalesce(sum(s.total_production_cost), 0.0) AS production_cost,
  CASE WHEN coalesce(sum(s.total_production_cost), 0.0) <> 0
    THEN coalesce(sum(s.total_leakage), 0.0) / sum(s.total_production_cost) ELSE 0.0 END AS leakage_ratio,
  coalesce(sum(s.material_leakage), 0.0) AS material_leakage, coalesce(sum(s.energy_leakage), 0.0) AS energy_leakage,
  coalesce(sum(s.quality_leakage), 0.0) AS quality_loss, coalesce(sum(s.downtime_hrs), 0.0) * 200.0 AS downtime_loss,
  avg(s.priority_score) AS priority_score, coalesce(sum(c.total_cascade_loss), 0.0) AS cascade_loss,
  coalesce(sum(s.total_leakage * CASE WHEN s.priority_level IN ('Critical', 'High') THEN 0.7 ELSE 0.3 END), 0.0)
    AS recoverable_savings
FROM scored s JOIN cascade_full c USING (run_id)
