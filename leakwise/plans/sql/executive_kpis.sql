SELECT coalesce(sum(total_production_cost), 0.0) AS total_production_cost,
  coalesce(sum(total_leakage), 0.0) AS total_leakage,
  CASE WHEN coalesce(sum(total_production_cost), 0.0) > 0
    THEN coalesce(sum(total_leakage), 0.0) / sum(total_production_cost) * 100.0 ELSE 0.0 END AS leakage_pct
FROM leak
