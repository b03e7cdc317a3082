SELECT run_id, total_leakage, impact_score, frequency_score, trend_score, preventability_score,
  priority_score, priority_level
FROM scored
