SELECT s.run_id, s.month, s.machine_id, s.product_id, s.total_leakage, s.priority_score, s.priority_level,
  c.total_cascade_loss
FROM scored s JOIN cascade_full c USING (run_id)
