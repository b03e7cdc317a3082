WITH first AS (
  SELECT machine_id FROM cascade_full GROUP BY machine_id ORDER BY min(run_id), machine_id LIMIT 1
)
SELECT (SELECT machine_id FROM first) AS machine_id,
  coalesce(sum(direct_loss), 0.0) AS direct_loss, coalesce(sum(indirect_loss), 0.0) AS indirect_loss,
  coalesce(sum(direct_loss), 0.0) + coalesce(sum(indirect_loss), 0.0) AS total
FROM cascade_full WHERE machine_id = (SELECT machine_id FROM first)
