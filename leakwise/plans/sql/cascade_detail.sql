WITH first AS (
  SELECT machine_id FROM cascade_full GROUP BY machine_id ORDER BY min(run_id), machine_id LIMIT 1
)
SELECT run_id, direct_loss, indirect_loss, total_cascade_loss
FROM cascade_full WHERE machine_id = (SELECT machine_id FROM first)
