SELECT machine_id, min(run_id) AS first_run_id,
  row_number() OVER (ORDER BY min(run_id)) AS position
FROM cascade_full GROUP BY machine_id
