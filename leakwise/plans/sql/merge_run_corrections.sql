SELECT run_id, max(recorded_at) AS recorded_at, min(recorded_at) AS first_recorded_at,
  count(DISTINCT recorded_at) AS versions
FROM production_runs GROUP BY run_id
