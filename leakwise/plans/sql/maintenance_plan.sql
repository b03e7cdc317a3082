-- Planned services per machine, and its breakdowns from the last one up to the latest run.
WITH listed AS (
  SELECT machine_id, installation_date AS installed,
    CASE WHEN maintenance_interval_days >= 1 THEN maintenance_interval_days END AS days,
    (SELECT max(date) FROM runs) AS as_of
  FROM dim_machine
  QUALIFY row_number() OVER (PARTITION BY machine_id
    ORDER BY installation_date DESC NULLS LAST, maintenance_interval_days NULLS LAST) = 1
),
services AS (
  SELECT *, CASE WHEN installed <= as_of
    THEN installed + CAST((as_of - installed) // days * days AS INTEGER) END AS last_service
  FROM listed
)
SELECT s.machine_id, last_service,
  CASE WHEN days IS NOT NULL THEN coalesce(last_service, installed) + CAST(days AS INTEGER) END AS next_service,
  CASE WHEN last_service IS NOT NULL THEN coalesce(sum(l.downtime_hrs), 0.0) END AS breakdown_hrs,
  CASE WHEN last_service IS NOT NULL THEN coalesce(sum(l.total_leakage), 0.0) END AS breakdown_leakage
FROM services s LEFT JOIN leak l
  ON l.machine_id = s.machine_id AND l.downtime_reason = 'Breakdown' AND l.date BETWEEN last_service AND as_of
GROUP BY s.machine_id, last_service, installed, days
