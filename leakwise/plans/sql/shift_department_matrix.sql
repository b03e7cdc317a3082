WITH c AS (
  SELECT shift, department, count(*) AS runs, coalesce(sum(total_leakage), 0.0) AS total_leakage
  FROM leak GROUP BY shift, department
)
SELECT shift, department, runs, total_leakage,
  CASE WHEN sum(total_leakage) OVER () <> 0 THEN total_leakage / sum(total_leakage) OVER () END AS share
FROM c
