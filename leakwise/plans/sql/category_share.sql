WITH s AS (
  SELECT coalesce(sum(material_leakage), 0.0) AS m1, coalesce(sum(labor_leakage), 0.0) AS m2,
    coalesce(sum(energy_leakage), 0.0) AS m3, coalesce(sum(maintenance_leakage), 0.0) AS m4,
    coalesce(sum(quality_leakage), 0.0) AS m5, coalesce(sum(downtime_leakage), 0.0) AS m6
  FROM leak
),
c AS (
  SELECT 'Material' AS category, m1 AS leakage FROM s UNION ALL
  SELECT 'Labor', m2 FROM s UNION ALL
  SELECT 'Energy', m3 FROM s UNION ALL
  SELECT 'Maintenance', m4 FROM s UNION ALL
  SELECT 'Quality', m5 FROM s UNION ALL
  SELECT 'Downtime', m6 FROM s
)
SELECT category, leakage,
  CASE WHEN sum(leakage) OVER () <> 0 THEN leakage / sum(leakage) OVER () END AS share
FROM c
