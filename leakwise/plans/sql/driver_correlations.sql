WITH a AS (
  SELECT
    CASE WHEN stddev_samp(CASE WHEN total_leakage IS NOT NULL THEN downtime_hrs END) * stddev_samp(CASE WHEN downtime_hrs IS NOT NULL THEN total_leakage END) <> 0
      THEN covar_samp(downtime_hrs, total_leakage) / (stddev_samp(CASE WHEN total_leakage IS NOT NULL THEN downtime_hrs END) * stddev_samp(CASE WHEN downtime_hrs IS NOT NULL THEN total_leakage END)) END AS c1,
    count(*) FILTER (WHERE downtime_hrs IS NOT NULL AND total_leakage IS NOT NULL) AS n1,
    CASE WHEN stddev_samp(CASE WHEN rejection_rate IS NOT NULL THEN overtime_hours END) * stddev_samp(CASE WHEN overtime_hours IS NOT NULL THEN rejection_rate END) <> 0
      THEN covar_samp(overtime_hours, rejection_rate) / (stddev_samp(CASE WHEN rejection_rate IS NOT NULL THEN overtime_hours END) * stddev_samp(CASE WHEN overtime_hours IS NOT NULL THEN rejection_rate END)) END AS c2,
    count(*) FILTER (WHERE overtime_hours IS NOT NULL AND rejection_rate IS NOT NULL) AS n2
  FROM leak
)
SELECT 'downtime_hrs~total_leakage' AS pair, c1 AS correlation, n1 AS n FROM a UNION ALL
SELECT 'overtime_hours~rejection_rate', c2, n2 FROM a
