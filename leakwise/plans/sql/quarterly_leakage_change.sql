WITH q AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
    coalesce(sum(total_leakage), 0.0) AS leakage
  FROM leak GROUP BY ALL
),
f AS (SELECT year, arg_min(leakage, quarter) AS first FROM q GROUP BY year)
SELECT q.year, q.quarter, q.leakage,
  CASE WHEN f.first <> 0 THEN (q.leakage - f.first) / f.first * 100.0 END AS change_pct
FROM q JOIN f USING (year)
