WITH s AS (SELECT coalesce(sum(downtime_leakage), 0.0) AS l FROM leak)
SELECT CAST(p.pct AS INTEGER) AS pct, s.l * p.pct / 100.0 * 1.3 AS saving
FROM range(0, 51) p(pct) CROSS JOIN s
