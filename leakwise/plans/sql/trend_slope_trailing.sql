WITH present AS (SELECT * FROM leak WHERE total_leakage IS NOT NULL),
sub AS (
  SELECT a.machine_id, a.product_id, a.date AS anchor, r.total_leakage,
    row_number() OVER (PARTITION BY a.machine_id, a.product_id, a.date ORDER BY r.date, r.run_id) - 1 AS x
  FROM anchors a JOIN present r
    ON r.machine_id = a.machine_id AND r.product_id = a.product_id
    AND r.date >= a.date - 90 AND r.date <= a.date
),
fit AS (
  SELECT machine_id, product_id, anchor, count(*) AS n,
    CASE WHEN count(*) > 2 THEN regr_slope(total_leakage, x::DOUBLE) END AS slope
  FROM sub GROUP BY ALL
)
SELECT l.run_id, coalesce(f.n, 0) AS n, f.slope,
  CASE WHEN f.slope IS NULL THEN 50.0 ELSE least(greatest(f.slope * 10.0 + 50.0, 0.0), 100.0) END AS trend_score
FROM leak l LEFT JOIN fit f ON f.machine_id = l.machine_id AND f.product_id = l.product_id AND f.anchor = l.date
