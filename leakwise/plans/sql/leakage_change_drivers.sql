-- The change of each machine's leakage from the first to the last quarter, split into three effects.
WITH quarters AS (
  SELECT machine_id, product_id, total_leakage AS x, date_trunc('quarter', date) AS q,
    min(date_trunc('quarter', date)) OVER () AS low, max(date_trunc('quarter', date)) OVER () AS high
  FROM leak WHERE total_leakage IS NOT NULL
),
products AS (
  SELECT machine_id, product_id, count_if(q = low) AS n0, count_if(q = high) AS n1,
    coalesce(sum(x) FILTER (q = low), 0.0) AS x0, coalesce(sum(x) FILTER (q = high), 0.0) AS x1
  FROM quarters GROUP BY machine_id, product_id
),
machines AS (
  SELECT machine_id, sum(n0) AS n0, sum(n1) AS n1, sum(x0) AS x0, sum(x1) AS x1,
    coalesce(sum(CASE WHEN n0 > 0 AND n1 > 0 THEN (x1 / n1 - x0 / n0) * n1 END), 0.0) AS rate
  FROM products GROUP BY machine_id
),
effects AS (
  SELECT *, CASE WHEN n0 = 0 THEN x1 ELSE (n1 - n0) * x0 / n0 END AS volume FROM machines WHERE n0 + n1 > 0
)
SELECT machine_id, x0 AS before_leakage, x1 AS after_leakage, round(volume, 2) AS volume_effect,
  round(x1 - x0 - volume - rate, 2) AS mix_effect, round(rate, 2) AS rate_effect
FROM effects
