-- Priority scores. The trend is a brute-force fit: each (pair, date) anchor is joined to the
-- pair's runs dated on or after anchor - 90 days, numbered by run_id.
anchors AS (SELECT DISTINCT machine_id, product_id, date FROM leak),
trend_subset AS (
  SELECT a.machine_id, a.product_id, a.date AS anchor, r.total_leakage,
    row_number() OVER (PARTITION BY a.machine_id, a.product_id, a.date ORDER BY r.run_id) - 1 AS x
  FROM anchors a JOIN leak r
    ON r.machine_id = a.machine_id AND r.product_id = a.product_id AND r.date >= a.date - 90
),
trend_fit AS (
  SELECT machine_id, product_id, anchor, count(*) AS n,
    CASE WHEN count(*) > 2 AND count(total_leakage) = count(*)
      THEN regr_slope(total_leakage, x::DOUBLE) END AS slope
  FROM trend_subset GROUP BY machine_id, product_id, anchor
),
pair_counts AS (SELECT machine_id, product_id, count(*) AS pair_runs FROM leak GROUP BY ALL),
scored_base AS (
  SELECT l.*, f.n AS trend_n, f.slope AS trend_slope,
    CASE WHEN f.slope IS NULL THEN 50.0 ELSE least(greatest(f.slope * 10.0 + 50.0, 0.0), 100.0) END AS trend_score,
    CASE WHEN l.total_leakage IS NULL THEN 100.0 ELSE least(100.0, l.total_leakage / 5000.0 * 100.0) END AS impact_score,
    least(100.0, p.pair_runs::DOUBLE / 50.0 * 100.0) AS frequency_score,
    CASE WHEN l.downtime_reason IN ('Breakdown', 'Maintenance') THEN 80.0 ELSE 50.0 END AS preventability_score
  FROM leak l
  JOIN trend_fit f ON f.machine_id = l.machine_id AND f.product_id = l.product_id AND f.anchor = l.date
  JOIN pair_counts p ON p.machine_id = l.machine_id AND p.product_id = l.product_id
),
scored_score AS (
  SELECT *, impact_score * 0.4 + frequency_score * 0.2 + trend_score * 0.2
    + preventability_score * 0.2 AS priority_score
  FROM scored_base
),
scored AS (
  SELECT *,
    CASE WHEN priority_score > 0 AND priority_score <= 40 THEN 'Low'
      WHEN priority_score > 40 AND priority_score <= 60 THEN 'Medium'
      WHEN priority_score > 60 AND priority_score <= 80 THEN 'High'
      WHEN priority_score > 80 AND priority_score <= 100 THEN 'Critical' END AS priority_level
  FROM scored_score
)
