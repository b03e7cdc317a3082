WITH s AS (
  SELECT coalesce(sum(material_waste), 0.0) AS w, coalesce(sum(downtime_hrs), 0.0) AS d,
    coalesce(sum(rejected_units), 0)::DOUBLE AS r, coalesce(sum(overtime_cost), 0.0) AS o
  FROM runs
)
SELECT 'Reduce Material Waste by 10%' AS scenario, w * 0.1 * 10.0 AS saving FROM s UNION ALL
SELECT 'Reduce Downtime by 15%', d * 0.15 * 200.0 FROM s UNION ALL
SELECT 'Reduce Rejection Rate from 5% to 3%', r * 0.4 * 50.0 FROM s UNION ALL
SELECT 'Reduce Overtime by 20%', o * 0.2 * 1.0 FROM s
