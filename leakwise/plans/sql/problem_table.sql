WITH lv AS (
  SELECT machine_id, product_id, shift, downtime_reason, priority_level, count(*) AS c,
    CASE priority_level WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 WHEN 'Critical' THEN 4 END AS o
  FROM scored WHERE priority_level IS NOT NULL GROUP BY ALL
),
typical AS (
  SELECT machine_id, product_id, shift, downtime_reason, priority_level FROM lv
  QUALIFY row_number() OVER (PARTITION BY machine_id, product_id, shift, downtime_reason ORDER BY c DESC, o) = 1
),
g AS (
  SELECT machine_id, product_id, shift, downtime_reason, coalesce(sum(total_leakage), 0.0) AS total_leakage,
    avg(priority_score) AS priority_score
  FROM scored GROUP BY ALL
)
SELECT g.machine_id, g.product_id, g.shift, g.downtime_reason, g.total_leakage, g.priority_score,
  coalesce(t.priority_level, 'Low') AS priority_level,
  CASE g.downtime_reason WHEN 'Breakdown' THEN 'Schedule preventive maintenance'
    WHEN 'Setup' THEN 'Optimize setup procedure' WHEN 'Maintenance' THEN 'Review maintenance schedule'
    ELSE 'Investigate root cause' END AS recommended_action,
  g.total_leakage * 0.7 AS potential_saving
FROM g LEFT JOIN typical t ON t.machine_id = g.machine_id AND t.product_id = g.product_id
  AND t.shift = g.shift AND t.downtime_reason = g.downtime_reason
ORDER BY g.total_leakage DESC, g.machine_id, g.product_id, g.shift, g.downtime_reason
