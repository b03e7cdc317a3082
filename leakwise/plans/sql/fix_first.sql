WITH g AS (
  SELECT machine_id, product_id, shift, downtime_reason, coalesce(sum(total_leakage), 0.0) AS total_leakage
  FROM scored GROUP BY ALL
),
top AS (
  SELECT * FROM g ORDER BY total_leakage DESC, machine_id, product_id, shift, downtime_reason LIMIT 3
)
SELECT CAST(row_number() OVER (ORDER BY total_leakage DESC, machine_id, product_id, shift, downtime_reason) AS INTEGER) AS rank,
  machine_id, product_id, shift, downtime_reason, total_leakage,
  CASE downtime_reason WHEN 'Breakdown' THEN 'Schedule preventive maintenance'
    WHEN 'Setup' THEN 'Optimize setup procedure' WHEN 'Maintenance' THEN 'Review maintenance schedule'
    ELSE 'Investigate root cause' END AS recommended_action,
  total_leakage * 0.7 AS potential_saving
FROM top
