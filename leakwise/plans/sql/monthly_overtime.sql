SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(overtime_hours) AS total_ot_hours,
  sum(overtime_cost) AS total_ot_cost
FROM runs GROUP BY 1 ORDER BY 1
