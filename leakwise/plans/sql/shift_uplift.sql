WITH s AS (
  SELECT shift, avg(overtime_hours) AS avg_overtime_hours, avg(rejection_rate) AS avg_rejection_rate
  FROM runs GROUP BY shift
),
b AS (SELECT max(avg_overtime_hours) AS bo, max(avg_rejection_rate) AS br FROM s WHERE shift = 'Morning')
SELECT shift, avg_overtime_hours, avg_rejection_rate,
  CASE WHEN bo <> 0 THEN avg_overtime_hours / bo - 1.0 END AS overtime_uplift,
  CASE WHEN br <> 0 THEN avg_rejection_rate / br - 1.0 END AS rejection_uplift
FROM s CROSS JOIN b
