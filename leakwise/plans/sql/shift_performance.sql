SELECT shift, avg(actual_quantity::DOUBLE / planned_quantity::DOUBLE) AS efficiency,
  sum(overtime_cost) AS total_overtime, avg(rejection_rate) AS avg_rejection, sum(downtime_hrs) AS total_downtime
FROM runs GROUP BY shift ORDER BY efficiency DESC NULLS LAST, shift
