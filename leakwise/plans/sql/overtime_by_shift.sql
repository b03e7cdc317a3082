SELECT shift, coalesce(sum(overtime_hours), 0.0) AS overtime_hours FROM runs GROUP BY shift
