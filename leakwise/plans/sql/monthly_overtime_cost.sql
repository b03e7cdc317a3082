SELECT month, coalesce(sum(overtime_cost), 0.0) AS overtime_cost FROM leak GROUP BY month
