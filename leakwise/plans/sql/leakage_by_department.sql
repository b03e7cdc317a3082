SELECT department, coalesce(sum(total_leakage), 0.0) AS total_leakage FROM leak GROUP BY department
