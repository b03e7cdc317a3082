SELECT machine_id, sum(total_leakage) AS total_leakage FROM leak GROUP BY machine_id
ORDER BY total_leakage DESC NULLS LAST, machine_id LIMIT 5
