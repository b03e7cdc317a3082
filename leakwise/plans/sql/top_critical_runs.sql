SELECT run_id, machine_id, product_id, shift, total_leakage, priority_score FROM scored
WHERE priority_level = 'Critical' ORDER BY priority_score DESC, run_id LIMIT 3
