SELECT run_id, machine_id, product_id, total_leakage, priority_score, priority_level
FROM scored WHERE priority_level IN ('Critical', 'High')
