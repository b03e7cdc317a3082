SELECT run_id, date, machine_id, product_id, total_production_cost, remarks, recorded_at FROM runs
