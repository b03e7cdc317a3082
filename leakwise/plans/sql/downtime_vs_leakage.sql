SELECT run_id, downtime_hrs, total_leakage, shift FROM leak
