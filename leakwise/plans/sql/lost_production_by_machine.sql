SELECT machine_id, coalesce(sum((planned_quantity - actual_quantity) * 50.0::DOUBLE), 0.0) AS lost_production
FROM runs GROUP BY machine_id
