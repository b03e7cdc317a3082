SELECT product_id, coalesce(sum(rework_cost), 0.0) AS rework_cost FROM runs GROUP BY product_id
ORDER BY rework_cost DESC, product_id LIMIT 10
