SELECT machine_id, product_id, count(*) AS frequency, coalesce(sum(total_leakage), 0.0) AS impact
FROM leak GROUP BY machine_id, product_id
