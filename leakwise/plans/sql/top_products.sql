SELECT product_id, sum(total_leakage) AS total_leakage FROM leak GROUP BY product_id
ORDER BY total_leakage DESC NULLS LAST, product_id LIMIT 10
