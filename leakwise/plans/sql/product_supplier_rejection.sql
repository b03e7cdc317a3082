SELECT product_id, supplier_id, count(*) AS runs, avg(rejection_rate) AS rejection_rate
FROM runs GROUP BY product_id, supplier_id
