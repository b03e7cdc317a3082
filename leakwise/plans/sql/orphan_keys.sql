SELECT 'machine_id' AS key_column, machine_id AS key_value, count(*) AS runs FROM runs
WHERE machine_id IS NOT NULL AND machine_id NOT IN (SELECT machine_id FROM dim_machine) GROUP BY machine_id
UNION ALL
SELECT 'product_id', product_id, count(*) FROM runs
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product) GROUP BY product_id
UNION ALL
SELECT 'supplier_id', supplier_id, count(*) FROM runs
WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM dim_supplier) GROUP BY supplier_id
UNION ALL
SELECT 'operator_id', operator_id, count(*) FROM runs
WHERE operator_id IS NOT NULL AND operator_id NOT IN (SELECT operator_id FROM dim_operator) GROUP BY operator_id
