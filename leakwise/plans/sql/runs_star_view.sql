WITH m AS (
  SELECT machine_id, array_to_string(list_transform(string_split(trim(machine_type), ' '),
    lambda w: upper(w[1]) || lower(w[2:])), ' ') AS machine_type
  FROM dim_machine
  QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY installation_date DESC NULLS LAST,
    trim(machine_type), maintenance_interval_days, department, plant_code) = 1
)
SELECT r.run_id, r.machine_id, r.product_id, r.supplier_id, m.machine_type, p.product_name, s.supplier_name
FROM runs r LEFT JOIN m ON m.machine_id = r.machine_id
LEFT JOIN dim_product p ON p.product_id = r.product_id
LEFT JOIN dim_supplier s ON s.supplier_id = r.supplier_id
