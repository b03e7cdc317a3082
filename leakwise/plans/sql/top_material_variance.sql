SELECT product_id, sum(actual_material_usage) AS actual_usage, sum(standard_material_usage) AS standard_usage,
  sum(actual_material_usage) - sum(standard_material_usage) AS variance
FROM runs GROUP BY product_id ORDER BY variance DESC NULLS LAST, product_id LIMIT 10
