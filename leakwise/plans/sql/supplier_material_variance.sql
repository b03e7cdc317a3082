SELECT s.supplier_name, sum(r.standard_material_usage * 10.0::DOUBLE) AS expected_cost,
  sum(r.actual_material_usage * 10.0::DOUBLE) AS actual_cost,
  sum((r.actual_material_usage - r.standard_material_usage) * 10.0::DOUBLE) AS leakage,
  avg(r.rejection_rate) AS avg_rejection
FROM runs r JOIN dim_supplier s ON s.supplier_id = r.supplier_id
GROUP BY s.supplier_name ORDER BY leakage DESC NULLS LAST, s.supplier_name
