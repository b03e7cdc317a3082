SELECT supplier_id, coalesce(sum(material_waste), 0.0) AS material_waste,
  CAST(coalesce(sum(rejected_units), 0) AS BIGINT) AS rejected_units
FROM runs GROUP BY supplier_id
