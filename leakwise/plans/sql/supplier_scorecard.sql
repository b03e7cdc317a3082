WITH per_id AS (
  SELECT supplier_id, count(*) AS runs, sum(material_waste) AS w, sum(rejected_units) AS r,
    sum(rework_cost) AS rc, sum(rejection_rate) AS rs, count(rejection_rate) AS rn
  FROM runs GROUP BY supplier_id
)
SELECT s.supplier_name, CAST(sum(p.runs) AS BIGINT) AS runs, coalesce(sum(p.w), 0.0) AS material_waste,
  CAST(coalesce(sum(p.r), 0) AS BIGINT) AS rejected_units, coalesce(sum(p.rc), 0.0) AS rework_cost,
  CASE WHEN sum(p.rn) > 0 THEN sum(p.rs) / sum(p.rn) END AS rejection_rate,
  avg(s.supplier_rating) AS supplier_rating
FROM per_id p JOIN dim_supplier s ON s.supplier_id = p.supplier_id
GROUP BY s.supplier_name ORDER BY rework_cost DESC, s.supplier_name
