SELECT p.product_name, CAST(sum(r.rejected_units) AS BIGINT) AS total_rejected, sum(r.rework_cost) AS rework_cost,
  avg(r.rejection_rate) AS avg_rejection
FROM runs r JOIN dim_product p ON p.product_id = r.product_id
GROUP BY p.product_name ORDER BY rework_cost DESC NULLS LAST, p.product_name
