WITH m AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month,
    sum(total_production_cost - planned_quantity * 8.0::DOUBLE) AS leakage
  FROM runs GROUP BY 1
)
SELECT month, leakage, avg(leakage) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma_3m
FROM m ORDER BY month
