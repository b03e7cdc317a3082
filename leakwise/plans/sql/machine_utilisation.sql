SELECT machine_id, CAST(coalesce(sum(planned_quantity), 0) AS BIGINT) AS planned,
  CAST(coalesce(sum(actual_quantity), 0) AS BIGINT) AS actual,
  CASE WHEN coalesce(sum(planned_quantity), 0) <> 0
    THEN coalesce(sum(actual_quantity), 0)::DOUBLE / sum(planned_quantity)::DOUBLE END AS utilisation
FROM runs GROUP BY machine_id
