SELECT shift, CASE WHEN coalesce(sum(production_time_hrs), 0.0) <> 0
  THEN coalesce(sum(actual_quantity), 0)::DOUBLE / sum(production_time_hrs) END AS units_per_hr
FROM runs GROUP BY shift
