SELECT run_id, recorded_at, rule FROM (
  UNPIVOT checked ON missing_date, missing_machine, missing_product, bad_shift, bad_department,
    bad_downtime_reason, bad_planned_quantity, negative_actual_quantity, negative_downtime,
    rejection_rate_out_of_range
  INTO NAME rule VALUE broken
) WHERE broken
