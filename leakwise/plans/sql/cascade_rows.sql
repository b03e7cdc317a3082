-- Per-run cascade losses: direct leakage plus the six gated knock-on terms.
cascade AS (
  SELECT run_id, machine_id, product_id, shift, total_leakage AS direct_loss,
    downtime_hrs * 0.3::DOUBLE * CASE WHEN overtime_hours > 0 THEN 300.0 ELSE 0.0 END
    + downtime_hrs * 0.2::DOUBLE * CASE WHEN rejected_units > 0 THEN 50.0 ELSE 0.0 END
    + rejected_units::DOUBLE * 0.8::DOUBLE * CASE WHEN rework_units > 0 THEN 40.0 ELSE 0.0 END
    + rejected_units::DOUBLE * 0.4::DOUBLE * CASE WHEN material_waste > 0 THEN 10.0 ELSE 0.0 END
    + overtime_hours * 0.1::DOUBLE * CASE WHEN rejected_units > 0 THEN 50.0 ELSE 0.0 END
    + downtime_hrs * 0.1::DOUBLE * CASE WHEN maintenance_cost > 0 THEN 1.0 ELSE 0.0 END AS indirect_loss,
    downtime_reason
  FROM leak
),
cascade_full AS (
  SELECT run_id, machine_id, product_id, shift, direct_loss, indirect_loss,
    direct_loss + indirect_loss AS total_cascade_loss, downtime_reason
  FROM cascade
),
cascade_machine AS (
  SELECT machine_id, coalesce(sum(direct_loss), 0.0) AS direct_loss,
    coalesce(sum(indirect_loss), 0.0) AS indirect_loss,
    coalesce(sum(total_cascade_loss), 0.0) AS total_cascade_loss
  FROM cascade_full GROUP BY machine_id
)
