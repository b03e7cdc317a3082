SELECT run_id, machine_id, product_id, shift, direct_loss, 0.0::DOUBLE AS indirect_loss,
  direct_loss + 0.0 AS total_cascade_loss, downtime_reason
FROM cascade_full
