SELECT machine_id, direct_loss, indirect_loss, total_cascade_loss,
  (rank() OVER (ORDER BY total_cascade_loss DESC)
    + (count(*) OVER (PARTITION BY total_cascade_loss) - 1) / 2.0)::DOUBLE AS cascade_rank
FROM cascade_machine
