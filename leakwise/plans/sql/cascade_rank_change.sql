WITH r AS (
  SELECT machine_id, direct_loss, indirect_loss,
    (rank() OVER (ORDER BY direct_loss DESC)
      + (count(*) OVER (PARTITION BY direct_loss) - 1) / 2.0)::DOUBLE AS direct_rank,
    (rank() OVER (ORDER BY total_cascade_loss DESC)
      + (count(*) OVER (PARTITION BY total_cascade_loss) - 1) / 2.0)::DOUBLE AS total_rank
  FROM cascade_machine
)
SELECT machine_id, CASE WHEN direct_loss <> 0 THEN indirect_loss / direct_loss END AS indirect_ratio,
  direct_rank, total_rank, direct_rank - total_rank AS rank_change
FROM r
