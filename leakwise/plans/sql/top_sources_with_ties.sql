WITH m AS (SELECT machine_id, coalesce(sum(total_leakage), 0.0) AS loss FROM leak GROUP BY machine_id)
SELECT machine_id, loss FROM m QUALIFY rank() OVER (ORDER BY loss DESC) <= 5
