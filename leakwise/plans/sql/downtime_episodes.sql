-- Spells of days with over 1.5 times a machine's mean daily downtime, days without runs not counting.
WITH days AS (
  SELECT machine_id, date, coalesce(sum(downtime_hrs), 0.0) AS hrs, coalesce(sum(total_leakage), 0.0) AS leakage
  FROM leak GROUP BY machine_id, date
),
marked AS (SELECT *, hrs > 1.5::DOUBLE * avg(hrs) OVER (PARTITION BY machine_id) AS bad FROM days),
spells AS (
  SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY date)
    - row_number() OVER (PARTITION BY machine_id, bad ORDER BY date) AS spell
  FROM marked
)
SELECT machine_id, min(date) AS start_date, max(date) AS end_date, count(*) AS bad_days,
  sum(hrs) AS downtime_hrs, sum(leakage) AS total_leakage
FROM spells WHERE bad GROUP BY machine_id, spell
