-- Kaplan-Meier estimate of the days to the next breakdown of four hours or more, by machine age in years.
WITH broken AS (
  SELECT DISTINCT machine_id, date FROM runs WHERE downtime_reason = 'Breakdown' AND downtime_hrs >= 4
),
edges AS (SELECT machine_id, min(date) AS first, max(date) AS last FROM runs GROUP BY machine_id),
starts AS (SELECT machine_id, first AS date FROM edges UNION SELECT machine_id, date FROM broken),
spells AS (
  SELECT s.machine_id, s.date,
    (SELECT min(b.date) FROM broken b WHERE b.machine_id = s.machine_id AND b.date > s.date) AS failure,
    (SELECT max(d.installation_date) FROM dim_machine d
      WHERE d.machine_id = s.machine_id AND d.installation_date <= s.date) AS installed
  FROM starts s
),
lengths AS (
  SELECT CAST((s.date - installed) // 365 AS INTEGER) AS age_years,
    CAST(coalesce(failure, last) - s.date AS INTEGER) AS days, failure IS NOT NULL AS failed
  FROM spells s JOIN edges USING (machine_id)
),
counts AS (SELECT age_years, days, count(*) AS n, count_if(failed) AS failed FROM lengths GROUP BY ALL),
risks AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY age_years ORDER BY days DESC) AS BIGINT) AS at_risk FROM counts
)
SELECT age_years, days, at_risk, CAST(failed AS BIGINT) AS failed,
  product(1 - failed / at_risk) OVER (PARTITION BY age_years ORDER BY days) AS surviving
FROM risks WHERE failed > 0
