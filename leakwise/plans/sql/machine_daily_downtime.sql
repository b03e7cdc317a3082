WITH d AS (SELECT machine_id, date, coalesce(sum(downtime_hrs), 0.0) AS day_downtime FROM runs GROUP BY ALL)
SELECT machine_id, count(*) AS active_days, avg(day_downtime) AS mean_daily_downtime FROM d GROUP BY machine_id
