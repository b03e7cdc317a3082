SELECT downtime_reason, coalesce(sum(downtime_hrs), 0.0) AS downtime_hrs FROM runs GROUP BY downtime_reason
