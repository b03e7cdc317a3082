SELECT coalesce(sum(CASE WHEN priority_level IN ('Critical', 'High') THEN total_leakage END), 0.0) * 0.7
  + coalesce(sum(CASE WHEN priority_level IN ('Medium', 'Low') THEN total_leakage END), 0.0) * 0.3 AS recoverable
FROM scored
