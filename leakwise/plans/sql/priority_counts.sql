SELECT l.priority_level, CAST(count(s.run_id) AS BIGINT) AS runs
FROM (VALUES ('Low'), ('Medium'), ('High'), ('Critical')) l(priority_level)
LEFT JOIN scored s ON s.priority_level = l.priority_level
GROUP BY l.priority_level ORDER BY runs DESC, l.priority_level
