SELECT *, 100 * (size_bytes - previous_bytes)::DOUBLE / previous_bytes AS growth_pct
FROM (SELECT *, lag(size_bytes) OVER (PARTITION BY dataset ORDER BY entry_id) AS previous_bytes FROM size_history)
WHERE previous_bytes > 0 AND size_bytes::HUGEINT * 10 > previous_bytes::HUGEINT * 11
