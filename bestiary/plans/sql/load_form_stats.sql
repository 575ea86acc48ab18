SELECT form_id, stat_id, base_stat, effort
FROM first_stats
WHERE stat_id BETWEEN 1 AND 6 AND base_stat IS NOT NULL AND effort IS NOT NULL
  AND form_id IN (SELECT id FROM first_forms)
