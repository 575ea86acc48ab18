SELECT id, identifier, generation_id, is_main_series <> 0 AS is_main_series
FROM first_abilities
WHERE identifier IS NOT NULL AND is_main_series IS NOT NULL
  AND (generation_id IS NULL OR generation_id IN (SELECT id FROM first_generations))
