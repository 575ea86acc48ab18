SELECT id, identifier, generation_id, damage_class
FROM first_types LEFT JOIN damage_classes USING (damage_class_id)
WHERE identifier IS NOT NULL
  AND (generation_id IS NULL OR generation_id IN (SELECT id FROM first_generations))
